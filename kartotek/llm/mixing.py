"""Mix the sources of a corpus to target weights.

Every source has a weight and gives at most ``max_epochs`` times its words.
The shares come from capped water-filling: all sources that have not reached
their cap share what is left in proportion to their weights; those that would
exceed the cap are clamped to it, and the rest is shared anew until none is
above.  Within a source every document is taken as many whole times as the
target holds the source, and the fraction that remains is filled with documents
in a seeded order, the last of them in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartotek.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 2
BUDGET = 1.5  # of all words, counting repeats
BUCKET_ROWS = 1_000  # documents of a source that are put in order together


def source_targets(sources: DataFrame, weights: tuple[float, ...], budget: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``sources(source, source_size)``.

    The sources in the order of their names' code points, null last, get the weights in turn.  Only two
    sums per round reach the Spark driver.
    """
    # One row per source, so the single-partition window sorts names, not documents.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    left = stored(sources.withColumn("weight", weight), "mixing")
    total = budget * (left.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        now, held, share = left.agg(
            F.count_if(full), F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if now == capped or not share:
            break
        capped, level = now, max(level, (total - (held or 0.0)) / share)
    return left.select("source", "source_size", F.least(F.col("weight") * level, cap).alias("target")) if share else (
        left.select("source", "source_size", cap.alias("target")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 42,
    key: Column | None = None,
) -> DataFrame:
    """``(key, doc_id, size, source_size, target, copies, part, taken)`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``key`` identifies a row (default ``doc_id``).  The
    mix holds ``copies`` whole texts and then the first ``part`` words of one more, ``taken`` words in all.
    A null source is a source of its own; a null or empty text has no words and is never taken.  The order
    depends on the seed and the rows alone, so a rerun takes the same words.
    """
    key = F.col("doc_id") if key is None else key
    sized = docs.select(
        key.alias("key"), "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")
    ).withColumn("order", F.xxhash64(F.lit(seed), "key", "doc_id", "size"))
    sized = stored(sized, "mixing")
    buckets = max(1, sized.count() // BUCKET_ROWS)
    sized = sized.withColumn("bucket", F.pmod("order", F.lit(buckets)))

    parts = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "mixing")
    targets = source_targets(parts.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, budget, max_epochs)
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    named = parts.withColumn("before", before).withColumnRenamed("source", "name")
    plan = named.join(targets, F.col("name").eqNullSafe(F.col("source"))).drop("source", "bucket_size").withColumnRenamed("bucket", "part_no")

    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("part_no")))
    so_far = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "key").rowsBetween(
        Window.unboundedPreceding, -1))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    extra = F.floor(F.col("target")) - F.col("whole") * F.col("source_size")
    rest = extra - F.col("before") - F.coalesce(so_far, F.lit(0))
    return (
        rows.withColumn("whole", whole)
        .withColumn("more", F.greatest(F.lit(0), F.least(F.col("size"), rest)))
        .withColumn("copies", F.col("whole") + F.when((F.col("more") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0))
        .withColumn("part", F.when(F.col("more") < F.col("size"), F.col("more")).otherwise(F.lit(0)))
        .select("key", "doc_id", "size", "source_size", "target", "copies", "part",
                (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated as often as they are taken.

    A document taken in part ends after the last word taken.  Columns stay as they are, but for the text
    and, where there is one, its length ``n_chars``.  A document without words is kept once, since it
    takes nothing from the budget.  Rows that repeat both id and text are all
    taken as often as the one taken most.
    """
    row = F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text"))
    plan = mix_sources(docs, key=row, **options).where((F.col("taken") > 0) | (F.col("size") == 0)).groupBy(
        F.col("key").alias("mix_key")
    ).agg(
        F.max(F.greatest("copies", (F.col("size") == 0).cast("long"))).alias("mix_copies"), F.max("part").alias("mix_part")
    )
    joined = docs.withColumn("mix_row", row).join(plan, F.col("mix_row").eqNullSafe(F.col("mix_key")))
    spans = F.array_repeat(F.lit(0).cast("long"), F.col("mix_copies").cast("int"))
    spans = F.when(F.col("mix_part") > 0, F.concat(spans, F.array("mix_part"))).otherwise(spans)
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    out = joined.withColumn("mix_words", F.explode(spans)).withColumn(
        "text", F.when(F.col("mix_words") > 0, F.array_join(F.slice(words, 1, F.col("mix_words").cast("int")), "")).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("mix_words") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return out.select(*docs.columns)
