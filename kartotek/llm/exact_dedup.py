"""Exact deduplication of whole texts.

Texts are grouped by a 128-bit content hash.  Inside the groups that hold
several rows the texts themselves are compared, so two texts that only share
a hash stay apart.  Only the texts of such groups are shuffled, and copies
collapse before the shuffle, so a text that a third of all rows repeat costs
one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek.llm.storage import having_keys, stored


def content_hash(text: Column) -> Column:
    """The 16 bytes of the text's MD5 digest."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", digest: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs(doc_id, text)``.

    Of equal texts the row with the smallest ``doc_id`` stays (``keep="largest"``: the largest).  A null
    text equals the empty text.  Rows that repeat the kept id are all marked kept, since nothing tells
    them apart; a null id is kept only where a group has no other.  Other columns are ignored.
    """
    pick = F.max if keep == "largest" else F.min
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("hash", digest(F.col("text")))
    known = stored(rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")), "exact-dedup")

    repeated = stored(known.groupBy("hash").count().where("count > 1").select("hash"), "exact-dedup")
    texts = having_keys(rows, repeated, ["hash"]).groupBy("hash", "text").agg(
        pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ).withColumn("text_sha256", F.sha2("text", 256))
    groups = stored(texts.drop("text"), "exact-dedup")

    kept = F.coalesce(F.col("doc_id").eqNullSafe(F.col("keep_id")) | F.col("group_size").isNull(), F.lit(False))
    return known.join(groups, ["hash", "text_sha256"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        kept.alias("kept"),
        "text_sha256",
    )
