"""Fingerprints of documents that show how much of two versions is the same.

A paragraph is cut into pieces of a few words, and the pieces' digests go into
invertible Bloom lookup sketches: each digest is added to one cell in each of
three parts, and a cell keeps the number and the exclusive-or of its digests.
Subtracting two sketches leaves the digests that differ; a cell that holds one
of them alone gives it up, which frees others, until all are recovered.  If
that gets stuck, the texts are sketched again in larger tables.

A piece ends after a word with certain last letters, so a word that is put in
or taken out changes the piece around it and few others.  The first pieces of
a text are short, so that short texts have several; later ones are longer.  A
digest holds the number of its words, so what peeling recovers also tells how
many words differ.  Every piece counts: a long text has as many small sketches
as it needs, and its digests are dealt to them by their leading bits, so two
versions deal alike.  Everything here is made of Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words end at white space.
_WORD, _GAP = r"[^\x20\x09-\x0D]", r"[\x20\x09]"


def _piece(last: str, most: int) -> str:
    """Matches words up to the first that ends with one of these characters, the end of a line, or ``most`` words."""
    return rf"(?:(?:{_WORD}++{_GAP}++){{0,{most - 1}}}?{_WORD}*{last}(?!{_WORD})|(?:{_WORD}++{_GAP}*+){{1,{most}}})"


SHORT, LONG = _piece(r"[dgkoy.!?]", 16), _piece(r"[gk.!?]", 48)
HEAD = rf"\A(?:\s*+{SHORT}){{0,8}}+"  # the part of a text that is cut into short pieces
HELD = 12  # digests that a sketch holds at most, on average
PARTS = (10, 15, 20)  # cells in each of the three parts; the larger tables are for what the first can't resolve
ROUNDS = 12
BUCKET_ROWS = 2_000
MAX_BUCKETS = 10_000

_CELL = "struct<n:int,key:bigint>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def _checked(payload: Column) -> Column:
    """A digest: 42 bits of the hash, 6 for the number of words, and 16 computed from these, so a mixture of several shows."""
    return payload.bitwiseAND(F.lit(~0xFFFF)).bitwiseOR(F.xxhash64(payload.bitwiseAND(F.lit(~0xFFFF))).bitwiseAND(F.lit(0xFFFF)))


def _words(digest: Column) -> Column:
    """The number of words in the piece of a digest."""
    return F.shiftrightunsigned(digest, 16).bitwiseAND(F.lit(63))


def _digest(piece: Column) -> Column:
    words = F.size(F.split(piece, rf"{_GAP}+")).cast("long")
    return _checked(F.xxhash64(piece).bitwiseAND(F.lit(~0x3FFFFF)).bitwiseOR(F.call_function("shiftleft", words, F.lit(16))))


def digests(text: Column) -> Column:
    """The distinct digests of the pieces of a text, in ascending order."""
    pieces = _let(F.regexp_extract(text, HEAD, 0), lambda head: F.concat(
        F.regexp_extract_all(head, F.lit(SHORT), F.lit(0)),
        F.regexp_extract_all(F.substring(text, F.length(head) + 1, F.length(text)), F.lit(LONG), F.lit(0))))
    return F.sort_array(F.array_distinct(F.transform(pieces, lambda p: _let(F.trim(p, F.lit(" \t")), _digest))))


def level(found: Column) -> Column:
    """How often the digests are halved to leave at most ``HELD`` for a sketch."""
    return F.greatest(F.lit(0), F.ceil(F.log2(F.size(found) / F.lit(float(HELD))))).cast("int")


def dealt(found: Column, depth: Column) -> Column:
    """The digests in ``2 ** depth`` lists by their leading bits.

    They are in order, so a list lies between the places where two limits would stand; each place is
    found by halving.
    """
    steps = F.transform(F.sequence(F.floor(F.log2(F.size(found) + F.lit(1.0))).cast("int"), F.lit(0), F.lit(-1)), lambda i: F.call_function("shiftleft", F.lit(1), i))

    def place(i: Column, steps: Column) -> Column:
        first = i.cast("bigint") - F.call_function("shiftleft", F.lit(1).cast("bigint"), depth - 1)
        return _let(F.call_function("shiftleft", first, 64 - depth), lambda limit: F.aggregate(
            steps, F.lit(0), lambda at, s: F.when(F.get(found, at + s - 1) < limit, at + s).otherwise(at)))

    lists = F.call_function("shiftleft", F.lit(1), depth)
    places = F.concat(F.array(F.lit(0)), _let(steps, lambda some: F.transform(F.sequence(F.lit(1), lists - 1), lambda i: place(i, some))), F.array(F.size(found)))
    cut = _let(places, lambda at: F.transform(F.sequence(F.lit(0), lists - 1), lambda i: F.slice(found, F.get(at, i) + 1, F.get(at, i + 1) - F.get(at, i))))
    return F.when(depth == 0, F.array(found)).otherwise(cut)


def _cells_of(key: Column, part: int) -> Column:
    """The three cells of a digest, one in each part, as bits of a number."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), (F.shiftrightunsigned(key, shift) % part).cast("int") + i * part) for i, shift in enumerate((22, 32, 42))]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def _cell(n: Column, key: Column) -> Column:
    return F.struct(n.alias("n"), key.alias("key")).cast(_CELL)


def _bits(part: int) -> Column:
    return F.array(*[F.lit(1 << i).cast("long") for i in range(3 * part)])


def sketch(found: Column, part: int = PARTS[0]) -> Column:
    """The cells of the table that holds these digests."""
    placed = F.transform(found, lambda d: F.struct(d.alias("key"), _cells_of(d, part).alias("cells")))
    return _let(placed, lambda all_: F.transform(_bits(part), lambda bit: F.aggregate(
        F.filter(all_, lambda d: d["cells"].bitwiseAND(bit) != 0),
        _cell(F.lit(0), F.lit(0).cast("long")),
        lambda c, d: _cell(c["n"] + 1, c["key"].bitwiseXOR(d["key"])),
    )))


def differing(one: Column, other: Column, part: int) -> Column:
    """How many words the digests have that only one of the two sketches holds; null if some stay hidden."""

    def pure(c: Column) -> Column:
        return (F.abs(c["n"]) == 1) & (_checked(c["key"]) == c["key"])

    def without(cells: Column, alone: Column) -> Column:
        return F.zip_with(cells, _bits(part), lambda c, bit: F.aggregate(
            F.filter(alone, lambda d: d["cells"].bitwiseAND(bit) != 0), c,
            lambda left, d: _cell(left["n"] - d["n"], left["key"].bitwiseXOR(d["key"]))))

    def peel(state: Column, _: Column) -> Column:
        found = F.transform(F.array_distinct(F.filter(state["cells"], pure)), lambda c: F.struct(
            c["n"].alias("n"), c["key"].alias("key"), _cells_of(c["key"], part).alias("cells")))
        return F.when(state["stuck"], state).otherwise(_let(found, lambda alone: F.struct(
            F.when(F.size(alone) == 0, state["cells"]).otherwise(without(state["cells"], alone)).alias("cells"),
            F.aggregate(alone, state["words"], lambda total, d: total + _words(d["key"])).alias("words"),
            (F.size(alone) == 0).alias("stuck"),
        )))

    difference = F.zip_with(one, other, lambda x, y: _cell(x["n"] - y["n"], x["key"].bitwiseXOR(y["key"])))
    start = F.struct(difference.alias("cells"), F.lit(0).cast("long").alias("words"), F.lit(False).alias("stuck"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel,
        lambda end: F.when(~F.exists(end["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)), end["words"]),
    )


def _total(found: Column) -> Column:
    return F.aggregate(found, F.lit(0).cast("long"), lambda total, d: total + _words(d))


def sketches(found: Column, depth: Column) -> Column:
    """Each list of digests with its sketch."""
    return F.transform(dealt(found, depth), lambda some: F.struct(some.alias("kept"), sketch(some).alias("cells")))


def likeness(one: Column, other: Column) -> Column:
    """The share of words in pieces that two fingerprints have in common, from 0 to 1; 1 for two empty ones.

    A piece that a text repeats counts once.
    """

    def unlike(a: Column, b: Column) -> Column:
        return F.coalesce(
            differing(a["cells"], b["cells"], PARTS[0]),
            *[differing(sketch(a["kept"], part), sketch(b["kept"], part), part) for part in PARTS[1:]],
            # Whatever no table could resolve is compared digest by digest.
            _total(F.array_except(a["kept"], b["kept"])) + _total(F.array_except(b["kept"], a["kept"])),
        )

    depth = F.greatest(one["depth"], other["depth"])

    def at(print_: Column) -> Column:
        # A text with fewer sketches than the other is sketched again in as many.
        return F.when(print_["depth"] == depth, print_["sketches"]).otherwise(sketches(print_["digests"], depth))

    pairs = F.zip_with(at(one), at(other), unlike)
    words = _total(one["digests"]) + _total(other["digests"])
    return F.when(words == 0, 1.0).otherwise(1 - F.aggregate(pairs, F.lit(0).cast("long"), lambda total, n: total + n) / words)


def fingerprinted(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the fingerprint of the column ``text`` as the struct column ``name``; a null text is an empty one.

    It holds the ``digests``, the ``depth`` to which they are dealt, and their ``sketches``.
    """
    # As one expression, in which each part is computed once.
    return df.withColumn(name, _let(digests(F.coalesce(F.col(text), F.lit(""))), lambda found: _let(level(found), lambda depth: F.struct(
        found.alias("digests"), depth.alias("depth"), sketches(found, depth).alias("sketches")))))


def printed(fingerprint: Column) -> Column:
    """A fingerprint as text: the number and key of each cell, sketch by sketch; an empty cell is empty."""

    def cell(c: Column) -> Column:
        return F.when(c["n"] == 0, "").otherwise(F.concat(c["n"].cast("string"), F.lit(":"), F.hex(c["key"])))

    return F.array_join(F.transform(fingerprint["sketches"], lambda s: F.array_join(F.transform(s["cells"], cell), ",")), "|")


def with_next(df: DataFrame, columns: list[str], name: str, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Adds the struct ``name`` of the next row's ``columns`` in descending ``doc_id`` order.

    After the last row comes the first again; rows with equal ids follow each other by ``text``, and null
    ids stand last.  The rows are dealt by ranges of the id, and each range also gets the row that follows
    its last, so they move once; ``prepare`` adds what need not move.  At most ``MAX_BUCKETS`` limits reach
    the Spark driver.
    """
    ids = df.select("doc_id")
    buckets = min(MAX_BUCKETS, ids.count() // BUCKET_ROWS + 1)
    shares = [i / buckets for i in range(1, buckets)]
    limits = sorted(set((ids.agg(F.percentile_approx("doc_id", shares, 10 * buckets)).first()[0] or []) if shares else []))
    steps = [1 << i for i in reversed(range(len(limits).bit_length()))]
    bucket = F.lit(0)
    if limits:
        # A binary search for the number of limits that the id reaches.
        known = F.array(*[F.lit(x) for x in limits])
        bucket = F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda at, s: F.when(
            F.get(known, at + s - 1) <= F.col("doc_id"), at + s).otherwise(at))
    first = {r[0]: r[1] for r in ids.groupBy(bucket.alias("bucket")).agg(F.max("doc_id")).collect()}
    filled = sorted(first)
    before = dict(zip(filled, [*filled[1:], *filled[:1]], strict=True))  # the range that comes before in descending order
    firsts = F.array(*[F.lit(first.get(i)).cast("long") for i in range(len(limits) + 1)])
    befores = F.array(*[F.lit(before.get(i, 0)) for i in range(len(limits) + 1)])
    placed = df.withColumn("_own", bucket).withColumn("_place", F.explode(F.when(
        F.get(firsts, F.col("_own")) == F.col("doc_id"),
        F.array(F.struct(F.col("_own").alias("bucket"), F.lit(False).alias("guest")),
                F.struct(F.get(befores, F.col("_own")).alias("bucket"), F.lit(True).alias("guest"))),
    ).otherwise(F.array(F.struct(F.col("_own").alias("bucket"), F.lit(False).alias("guest"))))))
    placed = placed.select("*", F.col("_place.bucket").alias("_bucket"), F.col("_place.guest").alias("_guest")).drop("_own", "_place")
    order = ["_guest", F.col("doc_id").desc_nulls_last(), "text"]
    # As many tasks as ranges: by their size alone, Spark would put far too much work into one.
    together = prepare(placed.repartition(buckets, "_bucket").sortWithinPartitions("_bucket", *order))
    found = together.withColumn(name, F.lead(F.struct(*columns)).over(Window.partitionBy("_bucket").orderBy(*order))).where(~F.col("_guest"))
    return found.withColumn(name, F.coalesce(name, F.struct(*columns))).drop("_bucket", "_guest")
