"""Remove lines that an earlier document, or an earlier place in the same one, already has.

A line repeats another if their words are equal, or one word apart and no more
than a fifth of the longer one: one word replaced, added or left out.  In
shorter lines one word is much of what they say ("Chapter 1", "Chapter 2").  Equal lines are found by their hash.  For the
others each line emits its deletion neighbourhood, the hashes of the line
without one of its words: lines with an equal variant are compared and the
earliest of them stays.  Two lines one word apart are equal in their first or
their second half, so only lines that share a half with another emit variants.

No step pairs the lines of a group with each other.  Everything is a minimum
over a hash, so a line that every document repeats costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek.llm.storage import having_keys, stored
from kartotek.llm.words import hashed_words, mix

NEAR_WORDS = 5  # of so many words one may differ

_BASE, _DOWN = np.uint64(0xD6E8FEB86659FD93), np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_HALF, _LENGTH, _PLACE, _SECOND = (np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3))


class Lines:
    """Hashes of any run of words in many lines, from running sums over all of them."""

    def __init__(self, words: np.ndarray, edges: np.ndarray):
        self.words, self.begin, self.end = words, edges[:-1], edges[1:]
        size = len(words) + 2
        up, down = np.full(size, _BASE), np.full(size, _DOWN)
        up[0] = down[0] = 1
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.up[: len(words)], dtype=np.uint64)])

    def run(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b] - self.sums[a]) * self.down[a]

    def halves(self) -> np.ndarray:
        """Four keys per line; lines one word apart have one in common, as have few others."""
        n = self.end - self.begin
        keys = []
        for m in (n, np.maximum(n - 1, 0)):  # the shorter of two lines may be this one or the other
            tag = m.astype(np.uint64) * _LENGTH
            keys += [mix(self.run(self.begin, self.begin + m // 2) + tag), mix(self.run(self.end - (m - m // 2), self.end) + tag + _HALF)]
        return np.stack(keys, 1)

    def variants(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(line, place, hash)`` for every line without its word at ``place``."""
        n = self.end - self.begin
        line = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(line)) + np.repeat(self.begin - (np.cumsum(n) - n), n)
        begin, place = self.begin[line], at - self.begin[line]
        return line, place, self.run(begin, at) + self.run(at + 1, self.end[line]) * self.up[place]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _of_lines(df: DataFrame, keep: list[str], schema: str, make: Callable[[Lines], tuple[np.ndarray, list[pa.Array]]]) -> DataFrame:
    """Apply ``make`` to the words of the column ``line``; it gives the rows' places and further columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, edges in hashed_words(batch["line"], fold_case=False):
                at, columns = make(Lines(words, edges))
                same = [batch[name].take(pa.array(at + first)) for name in keep]
                yield pa.RecordBatch.from_arrays(same + columns, keep + [f.split()[0] for f in schema.split(", ")])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema if f.name in keep)
    return df.select(*keep, "line").mapInArrow(run, f"{kept}, {schema}")


def _measured(lines: Lines) -> tuple[np.ndarray, list[pa.Array]]:
    n = lines.end - lines.begin
    at = np.flatnonzero(n)
    whole = lines.run(lines.begin, lines.end) + n.astype(np.uint64) * _LENGTH
    halves = pa.FixedSizeListArray.from_arrays(_signed(lines.halves()[at].ravel()), 4).cast(pa.list_(pa.int64()))
    second = np.zeros(len(n), np.uint64)  # another hash of the words, since 64 bits are few for all lines of a corpus
    np.add.at(second, np.repeat(np.arange(len(n)), n), mix(lines.words ^ _SECOND) * mix(np.arange(len(lines.words), dtype=np.uint64) - np.repeat(lines.begin, n).astype(np.uint64)))
    return at, [_signed(mix(whole[at])), _signed(second[at]), pa.array(n[at].astype(np.int32)), halves]


def _neighbourhood(lines: Lines) -> tuple[np.ndarray, list[pa.Array]]:
    """Per line its own hash (role 0) and, for each word left out, a hash without (1) and with (2) the word's place."""
    own = np.arange(len(lines.begin))
    line, place, found = lines.variants()
    keys = np.concatenate([mix(lines.run(lines.begin, lines.end)), mix(found), mix(found + (place.astype(np.uint64) + np.uint64(1)) * _PLACE)])
    role = np.repeat(np.arange(3, dtype=np.int32), [len(own), len(line), len(line)])
    return np.concatenate([own, line, line]), [_signed(keys), pa.array(role)]


def _one_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words are one replaced, added or missing word apart."""
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    # The first place where they differ; what follows it must be equal.
    at = F.coalesce(F.array_position(F.zip_with(short, long, lambda x, y: ~x.eqNullSafe(y)), True), F.size(long)).cast("int")
    rest = F.slice(long, at + 1, F.size(long))
    return (F.size(long) - F.size(short) <= 1) & (
        F.slice(short, F.when(F.size(short) == F.size(long), at + 1).otherwise(at), F.size(long)) == rest)


def near_repeats(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``(a, b)`` of each distinct line that has an earlier line one word apart.

    ``lines`` has the ``line`` at each ``place``; ``classes`` has the distinct lines' hashes ``a`` and ``b``,
    the ``first`` place and the keys of their ``halves``.
    """
    halves = classes.where(F.col("n") >= NEAR_WORDS - 1).select("a", "b", "n", "first", F.explode("halves").alias("half"))
    shared = stored(halves.groupBy("half").count().where("count > 1").select("half"), "line-dedup")
    suspects = having_keys(halves, shared, ["half"]).select("a", "b", "n", F.col("first").alias("place")).distinct()
    suspects = stored(suspects, "line-dedup")
    rows = stored(suspects.select(F.struct("place.doc_id", "place.text").alias("row")).distinct(), "line-dedup")
    texts = having_keys(lines, rows, ["row"]).join(suspects, "place")
    texts = stored(texts.select("place", "a", "b", "n", "line").dropDuplicates(["a", "b"]), "line-dedup")
    # A line has many variants, so each carries one number that rises with the place instead of the place itself.
    texts = stored(texts.orderBy("place").select(F.monotonically_increasing_id().alias("rank"), "a", "b", "n", "line"), "line-dedup")

    variants = stored(_of_lines(texts, ["rank", "n"], "variant long, role int", _neighbourhood), "line-dedup")
    earliest = variants.groupBy("variant").agg(
        *[F.min(F.when(F.col("role") == i, F.col("rank"))).alias(f"first{i}") for i in range(3)], F.count(F.lit(1)).alias("rows")
    ).where("rows > 1").drop("rows")
    # A shorter line answers to the longer ones and they to it; replaced words answer to each other.
    other = F.when(F.col("role") == 0, F.col("first1")).when(F.col("role") == 1, F.col("first0")).otherwise(F.col("first2"))
    found = variants.join(earliest, "variant").withColumn("earlier", other).where(F.col("earlier") < F.col("rank"))
    # Where a line's own hash is another's variant, the other is longer by a word.
    found = found.where(F.col("n") + (F.col("role") == 0).cast("int") >= NEAR_WORDS)
    pairs = found.groupBy("rank").agg(F.min("earlier").alias("earlier"))
    words = F.split(F.trim(F.regexp_replace("line", r"[\x20\x09-\x0D]+", " ")), " ")
    known = texts.select("rank", "a", "b", words.alias("words"))
    before = known.select(F.col("rank").alias("earlier"), F.col("words").alias("before"))
    return known.join(pairs, "rank").join(before, "earlier").where(
        _one_apart(F.col("words"), F.col("before"))).select("a", "b").distinct()


def without_repeated_lines(docs: DataFrame, counts: tuple[str, str] = ("n_lines", "n_removed")) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and how many lines it had and lost.

    ``counts`` names these two columns, which replace any of the same name.

    The line at the earliest place stays, by ``doc_id`` and then line number; a null id comes first.  Lines
    without words always stay, and a null text stays null.  Rows that repeat both id
    and text count as one document and end alike.  All other columns stay as they are, except that
    ``n_chars``, where there is one, follows the text.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("text"))
    lines = docs.select(own.alias("row"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
        F.struct("row.doc_id", "line_no", "row.text").alias("place"), "row", "line")
    measured = stored(_of_lines(lines, ["place"], "a long, b long, n int, halves array<long>", _measured), "line-dedup")
    classes = stored(measured.groupBy("a", "b").agg(
        F.min("place").alias("first"), F.any_value("n").alias("n"), F.any_value("halves").alias("halves")), "line-dedup")
    near = stored(near_repeats(lines, classes), "line-dedup")
    firsts = classes.select("a", "b", "first").join(near.withColumn("near", F.lit(True)), ["a", "b"], "left")
    repeated = measured.select("place", "a", "b").join(stored(firsts, "line-dedup"), ["a", "b"]).where(
        F.col("near") | (F.col("place") != F.col("first")))
    removed = repeated.groupBy(F.struct("place.doc_id", "place.text").alias("line_row")).agg(F.collect_set("place.line_no").alias("line_nos"))

    text = F.col("doc.text")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), own.alias("own"))
    joined = whole.join(stored(removed, "line-dedup"), F.col("own").eqNullSafe(F.col("line_row")), "left")
    # Both are columns of their own: within the function below they would be computed anew for every line.
    joined = joined.withColumns({"gone": F.coalesce("line_nos", F.array().cast("array<int>")), "split": F.split(text, "\n")})
    gone, split = F.col("gone"), F.col("split")
    # Lines are marked in order, so that a long text is walked once.
    kept = F.when(F.size(gone) == 0, text).otherwise(F.array_join(F.transform(
        F.sort_array(F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)), lambda i: F.get(split, i)), "\n"))
    out = joined.withColumn("kept", kept)

    def column(name: str) -> Column:
        if name == "text":
            return F.col("kept").alias(name)
        if name == "n_chars":
            return F.when(F.size(gone) == 0, F.col("doc.n_chars")).otherwise(F.length("kept")).cast("long").alias(name)
        return F.col("doc")[name].alias(name)

    return out.select(
        *[column(c) for c in docs.columns if c not in counts],
        F.when(text.isNull(), 0).otherwise(F.size(split)).alias(counts[0]),
        F.size(gone).alias(counts[1]),
    )
