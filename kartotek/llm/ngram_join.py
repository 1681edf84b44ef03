"""Join documents whose word shingles overlap, and find the groups they form.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  Such a pair shares a shingle in the prefixes of
both sets, if all sets are ordered alike and rare shingles come first.

* Documents with equal sets are one class from the start.
* Classes with equal prefixes and sizes form a group; groups that share a
  prefix shingle and are of similar size are candidates, and only their
  members' whole sets are compared.
* A set overlaps no other by more than its shingles that other sets have too.
  This rules out heavily edited copies, which share much with thousands of
  others but not enough with any.  A sketch of 256 parity bits for each set
  bounds the overlap of a pair further before whole sets are compared.
* Candidates are not all paired.  In rounds, a class that comes first among
  those it shares a shingle with is a pivot; it is compared with all its
  candidates and then leaves.  Classes with the fewest shingles of their own
  come first: the text that a group was copied from links to most of it.  Later rounds split the classes into more lots
  with pivots of their own, and so the members of each group.  Classes that are already connected need no comparison, so a group
  of thousands of near copies takes about one comparison for each member.

A round may leave two unlinked classes for the next; the rounds end when no
shingle has two unconnected classes left, so no link between groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek.llm.storage import having_keys, stored
from kartotek.llm.words import hashed_words, shingle_set
from kartotek.operators.graph import connected_components

PERCENT = 75
COUNTED = 3 / 8  # the share of shingles, by hash, that are counted and come first in the common order
FIRST_SHINGLES = 4  # of each prefix, through which groups meet in the first round
MORE_PIVOTS = 16  # so many times more pivots for each shingle and group in each later round
MOST_LOTS = 1 << 60  # as many as a 64-bit integer holds; every class is in a lot of its own long before
SKETCH_WORDS = 4  # of 64 bits


def _prefix_size(n, percent: int):
    """So many shingles of a set of ``n`` must hold one of any set that is similar enough."""
    return n - -(-n * percent // 100) + 1


def shingle_rows(docs: DataFrame, percent: int = PERCENT, part: str = "none") -> DataFrame:
    """``(doc_id, set_id, n, counted, shingles)`` for every document.

    ``set_id`` is a hash of the whole set and ``n`` its size.  ``shingles`` holds the set in ascending order:
    nothing of it, the ``counted`` shingles and as many more as the prefix may need, or all.
    """
    limit = np.uint64(int(COUNTED * 2**64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, edges in hashed_words(batch["text"]):
                found: list[tuple] = []
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    shingles = shingle_set(words[a:b])
                    counted, n = int(np.searchsorted(shingles, limit)), len(shingles)
                    name = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
                    end = {"none": 0, "prefix": max(counted, _prefix_size(n, percent)), "all": n}[part]
                    found.append((int.from_bytes(name, "little", signed=True), n, counted, shingles[:end].view(np.int64)))
                ids, n, counted, lists = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(found)), pa.array(ids, pa.int64()), pa.array(n, pa.int32()),
                     pa.array(counted, pa.int32()), pa.array(lists, pa.list_(pa.int64()))],
                    ["doc_id", "set_id", "n", "counted", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(rows, "doc_id long, set_id long, n int, counted int, shingles array<long>")


def candidate_classes(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``set_id`` of the classes that may have a similar one, by the counted part of their shingles."""
    # One document stands for its class.
    one = having_keys(docs, classes.select(F.col("first").alias("doc_id")), ["doc_id"])
    rows = shingle_rows(one, percent, "prefix").select("set_id", "n", "counted", F.posexplode("shingles").alias("at", "shingle"))
    common = stored(rows.groupBy("shingle").count().where("count > 1").select("shingle"), "ngram-join")
    # Shingles that no other class has come first in the prefix, then the other counted ones.
    is_counted = F.col("at") < F.col("counted")
    shared = rows.join(common, "shingle").groupBy("set_id", "n", "counted").agg(
        F.count_if(is_counted).alias("known"), F.count_if(~is_counted & (F.col("at") < _prefix(F.col("n"), percent))).alias("rest"))
    left = _prefix(F.col("n"), percent) - (F.col("counted") - F.col("known"))
    return shared.where((F.least("known", left) > 0) | (F.col("rest") > 0)).select("set_id").distinct()


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(set_id, n, reach, sketch, prefix)`` of the ``sets(set_id, shingles)`` that may have a similar one.

    ``reach`` counts the shingles that another set has too.  The prefix holds the rarest of them, and
    ``sketch`` the parity of how many fall on each of its bits.
    """
    bit = F.expr("shiftleft(1L, cast(shiftright(shingle, 8) & 63 AS int))")
    sketch = F.array(*(F.bit_xor(F.when(F.pmod("shingle", F.lit(SKETCH_WORDS)) == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(SKETCH_WORDS)))
    rows = sets.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").count().where("count > 1")
    shared = rows.join(common, "shingle").groupBy("set_id", "n").agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("ranked"), sketch.alias("sketch"))
    reach = F.size("ranked")
    # Shingles of its own come first in a set's prefix and join nothing.
    left = _prefix(F.col("n"), percent) - (F.col("n") - reach)
    prefix = F.array_sort(F.transform(F.slice("ranked", 1, F.greatest(left, F.lit(0))), lambda r: r["shingle"]))
    return shared.where(left > 0).select("set_id", "n", reach.alias("reach"), "sketch", prefix.alias("prefix"))


def _prefix(n: Column, percent: int) -> Column:
    return (n - F.ceil(n * percent / 100) + 1).cast("int")


def _room(n: Column, m: Column, n_reach: Column, m_reach: Column, unlike: Column, percent: int) -> Column:
    """Whether two sets can be similar.

    They differ by the shingles that no other set has, and by at least one for each ``unlike`` bit of their
    sketches; and they share no more than the smaller reach.
    """
    most = F.least((n_reach + m_reach - unlike) / 2, n_reach, m_reach)
    return most * 100 >= (n + m - most) * percent


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and sketches of two sets leave room for the similarity."""
    unlike = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return _room(F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.reach"), F.col(f"{b}.reach"), unlike, percent)


def links(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Connect similar classes: ``(node, component)`` for every class that has a link.

    ``candidates`` are those of ``prefixes``; ``sets`` the ``shingles`` of each ``set_id``.
    """
    bits = [F.col("sketch")[i] for i in range(SKETCH_WORDS)]
    groups = candidates.groupBy("n", "prefix").agg(
        F.min("set_id").alias("group"), F.max("reach").alias("reach"),
        *[F.bit_and(b).alias(f"all{i}") for i, b in enumerate(bits)], *[F.bit_or(b).alias(f"any{i}") for i, b in enumerate(bits)])
    sketches = [f"{name}{i}" for name in ("all", "any") for i in range(SKETCH_WORDS)]
    members = stored(candidates.join(groups.select("n", "prefix", "group"), ["n", "prefix"]).select(
        "group", "set_id", F.struct("n", "reach", "sketch").alias("facts")), "ngram-join")
    postings = stored(groups.select("group", "n", "reach", *sketches, F.posexplode("prefix").alias("at", "shingle")), "ngram-join")
    alive = members.withColumn("component", F.col("set_id"))
    found, components, pivots_each = None, None, 1
    meeting = postings.where(F.col("at") < FIRST_SHINGLES)
    while True:
        # A group counts with the least and greatest component of its members.
        spans = alive.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        open_shingles = meeting.join(spans, "group").groupBy("shingle").agg(
            F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("shingle")
        live = stored(meeting.join(open_shingles, "shingle").join(spans, "group"), "ngram-join")
        # A pivot comes first of its lot in every shingle it has, so no two pivots of a lot share a candidate
        # through the same shingle, and the comparisons stay in proportion to the classes.
        turn = F.struct((1 - F.col("reach") / F.col("n")).alias("own"), F.xxhash64(F.lit(pivots_each), "group").alias("turn"), "group")
        lots = live.select("shingle", "group", turn.alias("turn"), F.pmod(F.xxhash64("group"), F.lit(pivots_each)).alias("lot"))
        ahead = lots.groupBy("shingle", "lot").agg(F.min("turn").alias("ahead"))
        pivot_groups = lots.join(ahead, ["shingle", "lot"]).groupBy("group").agg(
            F.bool_and(F.col("turn") == F.col("ahead")).alias("leads")).where("leads").select("group")
        lot = F.pmod(F.xxhash64("set_id"), F.lit(pivots_each)).alias("lot")
        pivots = stored(alive.join(pivot_groups, "group").groupBy("group", lot).agg(
            F.min(F.struct("set_id", "component", "facts")).alias("pivot")).select("group", "pivot.*"), "ngram-join")
        if pivots.isEmpty():
            if meeting is postings:
                break
            meeting = postings
            continue
        asked = live.select("shingle", "group").join(pivots, "group").select(
            "shingle", F.col("facts.n").alias("size"), F.col("facts.reach").alias("most"), "set_id", "component",
            *[F.col("facts.sketch")[i].alias(f"bits{i}") for i in range(SKETCH_WORDS)])
        # A bit of the pivot's sketch that no member of a group has like it is a shingle that they don't share.
        unlike = sum((F.bit_count((F.col(f"bits{i}").bitwiseAND(F.bitwise_not(f"any{i}"))).bitwiseOR(
            F.bitwise_not(f"bits{i}").bitwiseAND(F.col(f"all{i}")))) for i in range(SKETCH_WORDS)), F.lit(0))
        met = live.select("shingle", "group", "n", "reach", "low", "high", *sketches).join(asked, "shingle").where(
            _room(F.col("n"), F.col("size"), F.col("reach"), F.col("most"), unlike, percent)
            & ((F.col("low") != F.col("component")) | (F.col("high") != F.col("component")))
        ).select("group", F.col("set_id").alias("pivot"), F.col("component").alias("own")).distinct()
        asking = pivots.select(F.col("set_id").alias("pivot"), F.col("facts").alias("asked"))
        pairs = stored(met.join(alive, "group").join(asking, "pivot").where(
            (F.col("component") != F.col("own")) & _may_be_similar("facts", "asked", percent)).select("pivot", "set_id"), "ngram-join")
        one, other = sets.select(F.col("set_id").alias("pivot"), F.col("shingles").alias("a")), sets.withColumnRenamed("shingles", "b")
        common = F.size(F.array_intersect("a", "b"))
        checked = pairs.join(one, "pivot").join(other, "set_id").withColumn("common", common)
        linked = checked.where(F.col("common") * 100 >= (F.size("a") + F.size("b") - F.col("common")) * percent)
        # A pivot is the hub of its links.
        stars = stored(linked.select(F.array("pivot", "set_id").alias("ends"), "pivot").select(F.explode("ends").alias("node"), F.col("pivot").alias("group")).distinct(), "ngram-join")
        rest = alive.select("group", "set_id", "facts")
        if meeting is postings:
            # Compared with all its candidates, a pivot leaves.
            rest = rest.join(pivots.select("set_id"), "set_id", "left_anti")
            pivots_each = min(pivots_each * MORE_PIVOTS, MOST_LOTS)
        if not stars.isEmpty():
            found = stars if found is None else found.unionByName(stars)
            components = stored(connected_components(found), "ngram-join")
        named_rest = rest if components is None else rest.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        alive = stored(named_rest.select("group", "set_id", "facts", F.coalesce(F.col("component"), F.col("set_id")).alias("component")
                                         if components is not None else F.col("set_id").alias("component")), "ngram-join")
        meeting = postings
    return components if components is not None else members.select(F.col("set_id").alias("node"), F.col("set_id").alias("component")).limit(0)


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included.  Words are split
    at white space and A-Z is folded; a text of fewer than five words is one shingle, and a text without
    words, or null, has none and links with nothing.  Rows with a null id count as documents but never
    name a component unless all its ids are null.
    """
    sets = stored(shingle_rows(docs, percent).drop("shingles", "counted"), "ngram-join")
    classes = stored(sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first")), "ngram-join")
    wanted = stored(candidate_classes(docs.select("doc_id", "text"), classes, percent).join(classes, "set_id"), "ngram-join")
    whole = having_keys(docs.select("doc_id", "text"), wanted.select(F.col("first").alias("doc_id")), ["doc_id"])
    whole = stored(shingle_rows(whole, percent, "all").select("set_id", "shingles").join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "ngram-join")
    candidates = stored(prefixes(whole, percent), "ngram-join")
    components = stored(links(candidates, whole, percent).withColumnRenamed("node", "set_id"), "ngram-join")
    lowest = classes.join(components, "set_id").groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(classes.join(components.join(lowest, "component"), "set_id", "left").select("set_id", F.coalesce("component_id", "first").alias("component_id")), "ngram-join")
    return sets.join(named, "set_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document with the smallest id stays.

    Documents with a null id stay.  Rows that repeat both id and text are one document; different texts
    with the same id stay if that id is the group's smallest.
    """
    found = stored(similar_documents(docs, percent).where("doc_id = component_id").groupBy("doc_id").count(), "ngram-join")
    single = having_keys(docs, found.where("count = 1").select("doc_id"), ["doc_id"])
    repeated = having_keys(docs, found.where("count > 1").select("doc_id"), ["doc_id"]).dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).unionByName(docs.where(F.col("doc_id").isNull())).select(*docs.columns)
