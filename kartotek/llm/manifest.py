"""Manifest of a dataset: hash trees that prove what each row held.

The rows of a group (such as a language) are the leaves of a tree, in the
order of their ids.  Every eight consecutive nodes are hashed into one until a
single one is left, and the groups' roots are hashed up to one root in the
same way.  A row's proof is its neighbours on the way up; who knows the root
can tell from row and proof whether the row is unchanged.

A row's number in its group, in digits of base eight, is its path in the
tree.  Grouping a digit away nests up to eight nodes in their parent, so after
a few digits a block of some hundred rows is one nested struct, from which the
proofs of all its rows are read off.  Only the blocks' own hashes go on to the
next height: a group that holds most rows is spread over many blocks, and what
is joined is one row for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartotek.llm.storage import stored

RUN = 8  # nodes that are hashed into one
LEVELS = 3  # digits that are nested in a block: at most 512 rows
ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the lower 33 bits
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in turn: the number of their UTF-8 bytes, a colon and the value; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; another leaf gives another root."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """The digests that the proof consists of, as one text from the leaf up, each run from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``rank`` (from 0, by ``place``) and ``width`` (rows) within each ``tree``.

    The rows are sorted over all tasks, so a tree may span many of them; its count in each task gives the
    numbers at which they start.
    """
    order = [F.col("tree").asc_nulls_first(), F.col("place").asc_nulls_first()]
    at = F.monotonically_increasing_id().alias("at")
    ordered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order, "digest").select("*", at), "manifest")
    part = F.shiftright("at", ROW_BITS)
    counts = ordered.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(
        F.col("tree").alias("of"), "part", (before - F.col("first")).alias("start"), F.sum("n").over(tree).alias("width"))
    return ordered.join(stored(starts, "manifest"), F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part"))).select(
        "tree", "width", (F.col("at") + F.col("start")).alias("rank"), "digest", "row")


def _many(width: Column, level: int) -> Column:
    """Whether a tree still has several nodes after ``level`` digits."""
    return width > RUN**level


def _nested(nodes: DataFrame, levels: int) -> DataFrame:
    """``(tree, block, width, kids, digest)``: blocks of ``nodes(tree, width, rank, digest, row)`` as nested structs."""
    digits = [F.pmod(F.floor(F.col("rank") / RUN**i), F.lit(RUN)).cast("int").alias(f"digit{i}") for i in range(levels)]
    block = F.floor(F.col("rank") / RUN**levels)
    out = nodes.select("tree", "width", block.alias("block"), *digits, "digest", "row").repartition("tree", "block")
    inside = "row"
    for level in range(levels):
        above = [f"digit{i}" for i in range(level + 1, levels)]
        kid = F.struct(F.col(f"digit{level}").alias("digit"), "digest", inside)
        found = out.groupBy("tree", "width", "block", *above).agg(F.collect_list(kid).alias("kids"))
        kids = F.array_sort("kids", lambda a, b: a["digit"] - b["digit"])
        found = found.withColumn("kids", kids)
        digests = F.col("kids")["digest"]
        out = found.withColumn("digest", F.when(_many(F.col("width"), level), F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0]))
        inside = "kids"
    return out


def _opened(nodes: Column, many: Column, inside: str) -> Column:
    """The nodes inside these nodes, each with the step to its parent put before the parent's own path."""

    def kids(node: Column) -> Column:
        digests = node["inside"]["digest"]

        def kid(one: Column, i: Column) -> Column:
            step = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
                            F.array_join(F.slice(digests, i + 2, F.lit(RUN)), "").alias("right"))
            path = F.when(many, F.concat(F.array(step), node["path"])).otherwise(node["path"])
            return F.struct(one[inside].alias("inside"), path.alias("path"))

        return F.transform(node["inside"], kid)

    return F.flatten(F.transform(nodes, kids))


def _proved(blocks: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``(tree, row, path, ...)`` for each row in the blocks; ``above`` has each block's own path and further columns."""
    more = [c for c in above.columns if c not in ("tree", "block", "path")]
    upper = above.select(F.col("tree").alias("of"), F.col("block").alias("no"), "path", *more)
    joined = blocks.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("no")))
    found = F.array(F.struct(F.col("kids").alias("inside"), "path"))
    for level in reversed(range(levels)):
        found = _opened(found, _many(F.col("width"), level), "kids" if level else "row")
    return joined.select("tree", *more, F.explode(found).alias("one")).select("tree", F.col("one.inside").alias("row"), F.col("one.path").alias("path"), *more)


def _above(blocks: DataFrame, levels: int) -> DataFrame:
    """``(tree, block, path, top)``: the way from each block to the root of its tree."""
    if blocks.where(_many(F.col("width"), levels)).isEmpty():
        return blocks.select("tree", "block", F.array().cast(_PATH).alias("path"), F.col("digest").alias("top"))
    nodes = blocks.select("tree", F.ceil(F.col("width") / RUN**levels).alias("width"), F.col("block").alias("rank"), "digest", F.struct("block").alias("row"))
    upper = stored(_nested(nodes, levels), "manifest")
    return _proved(upper, _above(upper, levels), levels).select("tree", F.col("row.block").alias("block"), "path", "top")


def prove(rows: DataFrame, group: str, key: str, digest: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` with ``subroot`` (the root of the row's group), ``root`` and ``path`` (see ``folded``).

    ``digest`` names the column with each row's own hash.  Rows of a group stand in the order of ``key``,
    nulls first, and equal keys in the order of their digests; rows that are equal in all three have
    proofs of their own.  A null group is a group and comes first.  Columns of ``rows`` named like
    the new ones are replaced.  All columns travel with the row, so leave long texts out.
    """
    leaves = rows.select(F.col(group).alias("tree"), F.col(key).alias("place"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"))
    # Sorting reads the rows twice; what they were hashed from need not be.
    blocks = stored(_nested(_numbered(stored(leaves, "manifest")), levels), "manifest")
    above = stored(_above(blocks, levels), "manifest")
    tops = above.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("top").alias("digest"), F.struct("tree").alias("row"))
    forest = stored(_nested(_numbered(tops), levels), "manifest")
    roots = _proved(forest, _above(forest, levels), levels).select(F.col("row.tree").alias("name"), F.col("path").alias("rest"), F.col("top").alias("root"))
    whole = above.join(stored(roots, "manifest"), F.col("tree").eqNullSafe(F.col("name"))).select(
        "tree", "block", F.concat("path", "rest").alias("path"), F.col("top").alias("subroot"), "root")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return _proved(blocks, whole, levels).select(*kept, "subroot", "root", "path")
