"""Pack documents into training sequences of bounded length.

A document longer than a sequence is cut into full sequences and one shorter
piece, its first.  The shorter pieces are packed in rounds: groups of bins are
merged best-fit, largest first, each group in its own task; bins that are
nearly full leave, and the underfull ones are the items of the next round, in
fewer groups.  No task holds more than a bounded number of bins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartotek.llm.storage import free_name, stored
from kartotek.llm.tokens import Encoder

SEQUENCE_TOKENS = 1024
END_ID = 2
NEARLY_FULL = 0.998
GROUP_BINS = 20_000


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` for each piece of ``docs(doc_id, text)``.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.encode(batch["text"]), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                starts = [0, *range(len(ids) % size or size, len(ids), size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = zip(*rows, strict=True)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(fills: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge bins of these fills, largest first, each into the fullest one that has room.

    Returns for each bin the index of the bin that it ends up in and its offset there.
    """
    into, offset = np.empty(len(fills), np.int64), np.zeros(len(fills), np.int64)
    room: list[list[int]] = [[] for _ in range(size + 1)]
    some = 0  # bit r is set while a bin has room for exactly r more
    for i in np.argsort(-fills, kind="stable").tolist():
        fill = int(fills[i])
        fitting = some >> fill
        if fitting:
            r = fill + (fitting & -fitting).bit_length() - 1
            target = room[r].pop()
            if not room[r]:
                some ^= 1 << r
            offset[i] = size - r
        else:
            target, r = i, size
        into[i] = target
        room[r - fill].append(target)
        some |= 1 << (r - fill)
    return into, offset


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is between 1 and ``size``.

    Pieces in a sequence follow each other without gaps from offset 0.  All other columns of
    ``pieces`` stay.
    """
    item = free_name(pieces, "item")
    pieces = stored(pieces.withColumn(item, F.monotonically_increasing_id()), "packing")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bin", "shift"], kind="stable")
        bins, which = np.unique(rows["bin"].to_numpy(), return_inverse=True)
        fills = np.bincount(which, weights=rows["length"]).astype(np.int64)
        into, offset = best_fit(fills, size)
        total = np.bincount(into, weights=fills, minlength=len(bins)).astype(np.int64)
        return pd.DataFrame({"item": rows["item"], "length": rows["length"], "bin": bins[into[which]],
                             "shift": rows["shift"] + offset[which], "fill": total[into[which]]})

    items = pieces.select(F.col(item).alias("item"), "length", F.col(item).alias("bin"), F.lit(0).cast("long").alias("shift"))
    done = [items.where(F.col("length") == size)]
    rest = items.where(F.col("length") < size)
    count, groups = rest.count(), 0
    while count:
        last, groups = groups, -(-count // GROUP_BINS)
        merged = stored(
            rest.withColumn("part", F.pmod(F.xxhash64("bin", F.lit(last)), F.lit(groups))).groupBy("part").applyInPandas(
                merge, "item long, length long, bin long, shift long, fill long"
            ), "packing")
        full = F.col("fill") >= NEARLY_FULL * size
        left = merged.where(~full & (F.col("shift") == 0)).count()
        if groups == 1 or left > 0.9 * count:
            # One group has seen every bin, or hardly any two bins fit together any more.
            done.append(merged.drop("fill"))
            break
        done.append(merged.where(full).drop("fill"))
        rest, count = merged.where(~full).drop("fill"), left
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    places = placed.select(F.col("item").alias(item), F.col("bin").alias("sequence_id"), F.col("shift").alias("offset"))
    return pieces.drop("sequence_id", "offset").join(places, item).drop(item)
