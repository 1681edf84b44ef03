"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

Vectors are cut into parts, and every part position has a codebook of its own.
It is learnt by Lloyd's algorithm: each part belongs to its nearest entry, and
an entry becomes the mean of its members.

The members live where their entry does.  Parts are dealt by position, entry
and salt, and an entry's new value comes from the sums of its resident
members.  In the next round every part is compared with the new entries in its
place, and only those that now belong to another entry are shuffled to it.
Parts are whole numbers and travel many to a row, without ids; codes are given
in the end, in one pass over the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartotek.llm.storage import stored

POSITIONS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256  # a component x counts as floor(256 * x)
LIMIT = 1 << 28  # of that number, so that no square overflows
RESIDENTS = 1 << 20  # parts of one entry that share a salt, about
_MEMBERS = "position int, entry int, salt int, parts binary"


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` whose vector is neither null nor empty and has no null or non-finite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd)


def _numbers(column: pa.Array, size: int) -> np.ndarray:
    """The components of the vectors as whole numbers, one row for each vector."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    return np.clip(values, -LIMIT, LIMIT).astype(np.int64).reshape(-1, size)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the index of the nearest entry, the first of equally near ones, and the squared distance."""
    at, far = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for a in range(0, len(parts), 4096):
        some = parts[a: a + 4096]
        distance = np.zeros((len(some), len(book)), np.int64)
        for k in range(parts.shape[1]):
            distance += (some[:, k, None] - book[None, :, k]) ** 2
        at[a: a + 4096] = distance.argmin(1)
        far[a: a + 4096] = distance.min(1)
    return at, far


def _packed(position: int, entries: np.ndarray, parts: np.ndarray, salt: int) -> Iterator[tuple]:
    """One row for each entry with all of its parts."""
    order = np.argsort(entries, kind="stable")
    found, starts = np.unique(entries[order], return_index=True)
    parts = parts[order].astype("<i4")
    for entry, a, b in zip(found.tolist(), starts, np.append(starts, len(parts))[1:], strict=True):
        yield position, entry, salt, parts[a:b].tobytes()


def _members(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = (pa.int32(), pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["position", "entry", "salt", "parts"])


def _staying(row: dict, width: int, since: list[np.ndarray]) -> np.ndarray:
    """The parts of a row of members that stayed with their entry in all rounds since they came."""
    parts = np.frombuffer(row["parts"], "<i4").reshape(-1, width).astype(np.int64)
    for books in since:
        parts = parts[nearest(parts, books[row["position"]])[0] == row["entry"]]
    return parts


def _arriving(vectors: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """All parts of ``vectors(vector)`` as members of their first entries."""
    positions, _, width = books.shape

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, batch in enumerate(batches):
            numbers = _numbers(batch["vector"], positions * width).reshape(-1, positions, width)
            yield _members([row for p in range(positions) for row in _packed(p, nearest(numbers[:, p], books[p])[0], numbers[:, p], (task + i) % salts)])

    return vectors.mapInArrow(dealt, _MEMBERS)


def _moving(members: DataFrame, since: list[np.ndarray], books: np.ndarray) -> DataFrame:
    """The members that are nearer to another entry of the new codebooks, as members of that entry."""
    width = books.shape[2]

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for row in batch.to_pylist():
                parts = _staying(row, width, since)
                entries = nearest(parts, books[row["position"]])[0]
                away = entries != row["entry"]
                rows += _packed(row["position"], entries[away], parts[away], row["salt"])
            yield _members(rows)

    return members.mapInArrow(moved, _MEMBERS)


def _sums(members: DataFrame, since: list[np.ndarray], width: int) -> DataFrame:
    """``(position, entry, n, total)`` of each row of members."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_staying(row, width, since) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["position"], batch["entry"], pa.array([len(x) for x in found], pa.int64()), pa.array([x.sum(0) for x in found], pa.list_(pa.int64()))],
                ["position", "entry", "n", "total"])

    return members.mapInArrow(summed, "position int, entry int, n long, total array<long>")


def learn(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
    positions: int = POSITIONS, entries: int = ENTRIES, rounds: int = ROUNDS, residents: int = RESIDENTS,
) -> np.ndarray:
    """Codebooks for ``rows`` as whole numbers, an array of position, entry and place within the part.

    The first entries are the parts of the vectors with the smallest keys; fewer vectors give fewer entries.
    An entry without members stays as it is.  All vectors must be whole (see ``whole_vectors``); those of
    another length than the first one are left out, as are all if that is no multiple of ``positions``.
    Only sums of fixed number, one for each entry, reach the Spark driver.
    """
    first = [r[0] for r in rows.orderBy(key, vector).limit(entries).select(vector).collect()]
    size = len(first[0]) if first else 0
    if not size or size % positions:
        return np.zeros((positions, 0, 0), np.int64)
    start = _numbers(pa.array([v for v in first if len(v) == size], pa.list_(pa.float64())), size)
    books = start.reshape(-1, positions, size // positions).transpose(1, 0, 2).copy()
    vectors = rows.where(F.size(vector) == size).select(F.col(vector).alias("vector"))
    new = _arriving(vectors, books, rows.count() // residents + 1)
    layers: list[tuple[DataFrame, list[np.ndarray]]] = []  # members by the round they came in, with the codebooks since
    for _ in range(rounds):
        layers.append((stored(new.repartition("position", "entry", "salt"), "vector-codes"), []))
        sums = None
        for members, since in layers:
            some = _sums(members, list(since), books.shape[2])
            sums = some if sums is None else sums.unionByName(some)
        total = [F.sum(F.col("total")[k]).alias(f"total{k}") for k in range(books.shape[2])]
        books = books.copy()
        for position, entry, n, *total in sums.groupBy("position", "entry").agg(F.sum("n").alias("n"), *total).where("n > 0").collect():
            books[position, entry] = np.array(total, np.int64) // n
        new = None
        for members, since in layers:
            some = _moving(members, list(since), books)
            new = some if new is None else new.unionByName(some)
            since.append(books)
    return books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' numbers, by position, entry and place within the part, with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode(rows: DataFrame, books: np.ndarray, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``(key, label, code, error)`` for the vectors in ``rows`` that have the codebooks' length.

    ``code`` has two hexadecimal digits for each part, the index of its entry; ``error`` is the sum of the
    squared distances, of whole numbers.
    """
    positions, _, width = books.shape
    chosen = rows.where(F.size(vector) == (positions * width or -1)).select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields[:2])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch["vector"], positions * width).reshape(-1, positions, width)
            at, far = zip(*[nearest(numbers[:, p], books[p]) for p in range(positions)], strict=True)
            codes = [bytes(row).hex() for row in np.stack(at, 1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["label"], pa.array(codes, pa.string()), pa.array(np.sum(far, 0), pa.int64())], ["key", "label", "code", "error"])

    return chosen.mapInArrow(coded, f"{types}, code string, error long").withColumnsRenamed({"key": key, "label": label})
