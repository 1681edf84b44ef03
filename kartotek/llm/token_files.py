"""Files of token ids from which single documents can be read.

A file is a series of independent zstandard frames, one for each document,
followed by a seek table in the published seekable format: per frame the
compressed size, the size of the ids and a checksum of them.  A frame that
decoders skip stands before the table and lists the document ids.  A reader
therefore finds a document from the end of the file and decompresses nothing
else; any zstandard decoder can also read the whole file as one stream of ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartotek.llm.storage import stored
from kartotek.llm.tokens import Encoder
from kartotek.sources.snapshots import new_run_dir

END_ID = 0
# The seekable format: frames with these magic numbers are skipped by decoders, and the file ends with the
# number of frames, a flag byte (0x80: with checksums) and the table's own magic number.
SKIPPED, TABLE, TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY, HEAD, FOOT = struct.Struct("<III"), struct.Struct("<II"), struct.Struct("<IBI")
WIDTH = {1: np.dtype("<u2"), 2: np.dtype("<u4")}  # the first byte of the document list names the size of an id
READ_BYTES = 1 << 24


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary file; ``close`` adds the tables."""

    def __init__(self, sink, wide: bool):
        self._sink, self._kind = sink, 2 if wide else 1
        self._zstd = zstandard.ZstdCompressor()
        self._table: list[bytes] = []
        self._ids: list[object] = []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        data = ids.astype(WIDTH[self._kind]).tobytes()
        frame = self._zstd.compress(data)
        self._sink.write(frame)
        self._table.append(ENTRY.pack(len(frame), len(data), checksum(data)))
        self._ids.append(doc_id)

    def close(self) -> None:
        names = pa.record_batch([pa.array(self._ids, pa.int64())], ["doc_id"])
        with pa.BufferOutputStream() as out:
            with pa.ipc.new_stream(out, names.schema) as stream:
                stream.write_batch(names)
            listed = bytes([self._kind]) + out.getvalue().to_pybytes()
        table = b"".join(self._table) + FOOT.pack(len(self._table), 0x80, TABLE_END)
        self._sink.write(HEAD.pack(SKIPPED, len(listed)) + listed + HEAD.pack(TABLE, len(table)) + table)


class TokenFile:
    """Reads single documents of an open random-access file."""

    def __init__(self, source):
        self._source, size = source, source.size()
        count, _, magic = FOOT.unpack(source.read_at(FOOT.size, size - FOOT.size))
        if magic != TABLE_END:
            raise ValueError("not a token file")
        begin = size - FOOT.size - count * ENTRY.size
        table = np.frombuffer(source.read_at(count * ENTRY.size, begin), "<u4").reshape(-1, 3)
        self.sizes, self._sums = table[:, :2].astype(np.int64), table[:, 2]
        self._ends = np.cumsum(self.sizes[:, 0])
        listed = int(self._ends[-1]) if count else 0
        length = HEAD.unpack(source.read_at(HEAD.size, listed))[1]
        names = source.read_at(length, listed + HEAD.size)
        self._type = WIDTH[names[0]]
        self.doc_ids = pa.ipc.open_stream(pa.py_buffer(names[1:])).read_all()["doc_id"].to_pylist()

    def read(self, first: int, last: int) -> Iterator[np.ndarray]:
        """The ids of the documents at places ``first`` to ``last - 1``, checked against their sums."""
        zstd = zstandard.ZstdDecompressor()
        begin = int(self._ends[first] - self.sizes[first, 0])
        data = memoryview(self._source.read_at(int(self._ends[last - 1]) - begin, begin))
        for i in range(first, last):
            end = int(self._ends[i]) - begin
            ids = zstd.decompress(data[end - int(self.sizes[i, 0]): end])
            if checksum(ids) != self._sums[i]:
                raise ValueError(f"damaged frame {i}")
            yield np.frombuffer(ids, self._type)

    def __iter__(self) -> Iterator[tuple[object, np.ndarray]]:
        first = 0
        while first < len(self.doc_ids):
            begin = self._ends[first] - self.sizes[first, 0]
            last = max(first + 1, int(np.searchsorted(self._ends, begin + READ_BYTES, "right")))
            yield from zip(self.doc_ids[first:last], self.read(first, last), strict=True)
            first = last


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = END_ID, folder: str | None = None) -> DataFrame:
    """Encode ``docs(doc_id, text)`` to files in ascending ``doc_id`` order; one row for each file.

    The result has ``part`` (the files' order), ``path``, ``n_docs``, ``n_tokens`` and ``start``, the number
    of ids in all files before it.  Every document ends with ``end_id``; a null or empty text is that id
    alone.  Null ids come first, rows with equal ids follow each other by text.  A task that is run
    again writes a file of its own, and only the files listed belong to the result.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token-files")
    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get(), Encoder(tokenizer)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.tokens"
        docs_written = tokens = 0
        with store.open_output_stream(f"{root}/{name}") as sink:
            out = TokenFileWriter(sink, encode.size > 1 << 16)
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.encode(batch["text"]), strict=True):
                    out.add(doc_id, np.append(ids, np.uint32(end_id)))
                    docs_written, tokens = docs_written + 1, tokens + len(ids) + 1
            out.close()
        yield pa.RecordBatch.from_pydict(
            {"part": [task.partitionId()], "path": [f"{folder}/{name}"], "n_docs": [docs_written], "n_tokens": [tokens]}
        )

    files = stored(ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"), "token-files")
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    return files.where("n_docs > 0").withColumn("start", before)


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32[, ids])`` of every document in the files listed.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the unsigned CRC-32 of the ids as
    little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    rows: list[tuple] = []
                    held = 0
                    for doc_id, ids in TokenFile(source):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), ids))
                        start, held = start + len(ids), held + len(ids)
                        if held > 1 << 21:
                            yield _batch(rows, with_ids)
                            rows, held = [], 0
                    yield _batch(rows, with_ids)

    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, schema)


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    arrays = [pa.array(c, pa.int64()) for c in columns[:4]]
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    if with_ids:
        arrays.append(pa.array([x.astype(np.int32) for x in columns[4]], pa.list_(pa.int32())))
        names.append("ids")
    return pa.RecordBatch.from_arrays(arrays, names)
