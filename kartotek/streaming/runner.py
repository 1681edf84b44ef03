"""Running incremental jobs with Structured Streaming.

Sources are folders (or single files) of Parquet that grow as new files land;
the file source remembers which files it has processed in the query's
checkpoint.  Each micro-batch is handed to a function that writes its output
to a folder named after the batch id, replacing whatever an interrupted
attempt of the same batch left there.  Spark replays an uncommitted batch
with the same input after a restart, so every batch's output exists exactly
once: a stop loses nothing and duplicates nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A streaming scan of Parquet files under ``path``.

    ``path`` may be a landing folder or one file; a file is read through a
    glob that matches only itself, because the file source lists folders.
    """
    if path.endswith(".parquet") and os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None
) -> None:
    """Process everything available now, batch by batch, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one batch's rows to ``sink/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all committed batches of a sink (those before ``before`` if given).

    The batch id is kept as column ``batch_id``.
    """
    full = f"{schema}, {BATCH} BIGINT"
    try:
        df = spark.read.schema(full).option("basePath", sink).parquet(sink)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)  # no batch has written yet
    return df if before is None else df.where(F.col(BATCH) < before)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None) -> Iterator[None]:
    """Start a stateful query with ``n`` state partitions (default: the cluster's cores).

    A streaming aggregation keeps the partition count it first started with
    in its checkpoint; the small per-hour or per-day state of these jobs does
    not need the session's batch shuffle width.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)
