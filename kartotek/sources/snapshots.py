"""Table snapshots in the shared work folder.

Stored tables are immutable Parquet snapshots.  A job never overwrites the
path it reads: each run writes under a fresh run folder, and a retried run
overwrites only its own partial output, so a rerun after a lost executor or a
stopped driver leaves no duplicate rows.

The work folder is the cluster's shared ``spark.checkpoint.dir``.  Only a
local session without that setting (tests, a laptop) gets a private
temporary folder; a cluster session must name one.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and published tables."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and spark.sparkContext.getCheckpointDir():
        # Spark appends a folder of its own for the application.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="kartotek-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/kartotek/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing a partial earlier attempt.

    Spark's file committer publishes the files only when every task has
    finished, so readers never see half a snapshot.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Scan a stored snapshot with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    This cuts its lineage as a checkpoint does, but its size is that of its files.  A checkpoint keeps the size
    estimated for its plan, which joins multiply: over the rounds of a loop that number gets so many digits that
    it fills the Spark driver's memory.
    """
    return read_snapshot(df.sparkSession, write_snapshot(df, new_run_dir(df.sparkSession, job)), df.schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterative plan through the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy per-row work over every core when the scan gives too few tasks.

    A small file with one row group is read by one task; at scale the scan
    already yields many more partitions than cores and this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
