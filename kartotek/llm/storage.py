"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartotek.sources.snapshots import new_run_dir

#: Keys that may be sent to every executor at once: 16 bytes each, so at most about 64 MB.
BROADCAST_KEYS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, which cuts its lineage and survives lost executors."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def having_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``on`` columns occur in the stored table ``keys`` of short keys.

    Up to ``BROADCAST_KEYS`` keys go to every executor, so ``df`` is filtered where it is read; more
    keys are joined through a shuffle.
    """
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, on, "left_semi")
