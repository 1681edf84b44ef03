"""A published directory kept current with small change sets.

The store is a base snapshot plus numbered change sets (inserts, updates and
deletes by key).  Publishing a change set writes only the changed rows; the
current directory is the base with the latest change per key applied on
read.  A change set is written to its own numbered folder with overwrite, so
republishing the same number after a stop replaces it instead of applying it
twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.sources.snapshots import read_snapshot, write_snapshot

DIRECTORY_SCHEMA = (
    "identifier BIGINT, name STRING, adresse STRING, postnummer INT, poststed STRING, "
    "landkode STRING, land STRING"
)
CHANGE_SCHEMA = DIRECTORY_SCHEMA + ", op STRING"
UPSERT, DELETE = "upsert", "delete"


def publish_base(directory: DataFrame, store: str) -> str:
    return write_snapshot(directory.select(*C.DIRECTORY_COLUMNS), f"{store}/base")


def change_set(old: DataFrame, new: DataFrame, key: str = C.IDENTIFIER) -> DataFrame:
    """Rows to upsert (added or changed in ``new``) and keys to delete."""
    value_cols = [c for c in C.DIRECTORY_COLUMNS if c != key]
    o = old.select(key, F.struct(*value_cols).alias("_o"))
    n = new.select(key, F.struct(*value_cols).alias("_n"))
    j = o.join(n, key, "full_outer")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}"))
    op = F.when(F.col("_n").isNull(), DELETE).when(F.col("_o").isNull() | ~same, UPSERT)
    return j.select(key, *[F.col(f"_n.{c}").alias(c) for c in value_cols], op.alias("op")).where(
        F.col("op").isNotNull()
    )


def publish_changes(changes: DataFrame, store: str, version: int) -> str:
    return write_snapshot(changes, f"{store}/changes/version={version}")


def read_current(spark: SparkSession, store: str, versions: int | None = None) -> DataFrame:
    """The directory with change sets 1..``versions`` applied in order; all that the store has if not given."""
    base = read_snapshot(spark, f"{store}/base", DIRECTORY_SCHEMA)
    if versions == 0:
        return base
    try:
        changes = spark.read.schema(CHANGE_SCHEMA + ", version INT").parquet(f"{store}/changes")
    except AnalysisException as err:
        if versions is not None or "PATH_NOT_FOUND" not in str(err):
            raise
        return base  # nothing has been published since
    if versions is not None:
        changes = changes.where(F.col("version") <= versions)
    latest = changes.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(C.IDENTIFIER).orderBy(F.col("version").desc()))
    ).where(F.col("_rn") == 1)
    kept = base.join(latest.select(C.IDENTIFIER), C.IDENTIFIER, "left_anti")
    upserts = latest.where(F.col("op") == UPSERT).select(*C.DIRECTORY_COLUMNS)
    return kept.unionByName(upserts)
