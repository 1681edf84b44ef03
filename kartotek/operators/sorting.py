"""Global ordering with consecutive positions, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the key, each row gets
its index inside its partition, and a small table of per-partition counts
(one row per partition) turns those indices into global positions.  The
sorted, numbered rows are checkpointed first so that both passes see the same
partition boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartotek.sources.snapshots import checkpointed

ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_position(df: DataFrame, key: str, name: str = "position") -> DataFrame:
    """Add a 1-based ``position`` in ascending ``key`` order (ties broken arbitrarily).

    The result has ``name`` first, then the input columns.
    """
    cols = df.columns
    numbered = checkpointed(
        df.repartitionByRange(F.col(key).asc_nulls_last())
        .sortWithinPartitions(F.col(key).asc_nulls_last())
        .select(
            F.spark_partition_id().alias("_part"),
            (F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)).alias("_row"),
            *cols,
        )
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: the partition count bounds this table, so it is broadcast.
    return numbered.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row") + 1).alias(name), *cols
    )


DAY_MICROS = 86_400_000_000


def _by_day(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("_day", F.floor(F.unix_micros(time_col) / DAY_MICROS))


def numbered_per_key(
    df: DataFrame, key: str, time_col: str, tie_values: list[Column], number: str, next_time: str
) -> DataFrame:
    """Add a 1-based ``number`` per ``key`` in (``time_col``, ``tie_values``) order and ``next_time``.

    ``tie_values`` sort ascending (encode nulls-last as ``[c.isNull(), c]``).
    ``next_time`` is the next row's ``time_col`` within the key (null for the
    last).  A window over the whole key would put a key with a third of all
    rows into one task; instead rows are numbered inside (key, day) groups and
    a small table of per-day counts (one row per key and day) supplies each
    day's offset and the first time of the following day.
    """
    rows = _by_day(df, time_col)
    local = Window.partitionBy(key, "_day").orderBy(F.col(time_col), *tie_values)
    numbered = rows.select(
        "*",
        F.row_number().over(local).alias("_n"),
        F.lead(time_col).over(local).alias("_next_local"),
    )
    days = rows.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_rows"), F.min(time_col).alias("_first"))
    per_key = Window.partitionBy(key).orderBy("_day")
    offsets = days.select(
        key,
        "_day",
        F.coalesce(F.sum("_rows").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first").over(per_key).alias("_next_day_first"),
    )
    return numbered.join(offsets, [key, "_day"]).select(
        *df.columns,
        (F.col("_offset") + F.col("_n")).cast("int").alias(number),
        F.coalesce(F.col("_next_local"), F.col("_next_day_first")).alias(next_time),
    )


def with_previous(df: DataFrame, key: str, time_col: str, tie_values: list[Column], value: str) -> DataFrame:
    """Add ``_prev`` (the previous row's ``value`` within the key) and ``_has_prev``.

    Same split as :func:`numbered_per_key`: the previous row is looked up
    inside (key, day) groups, and for a day's first row it is the last row of
    the key's previous day, taken from a table with one row per key and day.
    """
    rows = _by_day(df, time_col)
    local = Window.partitionBy(key, "_day").orderBy(F.col(time_col), *tie_values)
    staged = rows.select("*", F.row_number().over(local).alias("_n"), F.lag(value).over(local).alias("_lag_local"))
    order = F.struct(F.col(time_col), *[t.alias(f"_t{i}") for i, t in enumerate(tie_values)])
    days = rows.groupBy(key, "_day").agg(F.max_by(F.struct(F.col(value).alias("v")), order).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_day")
    carried = days.select(key, "_day", F.lag("_last").over(per_key).alias("_prev_day"))
    first = F.col("_n") == 1
    return staged.join(carried, [key, "_day"]).select(
        *df.columns,
        F.when(first, F.col("_prev_day.v")).otherwise(F.col("_lag_local")).alias("_prev"),
        F.when(first, F.col("_prev_day").isNotNull()).otherwise(F.lit(True)).alias("_has_prev"),
    )


def running_sum_by_rank(df: DataFrame, rank: str, value: str, out: str, block: int = 100_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows with a rank up to this row's.

    ``rank`` holds consecutive positions (see :func:`with_position`).  Rows
    are cut into blocks of ``block`` ranks: each block's running sum is a
    window over at most ``block`` rows, and the totals of earlier blocks come
    from a table with one row per block.
    """
    blocked = df.withColumn("_block", F.floor((F.col(rank) - 1) / block))
    totals = blocked.groupBy("_block").agg(F.sum(value).alias("_block_sum"))
    before = totals.select(
        "_block",
        F.coalesce(
            F.sum("_block_sum").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    within = Window.partitionBy("_block").orderBy(rank).rowsBetween(Window.unboundedPreceding, 0)
    return blocked.join(before, "_block").select(
        *df.columns, (F.col("_before") + F.sum(value).over(within)).alias(out)
    )
