"""Incremental jobs over the participant feed.

* ``ingest_feed_stream``: validate rows as they arrive, quarantine invalid
  ones and keep the first arrival per organisation number.
* ``new_candidate_alerts``: one alert per organisation the first time it is
  reported without credit-note capability.
* ``feed_lag_by_day``: arrival lag per UTC day of arrival.

First-arrival jobs reduce each micro-batch to one row per key with a grouped
``min`` (combined map-side, so a flooding key is cheap), then drop keys an
earlier batch already emitted with an anti join against the job's own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.ordering import asc_nulls_last, first_by
from kartotek.operators import participants as P
from kartotek.plans.participants import KEY_SQL, VALID_SQL
from kartotek.sources import snapshots
from kartotek.sources.tables import PARTICIPANT_FEED_SCHEMA, table_path
from kartotek.streaming.runner import read_batches, run_until_caught_up, state_partitions, stream_source, write_batch

FEED_ROW_SCHEMA = (
    "identifier BIGINT, name STRING, EHF_CREDITNOTE_2_0 STRING, EHF_INVOICE_2_0 STRING, "
    "EHF_ORDER_2_0 STRING, registered_at TIMESTAMP, fetched_at TIMESTAMP"
)
REJECT_SCHEMA = "raw_identifier STRING, name STRING, fetched_at TIMESTAMP"
ALERT_SCHEMA = "identifier BIGINT, name STRING, first_seen TIMESTAMP"
LAG_SCHEMA = "day DATE, rows BIGINT, late_rows BIGINT, unknown BIGINT, max_lag_seconds BIGINT"
MICROS_PER_DAY = 86_400_000_000

STREAM_FEED_INGEST_SQL = f"""
SELECT identifier, name, EHF_CREDITNOTE_2_0, EHF_INVOICE_2_0, EHF_ORDER_2_0, registered_at, fetched_at FROM (
  SELECT {KEY_SQL} AS identifier, *  EXCLUDE (identifier),
         row_number() OVER (PARTITION BY {KEY_SQL}
             ORDER BY fetched_at NULLS LAST, name NULLS LAST, EHF_CREDITNOTE_2_0 NULLS LAST,
                      EHF_INVOICE_2_0 NULLS LAST, EHF_ORDER_2_0 NULLS LAST, registered_at NULLS LAST) AS rn
  FROM participant_feed WHERE {VALID_SQL}
) WHERE rn = 1
"""

STREAM_NEW_CANDIDATES_SQL = f"""
SELECT identifier, name, fetched_at AS first_seen FROM (
  SELECT {KEY_SQL} AS identifier, name, fetched_at,
         row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY fetched_at NULLS LAST, name NULLS LAST) AS rn
  FROM participant_feed WHERE {VALID_SQL} AND EHF_CREDITNOTE_2_0 = 'Nei'
) WHERE rn = 1
"""

STREAM_FEED_LAG_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(fetched_at) - epoch_us(registered_at) > 86400000000) AS BIGINT)
         AS late_rows,
       CAST(count(*) FILTER (WHERE registered_at IS NULL) AS BIGINT) AS unknown,
       CAST(max(floor((epoch_us(fetched_at) - epoch_us(registered_at)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM participant_feed GROUP BY 1
"""


def _first_arrivals(valid: DataFrame) -> DataFrame:
    """Per key the earliest row: fetched_at, then name, the flags and registered_at, nulls last."""
    cols = [C.NAME, *C.FLAG_COLUMNS, "registered_at", "fetched_at"]
    order = asc_nulls_last("fetched_at")
    for c in (C.NAME, *C.FLAG_COLUMNS, "registered_at"):
        order += asc_nulls_last(c)
    return valid.groupBy(C.IDENTIFIER).agg(first_by(order, cols, "r")).select(
        C.IDENTIFIER, *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def ingest_feed_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> dict[str, str]:
    """Run the ingest over ``source`` until caught up; returns the sink folders."""
    rows_sink, rejects_sink = f"{out_dir}/first_rows", f"{out_dir}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(P.feed_rejects(batch), rejects_sink, batch_id)
        emitted = read_batches(spark, rows_sink, FEED_ROW_SCHEMA, before=batch_id).select(C.IDENTIFIER)
        fresh = _first_arrivals(P.valid_feed_rows(batch)).join(emitted, C.IDENTIFIER, "left_anti")
        write_batch(fresh, rows_sink, batch_id)
        batch.unpersist()

    stream = stream_source(spark, source, PARTICIPANT_FEED_SCHEMA, max_files)
    run_until_caught_up(stream, process, f"{out_dir}/_checkpoint")
    return {"rows": rows_sink, "rejects": rejects_sink}


def new_candidate_alerts(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> str:
    """Alert once per key at its first 'Nei' row; returns the alert sink."""
    sink = f"{out_dir}/alerts"

    def process(batch: DataFrame, batch_id: int) -> None:
        nei = P.valid_feed_rows(batch.select(C.IDENTIFIER, C.NAME, C.CREDITNOTE_FLAG, "fetched_at")).where(
            F.col(C.CREDITNOTE_FLAG) == C.FLAG_NO
        )
        order = asc_nulls_last("fetched_at") + asc_nulls_last(C.NAME)
        first = nei.groupBy(C.IDENTIFIER).agg(first_by(order, [C.NAME, "fetched_at"], "r")).select(
            C.IDENTIFIER, F.col(f"r.{C.NAME}").alias(C.NAME), F.col("r.fetched_at").alias("first_seen")
        )
        emitted = read_batches(spark, sink, ALERT_SCHEMA, before=batch_id).select(C.IDENTIFIER)
        write_batch(first.join(emitted, C.IDENTIFIER, "left_anti"), sink, batch_id)

    stream = stream_source(spark, source, PARTICIPANT_FEED_SCHEMA, max_files)
    run_until_caught_up(stream, process, f"{out_dir}/_checkpoint")
    return sink


def feed_lag_by_day(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> str:
    """Per UTC arrival day: rows, rows over 24 hours late, unknown lag and the largest lag.

    A streaming aggregation keeps one state row per day; each batch emits the
    days it updated and the newest emission per day is the day's figure.
    """
    sink = f"{out_dir}/days"
    feed = stream_source(spark, source, PARTICIPANT_FEED_SCHEMA, max_files)
    lag_us = F.unix_micros("fetched_at") - F.unix_micros("registered_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / MICROS_PER_DAY).cast("int"))
    agg = feed.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag_us > MICROS_PER_DAY).alias("late_rows"),
        F.count_if(F.col("registered_at").isNull()).alias("unknown"),
        F.max(F.floor(lag_us / 1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    with state_partitions(spark):
        query = (
            agg.writeStream.outputMode("update")
            .foreachBatch(process)
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return sink


def latest_per_key(spark: SparkSession, sink: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest emitted row per key of an update-mode sink."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    rows = read_batches(spark, sink, schema)
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival per organisation number from the feed read as a stream."""
    out = snapshots.new_run_dir(spark, "stream_feed_ingest")
    sinks = ingest_feed_stream(spark, table_path(data_dir, C.PARTICIPANT_FEED), out)
    return read_batches(spark, sinks["rows"], FEED_ROW_SCHEMA).drop("batch_id")


def stream_new_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per organisation first reported without credit-note capability."""
    out = snapshots.new_run_dir(spark, "stream_new_candidates")
    sink = new_candidate_alerts(spark, table_path(data_dir, C.PARTICIPANT_FEED), out)
    return read_batches(spark, sink, ALERT_SCHEMA).drop("batch_id")


def stream_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag of feed rows per UTC day of arrival."""
    out = snapshots.new_run_dir(spark, "stream_feed_lag")
    sink = feed_lag_by_day(spark, table_path(data_dir, C.PARTICIPANT_FEED), out)
    return latest_per_key(spark, sink, LAG_SCHEMA, ["day"])
