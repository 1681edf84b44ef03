"""Live counts of search requests per hour and output format.

A streaming aggregation over one-hour tumbling windows (aligned to whole UTC
hours, as windows are aligned to the epoch) keeps one state row per hour and
format.  Each batch records the windows it changed, and emits once every
window that a request of a later hour has closed.  No watermark is set, so a
request that arrives after its hour was emitted still counts: the new count is
written as a correction.  The newest record of a window is its count; the
state is a few rows per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.patterns import output_format_col
from kartotek.sources import snapshots
from kartotek.sources.tables import SEARCH_REQUESTS_SCHEMA, table_path
from kartotek.streaming.feed import latest_per_key
from kartotek.streaming.runner import read_batches, state_partitions, stream_source, write_batch

COUNTS_SCHEMA = "window_start TIMESTAMP, format STRING, requests BIGINT, full_listings BIGINT"

STREAM_SEARCH_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', requested_at)) AS window_start,
       CASE lower(encoding) WHEN 'csv' THEN 'csv' WHEN 'html' THEN 'html' ELSE 'json' END AS format,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE postnummer = '' AND name = '' AND adresse = '' AND poststed = ''
                                 AND land = '' AND landkode = '' AND identifier = '') AS BIGINT) AS full_listings
FROM search_requests GROUP BY 1, 2
"""


def hourly_counts_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> str:
    """Run the hourly count until caught up; returns the sink of window updates.

    Next to it, ``complete`` receives each window exactly once, in the batch
    where a request of a later hour has been seen, and ``corrections`` the new
    counts of windows that changed after that.
    """
    sink = f"{out_dir}/windows"
    complete, corrections = f"{out_dir}/complete", f"{out_dir}/corrections"
    requests = stream_source(spark, source, SEARCH_REQUESTS_SCHEMA, max_files)
    empty = None
    for c in C.SEARCH_CRITERIA:
        e = F.col(c) == ""
        empty = e if empty is None else (empty & e)
    counts = requests.groupBy(
        F.window("requested_at", "1 hour").alias("w"), output_format_col(F.col("encoding")).alias("format")
    ).agg(F.count(F.lit(1)).alias("requests"), F.count_if(empty).alias("full_listings"))
    out = counts.select(F.col("w.start").alias("window_start"), "format", "requests", "full_listings")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)
        updates = read_batches(spark, sink, COUNTS_SCHEMA)
        newest = updates.agg(F.max("window_start").alias("m")).first()["m"]
        latest = latest_per_key(spark, sink, COUNTS_SCHEMA, ["window_start", "format"])
        emitted = read_batches(spark, complete, COUNTS_SCHEMA, before=batch_id).select("window_start").distinct()
        closed = latest.where(F.col("window_start") < F.lit(newest)) if newest is not None else latest.limit(0)
        write_batch(closed.join(emitted, "window_start", "left_anti"), complete, batch_id)
        write_batch(batch.join(emitted, "window_start", "left_semi"), corrections, batch_id)

    with state_partitions(spark):
        query = (
            out.writeStream.outputMode("update")
            .foreachBatch(process)
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return sink


def stream_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and unfiltered listings per UTC hour and output format: the newest count of every window."""
    out = snapshots.new_run_dir(spark, "stream_search_counts")
    sink = hourly_counts_stream(spark, table_path(data_dir, C.SEARCH_REQUESTS), out)
    return latest_per_key(spark, sink, COUNTS_SCHEMA, ["window_start", "format"])
