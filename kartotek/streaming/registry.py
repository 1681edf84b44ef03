"""The registry kept current from the change stream.

Events arrive in publication order.  Each micro-batch:

1. drops redeliveries (within the batch, and of events an earlier batch
   already handled);
2. marks an event late when its ``changed_at`` lies more than seven days
   before the largest ``changed_at`` among events published strictly earlier:
   earlier batches are summarised by three carried values (latest
   publication time, the maximum before it and the maximum at it), the batch
   itself by the day-bucketed running maximum;
3. writes late events to a side table and on-time events to the applied
   table, both under the batch id, plus the carried values;
4. merges the on-time events into the stored registry: for every
   organisation the batch touches, the winning version among its stored
   version (or extract row) and the new events is written under the batch
   id, deletes included so that an older event cannot revive an
   organisation.

The current registry is, per organisation, the latest of its extract row
and its merged versions (the upsert rule of
:func:`kartotek.operators.changes.apply_changes`).  That rule is a maximum,
so batch boundaries never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.operators import changes as CH
from kartotek.plans.changes import APPLY_REGISTRY_CHANGES_SQL
from kartotek.sources import snapshots
from kartotek.sources.tables import REGISTRY_CHANGES_SCHEMA, registry_units, table_path
from kartotek.streaming.runner import read_batches, run_until_caught_up, stream_source, write_batch

EVENT_SCHEMA = (
    "change_id BIGINT, organisasjonsnummer STRING, change_type STRING, changed_at TIMESTAMP, "
    "published_at TIMESTAMP, navn STRING, forretningsadresse_adresse STRING, "
    "forretningsadresse_postnummer STRING, forretningsadresse_poststed STRING, "
    "forretningsadresse_landkode STRING, forretningsadresse_land STRING"
)
LATE_SCHEMA = (
    "change_id BIGINT, organisasjonsnummer STRING, change_type STRING, changed_at TIMESTAMP, "
    "published_at TIMESTAMP, delay_seconds BIGINT"
)
PROGRESS_SCHEMA = "last_published TIMESTAMP, max_before TIMESTAMP, max_at TIMESTAMP"
VERSION_SCHEMA = (
    "organisasjonsnummer STRING, _date TIMESTAMP, _is_event INT, change_id BIGINT, change_type STRING, "
    "navn STRING, forretningsadresse_adresse STRING, forretningsadresse_postnummer STRING, "
    "forretningsadresse_poststed STRING, forretningsadresse_landkode STRING, forretningsadresse_land STRING, "
    "organisasjonsform STRING"
)

# DuckDB: distinct events with the largest changed_at published strictly earlier.
_PRIOR_SQL = """
WITH e AS (SELECT DISTINCT * FROM registry_changes)
SELECT e.*, (SELECT max(x.changed_at) FROM e x WHERE x.published_at < e.published_at) AS prior FROM e
"""
STREAM_LATE_CHANGES_SQL = f"""
SELECT change_id, organisasjonsnummer, change_type, changed_at, published_at,
       CAST(floor((epoch_us(published_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM ({_PRIOR_SQL}) WHERE epoch_us(changed_at) < epoch_us(prior) - 7 * 86400000000
"""
STREAM_REGISTRY_UPSERT_SQL = APPLY_REGISTRY_CHANGES_SQL.replace(
    "FROM (SELECT DISTINCT * FROM registry_changes)",
    f"FROM ({_PRIOR_SQL}) WHERE prior IS NULL OR epoch_us(changed_at) >= epoch_us(prior) - 7 * 86400000000",
)


def _carried_prior(progress: dict | None) -> F.Column:
    """Largest ``changed_at`` of earlier batches published strictly before each event."""
    if progress is None or progress["last_published"] is None:
        return F.lit(None).cast("timestamp")
    last = F.lit(progress["last_published"]).cast("timestamp")
    before = F.lit(progress["max_before"]).cast("timestamp")
    at = F.lit(progress["max_at"]).cast("timestamp")
    return F.when(F.col("published_at") > last, F.greatest(before, at)).otherwise(before)


def upsert_stream(
    spark: SparkSession, source: str, extract: DataFrame, out_dir: str, max_files: int | None = None
) -> dict[str, str]:
    """Run the change stream over ``extract`` until caught up; returns the sink folders.

    ``registry`` holds, per batch, the merged winning version of every
    organisation the batch touched (deletes kept as such, so an older event
    arriving later cannot bring an organisation back).
    """
    applied_sink, late_sink, progress_sink = f"{out_dir}/applied", f"{out_dir}/late", f"{out_dir}/progress"
    registry_sink = f"{out_dir}/registry"

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(spark, applied_sink, EVENT_SCHEMA, before=batch_id).select("change_id").unionByName(
            read_batches(spark, late_sink, LATE_SCHEMA, before=batch_id).select("change_id")
        )
        events = CH.distinct_events(batch).join(seen, "change_id", "left_anti").persist()
        done = read_batches(spark, progress_sink, PROGRESS_SCHEMA, before=batch_id)
        last = done.orderBy(F.col("batch_id").desc()).limit(1).collect()
        progress = last[0].asDict() if last else None
        scored = CH.with_prior_max(events).withColumn(
            "_prior", F.greatest(F.col("_prior"), _carried_prior(progress))
        ).persist()
        late = CH.is_late(F.col("_prior"), CH.ALLOWANCE_DAYS)
        write_batch(scored.where(late).select(*CH.LATE_COLUMNS, CH.delay_seconds().alias("delay_seconds")), late_sink, batch_id)
        on_time = scored.where(~late).drop("_prior")
        write_batch(on_time, applied_sink, batch_id)
        # Merge the batch into the stored registry for the organisations it touches.
        touched = on_time.select("organisasjonsnummer").distinct()
        stored = read_batches(spark, registry_sink, VERSION_SCHEMA, before=batch_id).drop("batch_id")
        versions = (
            CH.extract_versions(extract.join(touched, "organisasjonsnummer", "left_semi"))
            .unionByName(stored.join(touched, "organisasjonsnummer", "left_semi"))
            .unionByName(CH.event_versions(on_time))
        )
        write_batch(CH.latest_versions(versions), registry_sink, batch_id)
        # Carry the batch forward: latest publication time, maxima before and at it.
        summary = events.agg(F.max("published_at").alias("p")).first()
        p_batch = summary["p"]
        old_last = progress["last_published"] if progress else None
        new_last = max(x for x in (old_last, p_batch) if x is not None) if (old_last or p_batch) else None
        if new_last is not None:
            lit_last = F.lit(new_last).cast("timestamp")
            stats = events.agg(
                F.max(F.when(F.col("published_at") < lit_last, F.col("changed_at"))).alias("b"),
                F.max(F.when(F.col("published_at") == lit_last, F.col("changed_at"))).alias("a"),
            ).first()
            befores = [stats["b"]]
            ats = [stats["a"]]
            if progress:
                befores.append(progress["max_before"])
                (ats if old_last == new_last else befores).append(progress["max_at"])
            row = (new_last, max([b for b in befores if b is not None], default=None),
                   max([a for a in ats if a is not None], default=None))
            write_batch(spark.createDataFrame([row], PROGRESS_SCHEMA), progress_sink, batch_id)
        scored.unpersist()
        events.unpersist()

    stream = stream_source(spark, source, REGISTRY_CHANGES_SCHEMA, max_files)
    run_until_caught_up(stream, process, f"{out_dir}/_checkpoint")
    return {"applied": applied_sink, "late": late_sink, "progress": progress_sink, "registry": registry_sink}


def current_registry(spark: SparkSession, extract: DataFrame, registry_sink: str) -> DataFrame:
    """The stored registry: per organisation the latest of its extract row and its merged versions."""
    stored = read_batches(spark, registry_sink, VERSION_SCHEMA).drop("batch_id")
    return CH.present(CH.latest_versions(CH.extract_versions(extract).unionByName(stored)))


def compact_registry(spark: SparkSession, extract: DataFrame, registry_sink: str, base_path: str) -> int:
    """Fold the extract and every stored batch into one base of winning versions.

    Writes the base to ``base_path`` (a new folder) and returns the last batch
    id it contains; later reads combine the base with the batches after it
    (:func:`current_registry_from_base`), so old batch folders need not be
    read again.
    """
    stored = read_batches(spark, registry_sink, VERSION_SCHEMA)
    upto = stored.agg(F.max("batch_id").alias("b")).first()["b"]
    versions = CH.extract_versions(extract).unionByName(stored.drop("batch_id"))
    snapshots.write_snapshot(CH.latest_versions(versions), base_path)
    return -1 if upto is None else int(upto)


def current_registry_from_base(spark: SparkSession, base_path: str, registry_sink: str, after: int) -> DataFrame:
    """The stored registry from a compacted base and the batches written after it."""
    base = snapshots.read_snapshot(spark, base_path, VERSION_SCHEMA)
    newer = read_batches(spark, registry_sink, VERSION_SCHEMA).where(F.col("batch_id") > after).drop("batch_id")
    return CH.present(CH.latest_versions(base.unionByName(newer)))


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after the change stream, late events left out."""
    out = snapshots.new_run_dir(spark, "stream_registry_upsert")
    extract = registry_units(spark, data_dir)
    sinks = upsert_stream(spark, table_path(data_dir, C.REGISTRY_CHANGES), extract, out)
    return current_registry(spark, extract, sinks["registry"])


def stream_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change stream's side output: events too late to apply automatically."""
    out = snapshots.new_run_dir(spark, "stream_late_changes")
    sinks = upsert_stream(spark, table_path(data_dir, C.REGISTRY_CHANGES), registry_units(spark, data_dir), out)
    return read_batches(spark, sinks["late"], LATE_SCHEMA).drop("batch_id")
