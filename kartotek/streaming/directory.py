"""Keep the published directory current as feed rows and registry changes arrive.

Both inputs are read as one stream (feed rows and change events side by
side in a common row layout).  Each micro-batch touches a set of
organisation numbers; only those are recomputed:

* participants: the surviving feed row per key is a ``min`` over all rows
  seen, so a batch writes each touched key's batch minimum and the current
  participant is the minimum over all batches;
* registry: the batch's new events are stored, and a touched organisation's
  current record is the upsert of its extract row and all its stored events;
* directory: the touched keys' rows are rebuilt from those two and compared
  with the published rows; only the difference (inserts, updates, deletes)
  is published as the batch's change set.

Every rule used is order-independent (minimum, latest version), so the
directory after the stream equals the batch build over the current registry,
whatever the batch boundaries.  Events are applied as they arrive; the
change-stream upsert job diverts late ones separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.keys import key_of, key_text, valid_key
from kartotek.functions.ordering import asc_nulls_last, first_by
from kartotek.operators import changes as CH
from kartotek.operators import participants as P
from kartotek.operators import registry as R
from kartotek.plans.changes import REFRESH_DIRECTORY_FROM_CHANGES_SQL
from kartotek.sources import directory_store, snapshots
from kartotek.sources.tables import (
    PARTICIPANT_FEED_SCHEMA,
    REGISTRY_CHANGES_SCHEMA,
    registry_units,
    table_path,
)
from kartotek.streaming.registry import EVENT_SCHEMA
from kartotek.streaming.runner import read_batches, run_until_caught_up, stream_source, write_batch

PARTICIPANT_SCHEMA = "identifier BIGINT, name STRING, EHF_CREDITNOTE_2_0 STRING"
STREAM_DIRECTORY_MAINTENANCE_SQL = REFRESH_DIRECTORY_FROM_CHANGES_SQL

_ROW = [
    ("kind", "string"), ("identifier", "string"), ("name", "string"), ("EHF_CREDITNOTE_2_0", "string"),
    ("change_id", "bigint"), ("organisasjonsnummer", "string"), ("change_type", "string"),
    ("changed_at", "timestamp"), ("published_at", "timestamp"), ("navn", "string"),
] + [(c, "string") for c in C.REGISTRY_ADDRESS_COLUMNS]


def _common(df: DataFrame, kind: str) -> DataFrame:
    cols = []
    for name, typ in _ROW:
        if name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def _participant_minima(feed_rows: DataFrame) -> DataFrame:
    valid = feed_rows.where(valid_key(C.IDENTIFIER)).select(
        key_of(C.IDENTIFIER).alias(C.IDENTIFIER), C.NAME, C.CREDITNOTE_FLAG
    )
    order = asc_nulls_last(C.NAME) + asc_nulls_last(C.CREDITNOTE_FLAG)
    return valid.groupBy(C.IDENTIFIER).agg(first_by(order, [C.NAME, C.CREDITNOTE_FLAG], "p")).select(
        C.IDENTIFIER, F.col(f"p.{C.NAME}").alias(C.NAME), F.col(f"p.{C.CREDITNOTE_FLAG}").alias(C.CREDITNOTE_FLAG)
    )


def maintain_directory(
    spark: SparkSession, feed_source: str, changes_source: str, extract: DataFrame, out_dir: str,
    max_files: int | None = None,
) -> tuple[str, list[int]]:
    """Run the upkeep stream until caught up; returns the store and the versions published by this run.

    A run that finds nothing new publishes none, and the store stays as it is.
    """
    people_sink, events_sink, store = f"{out_dir}/participants", f"{out_dir}/events", f"{out_dir}/directory"
    directory_store.publish_base(spark.createDataFrame([], directory_store.DIRECTORY_SCHEMA), store)
    versions: list[int] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        feed_rows = batch.where(F.col("kind") == "feed")
        minima = _participant_minima(feed_rows)
        write_batch(minima, people_sink, batch_id)
        seen = read_batches(spark, events_sink, EVENT_SCHEMA, before=batch_id).select("change_id")
        events = CH.distinct_events(batch.where(F.col("kind") == "change")).join(seen, "change_id", "left_anti")
        write_batch(events.select(*[c.strip().split(" ")[0] for c in EVENT_SCHEMA.split(",")]), events_sink, batch_id)

        touched = minima.select(C.IDENTIFIER).unionByName(
            R.with_lookup_key(events.select(C.REGISTRY_KEY)).select(F.col("_key").alias(C.IDENTIFIER))
        ).where(F.col(C.IDENTIFIER).isNotNull()).distinct().persist()
        touched_text = touched.select(key_text(C.IDENTIFIER).alias(C.REGISTRY_KEY))

        people = read_batches(spark, people_sink, PARTICIPANT_SCHEMA).join(touched, C.IDENTIFIER, "left_semi")
        order = asc_nulls_last(C.NAME) + asc_nulls_last(C.CREDITNOTE_FLAG)
        current_people = people.groupBy(C.IDENTIFIER).agg(first_by(order, [C.NAME, C.CREDITNOTE_FLAG], "p")).select(
            C.IDENTIFIER, F.col(f"p.{C.NAME}").alias(C.NAME), F.col(f"p.{C.CREDITNOTE_FLAG}").alias(C.CREDITNOTE_FLAG)
        )
        stored_events = read_batches(spark, events_sink, EVENT_SCHEMA).drop("batch_id")
        registry_now = CH.apply_changes(
            extract.join(touched_text, C.REGISTRY_KEY, "left_semi"),
            stored_events.join(touched_text, C.REGISTRY_KEY, "left_semi"),
        )
        found = R.lookup(P.candidates(current_people), registry_now)
        new_rows = P.candidates(current_people).join(R.clean_addresses(found), C.IDENTIFIER).select(
            *C.DIRECTORY_COLUMNS
        )
        old_rows = directory_store.read_current(spark, store, batch_id).join(touched, C.IDENTIFIER, "left_semi")
        directory_store.publish_changes(directory_store.change_set(old_rows, new_rows), store, batch_id + 1)
        versions.append(batch_id + 1)
        touched.unpersist()
        batch.unpersist()

    feed = _common(stream_source(spark, feed_source, PARTICIPANT_FEED_SCHEMA, max_files), "feed")
    changes = _common(stream_source(spark, changes_source, REGISTRY_CHANGES_SCHEMA, max_files), "change")
    run_until_caught_up(feed.unionByName(changes), process, f"{out_dir}/_checkpoint")
    return store, versions


def stream_directory_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory kept current from the feed and change streams."""
    out = snapshots.new_run_dir(spark, "stream_directory_maintenance")
    store, _ = maintain_directory(
        spark,
        table_path(data_dir, C.PARTICIPANT_FEED),
        table_path(data_dir, C.REGISTRY_CHANGES),
        registry_units(spark, data_dir),
        out,
    )
    return directory_store.read_current(spark, store)
