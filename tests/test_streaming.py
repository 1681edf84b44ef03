"""Streaming jobs over several micro-batches, stopped and resumed, equal their batch results."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kartotek.functions.keys import valid_key
from kartotek.operators import changes as CH
from kartotek.operators import directory as D
from kartotek.operators.participants import valid_feed_rows
from kartotek.plans.documents import PARSED_SCHEMA
from kartotek.sources import directory_store
from kartotek.sources.tables import participant_feed, registry_changes, registry_docs, registry_units, search_requests
from kartotek.streaming import directory as SD
from kartotek.streaming import feed as SF
from kartotek.streaming import registry as SR
from kartotek.streaming import replies as SP
from kartotek.streaming import searches as SS
from kartotek.streaming.runner import read_batches

PARTS = 4


def land(df, order_col, folder, parts=PARTS):
    """Write ``df`` as ``parts`` Parquet files, each a later slice of ``order_col``."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part-{i:02d}")
    return [f"{folder}/part-{i:02d}" for i in range(1, parts + 1)]


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def landed(spark, small_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    out = {}
    for name, reader, col in (
        ("feed", participant_feed, "fetched_at"),
        ("changes", registry_changes, "published_at"),
        ("docs", registry_docs, "fetched_at"),
        ("requests", search_requests, "requested_at"),
    ):
        out[name] = land(reader(spark, small_dir), col, str(root / name))
    return out


def copy_files(parts, target, upto):
    """Copy the first ``upto`` landed slices into the stream's source folder.

    The file source takes files in modification-time order, so each slice
    gets a later time than the one before, as files landing one by one do.
    Slices already in the folder are left as they are.
    """
    for i, p in enumerate(parts[:upto]):
        for f in os.listdir(p):
            dst = f"{target}/{p.rsplit('/', 1)[-1]}-{f}"
            if f.endswith(".parquet") and not os.path.exists(dst):
                shutil.copy(f"{p}/{f}", dst)
                os.utime(dst, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def test_feed_ingest_resumes_without_loss_or_duplicates(spark, small_dir, landed, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    out = str(tmp_path / "out")
    copy_files(landed["feed"], str(src), 2)
    SF.ingest_feed_stream(spark, str(src), out, max_files=1)
    copy_files(landed["feed"], str(src), PARTS)
    sinks = SF.ingest_feed_stream(spark, str(src), out, max_files=1)
    got = read_batches(spark, sinks["rows"], SF.FEED_ROW_SCHEMA)
    assert got.select("batch_id").distinct().count() == PARTS
    want = SF._first_arrivals(valid_feed_rows(participant_feed(spark, small_dir)))
    assert sorted_rows(got.drop("batch_id")) == sorted_rows(want)
    rejects = read_batches(spark, sinks["rejects"], SF.REJECT_SCHEMA)
    feed = participant_feed(spark, small_dir)
    assert rejects.count() == feed.count() - feed.where(valid_key("identifier")).count()


def test_alerts_and_lag_over_batches(spark, small_dir, landed, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    copy_files(landed["feed"], str(src), PARTS)
    alerts = read_batches(spark, SF.new_candidate_alerts(spark, str(src), str(tmp_path / "a"), max_files=1), SF.ALERT_SCHEMA)
    assert alerts.count() == alerts.select("identifier").distinct().count()
    batch_alerts = SF.stream_new_candidates(spark, small_dir)
    assert sorted_rows(alerts.drop("batch_id")) == sorted_rows(batch_alerts)
    lag_sink = SF.feed_lag_by_day(spark, str(src), str(tmp_path / "l"), max_files=1)
    lag = SF.latest_per_key(spark, lag_sink, SF.LAG_SCHEMA, ["day"])
    assert sorted_rows(lag) == sorted_rows(SF.stream_feed_lag(spark, small_dir))


def test_change_stream_matches_batch_rules(spark, small_dir, landed, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    out = str(tmp_path / "out")
    extract = registry_units(spark, small_dir)
    copy_files(landed["changes"], str(src), 3)
    first = SR.upsert_stream(spark, str(src), extract, out, max_files=1)
    upto = SR.compact_registry(spark, extract, first["registry"], str(tmp_path / "base"))
    assert upto == 2
    copy_files(landed["changes"], str(src), PARTS)
    sinks = SR.upsert_stream(spark, str(src), extract, out, max_files=1)
    compacted = SR.current_registry_from_base(spark, str(tmp_path / "base"), sinks["registry"], upto)
    assert sorted_rows(compacted) == sorted_rows(SR.current_registry(spark, extract, sinks["registry"]))
    events = CH.distinct_events(registry_changes(spark, small_dir))
    late = read_batches(spark, sinks["late"], SR.LATE_SCHEMA).drop("batch_id")
    assert sorted_rows(late) == sorted_rows(CH.late_events(events))
    current = SR.current_registry(spark, extract, sinks["registry"])
    want = CH.apply_changes(registry_units(spark, small_dir), CH.on_time_events(events))
    assert sorted_rows(current) == sorted_rows(want)


def test_reply_parse_and_hourly_counts_over_batches(spark, small_dir, landed, tmp_path):
    src = tmp_path / "docs"
    src.mkdir()
    copy_files(landed["docs"], str(src), PARTS)
    sinks = SP.parse_stream(spark, str(src), str(tmp_path / "p"), max_files=1)
    got = read_batches(spark, sinks["records"], PARSED_SCHEMA).drop("batch_id")
    assert sorted_rows(got) == sorted_rows(SP.stream_doc_parse(spark, small_dir))
    req = tmp_path / "req"
    req.mkdir()
    copy_files(landed["requests"], str(req), PARTS)
    sink = SS.hourly_counts_stream(spark, str(req), str(tmp_path / "c"), max_files=1)
    counts = SF.latest_per_key(spark, sink, SS.COUNTS_SCHEMA, ["window_start", "format"])
    assert sorted_rows(counts) == sorted_rows(SS.stream_search_counts(spark, small_dir))
    complete = read_batches(spark, str(tmp_path / "c" / "complete"), SS.COUNTS_SCHEMA)
    # Each complete window is emitted once, with its final count, before the last hour.
    assert complete.count() == complete.select("window_start", "format").distinct().count()
    final = {(r.window_start, r.format): r.requests for r in counts.collect()}
    assert all(final[(r.window_start, r.format)] == r.requests for r in complete.collect())
    assert complete.select("batch_id").distinct().count() >= PARTS - 1


def test_directory_upkeep_equals_batch_refresh(spark, small_dir, landed, tmp_path):
    feed_src, change_src = tmp_path / "feed", tmp_path / "changes"
    feed_src.mkdir()
    change_src.mkdir()
    copy_files(landed["feed"], str(feed_src), PARTS)
    copy_files(landed["changes"], str(change_src), PARTS)
    store, versions = SD.maintain_directory(
        spark, str(feed_src), str(change_src), registry_units(spark, small_dir), str(tmp_path / "out"), max_files=1
    )
    assert len(versions) >= PARTS
    got = directory_store.read_current(spark, store, max(versions))
    current = CH.apply_changes(registry_units(spark, small_dir), CH.distinct_events(registry_changes(spark, small_dir)))
    want = D.plan_directory(participant_feed(spark, small_dir), current).directory
    assert sorted_rows(got) == sorted_rows(want)
    # A run without new files publishes nothing and keeps what is there.
    again, versions = SD.maintain_directory(
        spark, str(feed_src), str(change_src), registry_units(spark, small_dir), str(tmp_path / "out"), max_files=1
    )
    assert versions == [] and sorted_rows(directory_store.read_current(spark, again)) == sorted_rows(want)


def test_late_requests_count_and_correct_their_hour(spark, small_dir, tmp_path):
    # Requests made up for the test: the last one arrives after its hour was emitted.
    src = tmp_path / "requests"
    like = search_requests(spark, small_dir).limit(1)
    for i, hour in enumerate(["08:10", "09:10", "10:10", "08:50"]):
        like.withColumn("requested_at", F.lit(f"2024-05-01 {hour}:00").cast("timestamp")).withColumn("encoding", F.lit("csv")).coalesce(1).write.parquet(str(tmp_path / f"part-{i}"))
    src.mkdir()
    for i, upto in enumerate([3, 4]):
        copy_files([str(tmp_path / f"part-{k}") for k in range(upto)], str(src), upto)
        sink = SS.hourly_counts_stream(spark, str(src), str(tmp_path / "out"), max_files=1)
        newest = SF.latest_per_key(spark, sink, SS.COUNTS_SCHEMA, ["window_start", "format"]).orderBy("window_start")
        assert [r.requests for r in newest.collect()] == [[1, 1, 1], [2, 1, 1]][i]
    complete = read_batches(spark, str(tmp_path / "out" / "complete"), SS.COUNTS_SCHEMA)
    corrections = read_batches(spark, str(tmp_path / "out" / "corrections"), SS.COUNTS_SCHEMA)
    assert [r.requests for r in complete.collect()] == [1, 1]
    assert [r.requests for r in corrections.collect()] == [2]
