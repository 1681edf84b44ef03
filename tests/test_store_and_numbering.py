"""Directory change sets and per-key numbering on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from kartotek.operators.sorting import numbered_per_key, with_previous
from kartotek.sources import directory_store as DS

SCHEMA = DS.DIRECTORY_SCHEMA
# Directory rows below are made up for the tests.
OLD = [(1, "A", "Gate 1", 150, "OSLO", "NO", "Norge"), (2, "B", "Gate 2", 150, "OSLO", "NO", "Norge"),
       (3, None, "Gate 3", 150, "OSLO", "NO", "Norge")]
NEW = [(1, "A", "Gate 1", 150, "OSLO", "NO", "Norge"), (3, None, "Gate 3b", 150, "OSLO", "NO", "Norge"),
       (4, "D", "Gate 4", 256, "OSLO", "NO", "Norge")]
NEWER = [(1, "A", "Gate 1", 150, "OSLO", "NO", "Norge"), (2, "B", "Gate 2", 150, "OSLO", "NO", "Norge")]


def test_change_sets_update_the_store(spark, tmp_path):
    store = str(tmp_path / "store")
    old, new, newer = (spark.createDataFrame(r, SCHEMA) for r in (OLD, NEW, NEWER))
    DS.publish_base(old, store)
    changes = {r.identifier: r.op for r in DS.change_set(old, new).collect()}
    assert changes == {2: "delete", 3: "upsert", 4: "upsert"}
    DS.publish_changes(DS.change_set(old, new), store, 1)
    assert sorted(map(tuple, DS.read_current(spark, store, 1).collect()), key=str) == sorted(NEW, key=str)
    DS.publish_changes(DS.change_set(DS.read_current(spark, store, 1), newer), store, 2)
    assert sorted(map(tuple, DS.read_current(spark, store, 2).collect()), key=str) == sorted(NEWER, key=str)
    # Republishing a change set replaces it instead of applying it twice.
    DS.publish_changes(DS.change_set(old, new), store, 1)
    assert sorted(map(tuple, DS.read_current(spark, store, 1).collect()), key=str) == sorted(NEW, key=str)


def test_numbering_per_key_and_day_matches_brute_force(spark):
    rnd = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for key, n in (("hot", 400), ("b", 30), ("c", 1)):
        for _ in range(n):
            t = start + dt.timedelta(hours=rnd.randrange(0, 24 * 20), minutes=rnd.choice([0, 30]))
            rows.append((key, t, rnd.choice(["x", "y", None]), rnd.randrange(1000)))
    df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP, v STRING, tie INT").repartition(4)
    ties = [F.col("tie"), F.col("v").isNull(), F.col("v")]
    got = {(r.k, r.t, r.tie, r.v): (r.num, r.nxt) for r in numbered_per_key(df, "k", "t", ties, "num", "nxt").collect()}
    prev = {(r.k, r.t, r.tie, r.v): (r._has_prev, r._prev) for r in with_previous(df, "k", "t", ties, "v").collect()}
    for key in ("hot", "b", "c"):
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[3], r[2] is None, r[2] or ""))
        for i, r in enumerate(ordered):
            ident = (r[0], r[1], r[3], r[2])
            assert got[ident] == (i + 1, ordered[i + 1][1] if i + 1 < len(ordered) else None)
            assert prev[ident] == ((True, ordered[i - 1][2]) if i > 0 else (False, None))


def test_running_sum_by_rank_matches_cumsum(spark):
    from kartotek.operators.sorting import running_sum_by_rank

    values = [((i * 37) % 11) / 10 for i in range(1, 251)]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "r BIGINT, v DOUBLE").repartition(3)
    got = {row.r: row.s for row in running_sum_by_rank(df, "r", "v", "s", block=16).collect()}
    total = 0.0
    for i, v in enumerate(values, start=1):
        total += v
        assert abs(got[i] - total) < 1e-9
