"""Export round trips, snapshots, the batch job's tables and the shape of key plans."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from kartotek.operators import directory as D
from kartotek.operators import search as S
from kartotek.operators.sorting import with_position
from kartotek.plans import participants as PP
from kartotek.sources import snapshots
from kartotek.sources.tables import participant_feed, registry_units
# Directory rows below are made up for the tests, with awkward text on purpose.
ROWS = [
    (100000001, "ALFA BYGG AS", "Prøvegata 1", 256, "OSLO", "NO", "Norge"),
    (100000002, "BJØRK & CO A/S", "c/o A\\B Testvegen 2", 6814, "FØRDE", "NO", "Norge"),
    (100000003, 'GAMMA, "G" ANS', "Test Road 3; Unit 4", 9000, "WINDHOEK", "NA", "Namibia"),
    (100000004, " LEADING AND TRAILING ", "Gate\n2", 1, "X", "NO", "Norge"),
    (100000005, None, "Gate 5", 5, "X", "NO", "Norge"),
]


def test_snapshot_goes_to_a_new_folder(spark, small_dir):
    a = snapshots.new_run_dir(spark, "x")
    b = snapshots.new_run_dir(spark, "x")
    assert a != b
    back = PP.snapshot_participants(spark, small_dir)
    assert back.where(F.col("sanitized") != "no").count() == 0


def test_positions_are_consecutive(spark):
    df = spark.createDataFrame([(k,) for k in range(1000, 0, -7)], "identifier BIGINT").repartition(5)
    rows = with_position(df, "identifier").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.identifier for r in rows] == sorted(r.identifier for r in rows)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_full_build_has_no_python_or_cartesian_nodes(spark, small_dir):
    plan = plan_text(D.plan_directory(participant_feed(spark, small_dir), registry_units(spark, small_dir)).directory)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    # The scans read only the columns the build needs.
    assert "EHF_INVOICE_2_0" not in plan and "oppdatert" not in plan


def test_dedup_combines_before_the_shuffle(spark, small_dir):
    from kartotek.operators.participants import dedup_participants

    plan = plan_text(dedup_participants(participant_feed(spark, small_dir)))
    assert "partial_min" in plan and "Window" not in plan


def test_work_folder_comes_from_the_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert snapshots.work_root(spark) == root.rstrip("/")
    run = snapshots.new_run_dir(spark, "job")
    assert run.startswith(root.rstrip("/") + "/kartotek/job/")


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(10).coalesce(1)
    wide = spark.range(10).repartition(cores + 2)
    assert snapshots.spread(narrow).rdd.getNumPartitions() == cores
    assert snapshots.spread(wide).rdd.getNumPartitions() == cores + 2
