"""Searches over a stored directory, bundles of replies, and sample sizes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kartotek.operators import prediction
from kartotek.plans import search
from kartotek.sources.delimited import read_bundles, write_bundles
from kartotek.sources.search_store import search_store, store_for_search


def rows_read(df) -> int:
    """How many rows the scan under a plain filter gave out."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_key_searches_skip_row_groups(spark, tmp_path):
    n = 40_000
    made = spark.range(n).select(
        (F.lit(100_000_000) + F.col("id") * 7919 % n).alias("identifier"), F.lit("A").alias("name"), F.lit("Gate").alias("adresse"),
        (F.col("id") % 5000).cast("int").alias("postnummer"), F.lit("OSLO").alias("poststed"), F.lit("NO").alias("landkode"), F.lit("Norge").alias("land"))
    store = store_for_search(made, str(tmp_path / "store"), row_group_bytes=4096)
    by_code, by_number = search_store(spark, store, postnummer="0256"), search_store(spark, store, identifier="100000300")
    assert by_code.count() == 8 and by_number.count() == 1
    assert rows_read(by_code) < n / 10 and rows_read(by_number) < n / 10


def test_the_format_never_changes_the_answer(spark, small_dir):
    store = search.publish_for_search(spark, small_dir)
    answers = [sorted(map(str, search.answer_search(spark, store, e, name="% as", landkode="no").collect())) for e in ("CSV", "cSv", "", "json", "xml")]
    assert answers[0] and all(a == answers[0] for a in answers)
    for encoding in ("csv", "json"):
        assert search.answer_search(spark, store, encoding, name="nobody by this name").collect() == []


def test_bundled_replies_come_back_unchanged(spark, tmp_path):
    # Made-up bodies with what separates and escapes records, and several kinds of line breaks.
    bodies = ["", "a", '"x";"y"\r\n"1";"2"\r\n', "\n\n", "\x1e", "\x1b", "\x1br\x1be\x1e\x1b", "﻿bom", "no end\n", " æøå "]
    replies = spark.createDataFrame([(i, f"10000000{i}", b) for i, b in enumerate(bodies)] + [(99, None, None)], "doc_id long, requested string, body string")
    path = write_bundles(replies.coalesce(2), str(tmp_path / "bundles"))
    got = {r.doc_id: (r.requested, r.body) for r in read_bundles(spark, path).collect()}
    assert got == {**{i: (f"10000000{i}", b) for i, b in enumerate(bodies)}, 99: ("", "")}


@pytest.mark.parametrize("chance", [0.05, 0.3, 0.71, 0.999])
def test_sample_sizes_follow_from_exact_tails(chance):
    def reached(n: int, target: int) -> float:
        return sum(math.comb(n, k) * chance**k * (1 - chance) ** (n - k) for k in range(target, n + 1))

    last = 0
    for target in (0, 1, 5, 12):
        size = prediction.sample_size(target, 0.9, chance, 400)
        if size is None:
            assert reached(400, target) < 0.9
            continue
        assert reached(size, target) >= 0.9 and (size == 0 or reached(size - 1, target) < 0.9)
        assert size >= last and prediction.sample_size(target, 0.95, chance, 10_000) >= size
        last = size


def test_impossible_samples_have_no_size():
    assert prediction.sample_size(5, 0.9, None, 0) is None
    assert prediction.sample_size(5, 0.9, 0.0, 100) is None
    assert prediction.sample_size(5, 0.9, 0.9, 4) is None
    assert prediction.sample_size(5, 0.9, 1.0, 100) == 5
    assert prediction.sample_size(100_000, 0.95, 0.7, 10**9) == pytest.approx(100_000 / 0.7, rel=0.01)


def test_a_single_candidate_has_an_even_chance(spark):
    one = spark.createDataFrame([(1, "A AS", 1.0)], "identifier long, name string, label double")
    stats = spark.createDataFrame([], "identifier long, feed_rows long, feed_versions long, invoice string, order string")
    outcomes = spark.createDataFrame([], "identifier long, doc_outcome string")
    features = prediction.candidate_features(one, stats, outcomes)
    assert [r.p_fail for r in prediction.cross_fitted(features).collect()] == [0.5]
    assert prediction.cross_fitted(features.where("false")).count() == 0
