"""Estimates stay within their allowed errors of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from kartotek.functions.keys import key_of, valid_key
from kartotek.plans import estimates as E
from kartotek.plans.registry import clean_addresses_plan
from kartotek.sources.tables import participant_feed


def test_distinct_participants_within_two_percent(spark, medium_dir):
    est = E.approx_distinct_participants(spark, medium_dir).first().participants
    feed = participant_feed(spark, medium_dir)
    exact = feed.where(valid_key("identifier")).select(key_of("identifier")).distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_lag_quantiles_have_small_rank_error(spark, medium_dir):
    feed = participant_feed(spark, medium_dir).where(F.col("registered_at").isNotNull())
    lags = sorted(r.l for r in feed.select(
        ((F.unix_micros("fetched_at") - F.unix_micros("registered_at")) / 1_000_000.0).alias("l")).collect())
    n = len(lags)
    for row in E.approx_feed_lag_quantiles(spark, medium_dir).collect():
        assert row.lag_seconds in lags
        lo = lags.index(row.lag_seconds) + 1
        hi = n - lags[::-1].index(row.lag_seconds)
        assert lo - 0.01 * n <= row.q * n <= hi + 0.01 * n


def test_distinct_addresses_per_town_within_five_percent(spark, medium_dir):
    est = {r.poststed: r.addresses for r in E.approx_distinct_addresses_by_town(spark, medium_dir).collect()}
    exact = {r.poststed: r.n for r in clean_addresses_plan(spark, medium_dir).groupBy("poststed")
             .agg(F.count_distinct("adresse").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
