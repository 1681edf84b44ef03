"""Feed validation, deduplication, candidates, sampling and seeding on hand-built rows."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from kartotek.functions.keys import key_text
from kartotek.operators import participants as P
from kartotek.sources.tables import PARTICIPANT_FEED_SCHEMA

T0 = dt.datetime(2026, 1, 1)

# Organisation names and numbers below are made up for the tests.
FEED_ROWS = [
    ("100000001", "ALFA BYGG AS", "Nei", "Ja", "Ja", T0, T0),
    ("100000001", "ALFA BYGG AS", "Nei", "Ja", "Ja", T0, T0),          # exact copy
    (" 100000002", "BJØRK & CO A/S", "Nei", "Ja", None, T0, T0),        # leading space
    ("100000002\t", "Bjørk & Co A/S", "Ja", "Ja", None, T0, T0),        # title case sorts after
    ("100000003", 'GAMMA, "G" ANS', "Nei", None, None, None, T0),
    ("100000004", "DELTA AS", "Nei", "Ja", "Ja", T0, T0),
    ("100000004", "DELTA AS", "Ja", "Ja", "Ja", T0, T0),                # 'Ja' < 'Nei' survives
    ("100000005", "EPSILON AS ", "Nei", "Ja", "Ja", T0, T0),            # trailing space sorts after
    ("100000005", "EPSILON AS", "Ja", "Ja", "Ja", T0, T0),
    ("100000006", None, "Nei", "Ja", "Ja", T0, T0),                     # null name sorts last
    ("100000006", "ZETA AS", "nei", "Ja", "Ja", T0, T0),
    ("100000007", "ETA AS", " Nei", "Ja", "Ja", T0, T0),
    ("100000008", "THETA AS", None, "Ja", "Ja", T0, T0),
    ("100 000 009", "IOTA AS", "Nei", "Ja", "Ja", T0, T0),             # inner spaces: invalid
    ("NO100000010MVA", "KAPPA AS", "Nei", "Ja", "Ja", T0, T0),          # wrapper: invalid
    ("10000001", "LAMBDA AS", "Nei", "Ja", "Ja", T0, T0),               # eight digits: invalid
    ("012345678", "MY AS", "Nei", "Ja", "Ja", T0, T0),                  # leading zero key
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED_ROWS, PARTICIPANT_FEED_SCHEMA)


def test_valid_rows_and_rejects_partition_the_feed(feed):
    valid = P.valid_feed_rows(feed)
    rejects = P.feed_rejects(feed)
    assert valid.count() + rejects.count() == feed.count()
    assert {r.raw_identifier for r in rejects.collect()} == {"10000001", "100 000 009", "NO100000010MVA"}
    keys = {r.identifier for r in valid.collect()}
    assert 100000002 in keys and 12345678 in keys


def test_dedup_keeps_first_by_name_then_flag(feed):
    got = {r.identifier: (r.name, r.EHF_CREDITNOTE_2_0) for r in P.dedup_participants(feed).collect()}
    assert got[100000001] == ("ALFA BYGG AS", "Nei")
    assert got[100000002] == ("BJØRK & CO A/S", "Nei")
    assert got[100000004] == ("DELTA AS", "Ja")
    assert got[100000005] == ("EPSILON AS", "Ja")
    assert got[100000006] == ("ZETA AS", "nei")
    assert len(got) == 9


def test_dedup_is_idempotent_and_keys_unique(feed):
    once = P.dedup_participants(feed)
    assert once.count() == once.select("identifier").distinct().count()
    as_feed = once.select(
        key_text("identifier").alias("identifier"), "name", "EHF_CREDITNOTE_2_0",
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("EHF_INVOICE_2_0", "string"), ("EHF_ORDER_2_0", "string"),
           ("registered_at", "timestamp"), ("fetched_at", "timestamp"))],
    )
    twice = P.dedup_participants(as_feed)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_candidates_need_exact_nei(feed):
    c = {r.identifier for r in P.candidates(P.dedup_participants(feed)).collect()}
    assert c == {100000001, 100000002, 100000003, 12345678}
    assert P.count_flag(P.dedup_participants(feed)).first().n == 4


def test_count_on_empty_input_is_zero(spark):
    empty = spark.createDataFrame([], "identifier BIGINT, name STRING, EHF_CREDITNOTE_2_0 STRING")
    assert P.count_flag(empty).first().n == 0


def _md5_order(keys, seed):
    return sorted(keys, key=lambda k: (hashlib.md5(f"{seed}:{k}".encode()).hexdigest(), k))


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_sample_is_seeded_hash_order_under_any_partitioning(spark, parts):
    rows = [(k, f"ORG {k}") for k in range(800000000, 800000300)]
    df = spark.createDataFrame(rows, "identifier BIGINT, name STRING").repartition(parts)
    got = [r.identifier for r in P.sample_n(df, 25, 42).collect()]
    assert sorted(got) == sorted(_md5_order([k for k, _ in rows], 42)[:25])
    bigger = {r.identifier for r in P.sample_n(df, 40, 42).collect()}
    assert set(got) <= bigger
    assert P.sample_n(df.limit(10), 25, 42).count() == 10


def test_seed_if_empty_marks_first_n_in_sample_order(spark):
    rows = [(k, f"ORG {k}", "Ja") for k in range(900000000, 900000030)]
    df = spark.createDataFrame(rows, "identifier BIGINT, name STRING, EHF_CREDITNOTE_2_0 STRING")
    seeded = P.seed_if_empty(df, 4, 42)
    assert seeded.count() == 30
    nei = {r.identifier for r in seeded.where("EHF_CREDITNOTE_2_0 = 'Nei'").collect()}
    assert nei == set(_md5_order([k for k, _, _ in rows], 42)[:4])
    everyone = P.seed_if_empty(df, 100, 42)
    assert everyone.where("EHF_CREDITNOTE_2_0 = 'Nei'").count() == 30


def test_seed_if_empty_changes_nothing_when_a_candidate_exists(spark):
    rows = [(1, "A", "Ja"), (2, "B", "Nei"), (3, "C", None)]
    df = spark.createDataFrame(rows, "identifier BIGINT, name STRING, EHF_CREDITNOTE_2_0 STRING")
    assert sorted(P.seed_if_empty(df, 100, 42).collect()) == sorted(df.collect())


def test_latest_state_prefers_latest_fetch(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        ("100000001", "OLD", "Nei", None, None, t1, t1),
        ("100000001", "NEW", "Ja", None, None, t1, t2),
        ("100000001", "NEWER REG", "Ja", None, None, t2, t2),
        ("100000001", "NULL REG", "Ja", None, None, None, t2),
    ]
    df = spark.createDataFrame(rows, PARTICIPANT_FEED_SCHEMA)
    r = P.latest_participant_state(df).first()
    assert (r.name, r.copies) == ("NEWER REG", 4)
