"""Participant feed: validation, deduplication, candidates, sampling and seeding.

The feed repeats organisations: exact copies, conflicting versions and one
organisation that floods the feed with a tenth of all rows.  Deduplication is
therefore written as a grouped ``min`` over a struct that encodes the
surviving-row order.  Spark evaluates it with a partial aggregation before the
shuffle, so a flooding key sends one row per task across the network instead
of all its rows into a single window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.keys import key_of, valid_key
from kartotek.functions.ordering import asc_nulls_last, first_by, sample_order

FEED_COLUMNS = (C.NAME,) + C.FLAG_COLUMNS + ("registered_at", "fetched_at")


def valid_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows whose identifier, trimmed, is nine ASCII digits, typed as bigint.

    Repeated and conflicting rows are all kept; other columns pass unchanged.
    """
    cols = [c for c in FEED_COLUMNS if c in feed.columns]
    return feed.where(valid_key(C.IDENTIFIER)).select(
        key_of(C.IDENTIFIER).alias(C.IDENTIFIER), *cols
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows with an invalid organisation number, identifier kept as delivered."""
    return feed.where(~valid_key(C.IDENTIFIER)).select(
        F.col(C.IDENTIFIER).alias("raw_identifier"), C.NAME, "fetched_at"
    )


def dedup_participants(feed: DataFrame, flag: str = C.CREDITNOTE_FLAG) -> DataFrame:
    """One participant per key: the valid row first by name, then flag.

    Both ascending with nulls last, by code point (Spark compares strings by
    their UTF-8 bytes, which is code-point order).  Deduplication happens
    before any flag filter, so a discarded duplicate's flag never shows.
    """
    rows = valid_feed_rows(feed.select(C.IDENTIFIER, C.NAME, flag))
    order = asc_nulls_last(C.NAME) + asc_nulls_last(flag)
    return (
        rows.groupBy(C.IDENTIFIER)
        .agg(first_by(order, [C.NAME, flag], "p"))
        .select(C.IDENTIFIER, F.col(f"p.{C.NAME}").alias(C.NAME), F.col(f"p.{flag}").alias(flag))
    )


def latest_participant_state(feed: DataFrame) -> DataFrame:
    """Per key the most recently downloaded valid row, with the key's row count.

    Ties on ``fetched_at`` go to the latest ``registered_at`` (nulls last),
    then name and the three flags ascending, nulls last.
    """
    rows = valid_feed_rows(feed)
    order = [
        F.col("fetched_at").isNull(), -F.unix_micros("fetched_at"),
        F.col("registered_at").isNull(), -F.unix_micros("registered_at"),
    ]
    for c in (C.NAME,) + C.FLAG_COLUMNS:
        order += asc_nulls_last(c)
    return (
        rows.groupBy(C.IDENTIFIER)
        .agg(first_by(order, list(FEED_COLUMNS), "p"), F.count(F.lit(1)).alias("copies"))
        .select(C.IDENTIFIER, *[F.col(f"p.{c}").alias(c) for c in FEED_COLUMNS], "copies")
    )


def is_candidate(flag: str = C.CREDITNOTE_FLAG) -> Column:
    """Exact, case- and space-sensitive test for 'Nei'; null never matches."""
    return F.coalesce(F.col(flag) == C.FLAG_NO, F.lit(False))


def candidates(participants: DataFrame, flag: str = C.CREDITNOTE_FLAG) -> DataFrame:
    """Participants lacking the capability: identifier and name."""
    return participants.where(is_candidate(flag)).select(C.IDENTIFIER, C.NAME)


def count_flag(participants: DataFrame, flag: str = C.CREDITNOTE_FLAG) -> DataFrame:
    """One row ``n``: participants whose flag is exactly 'Nei' (0 on empty input)."""
    return participants.agg(F.count_if(is_candidate(flag)).cast("bigint").alias("n"))


def sample_n(df: DataFrame, n: int, seed: int = C.SAMPLE_SEED, key: str = C.IDENTIFIER) -> DataFrame:
    """The first ``min(n, rows)`` rows in seeded-hash order, then key order.

    Spark runs this as a top-k: each task keeps its best ``n`` rows and one
    task merges them, so only ``n`` rows per task are shuffled.  The result
    does not depend on partitioning, and a larger ``n`` gives a superset.
    """
    return df.orderBy(sample_order(key, seed), F.col(key)).limit(n)


def seed_if_empty(
    participants: DataFrame,
    n: int = C.SEED_ROWS,
    seed: int = C.SAMPLE_SEED,
    flag: str = C.CREDITNOTE_FLAG,
) -> DataFrame:
    """Mark up to ``n`` participants 'Nei' when none lacks the capability.

    Demo data for an empty candidate list: the first ``min(n, rows)``
    participants in sample order get the flag, all other rows and the row
    count stay unchanged.  When a 'Nei' exists, nothing changes.  The test
    is one scalar (``limit 1``) evaluated before the plan is returned; the
    chosen keys are at most ``n`` rows, so broadcasting them is bounded.
    """
    if participants.where(is_candidate(flag)).limit(1).count() > 0:
        return participants
    chosen = sample_n(participants.select(C.IDENTIFIER), n, seed).withColumn("_seeded", F.lit(True))
    return (
        participants.join(F.broadcast(chosen), C.IDENTIFIER, "left")
        .withColumn(flag, F.when(F.col("_seeded"), F.lit(C.FLAG_NO)).otherwise(F.col(flag)))
        .drop("_seeded")
        .select(*participants.columns)
    )


def with_default(df: DataFrame, column: str, value: str) -> DataFrame:
    """Supply a column the input lacks, such as ``sanitized = 'no'``."""
    return df.withColumn(column, F.lit(value))
