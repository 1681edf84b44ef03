"""Assemble the address directory from participants and registry addresses.

``plan_directory`` composes the batch job as one lazy plan:

    feed -> valid rows -> dedup -> (seed) -> candidates -> (sample) = keys
    keys -> registry lookup -> clean addresses
    participants -> mark sanitized -> join addresses = directory

With ``n=None`` every candidate is enriched, which is the at-scale mode;
``n=125`` draws the classic sample of 125 candidates.  Nothing is collected: the
only values on the Spark driver are the optional seeding guard and the sample size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.keys import valid_key
from kartotek.operators import participants as P
from kartotek.operators import registry as R


@dataclass
class DirectoryPlan:
    """Lazy DataFrames of every stage of one directory build."""

    feed: DataFrame
    valid: DataFrame
    participants: DataFrame
    candidates: DataFrame
    keys: DataFrame
    found: DataFrame
    misses: DataFrame
    classified: DataFrame
    addresses: DataFrame
    rejects: DataFrame
    marked: DataFrame
    directory: DataFrame


def mark_sanitized(participants: DataFrame, addresses: DataFrame) -> DataFrame:
    """Set ``sanitized`` 'yes' where the key has an address row, else 'no'.

    A left join to the distinct address keys; every participant row is kept
    once, so the row count is unchanged.
    """
    marks = addresses.select(C.IDENTIFIER).distinct().withColumn("_has", F.lit(True))
    cols = [c for c in participants.columns if c != C.SANITIZED]
    return participants.join(marks, C.IDENTIFIER, "left").select(
        *cols,
        F.when(F.col("_has"), F.lit(C.SANITIZED_YES)).otherwise(F.lit(C.SANITIZED_NO)).alias(C.SANITIZED),
    )


def join_directory(participants: DataFrame, addresses: DataFrame, only_sanitized: bool = False) -> DataFrame:
    """Inner join of participants to addresses, in the directory's column order.

    With ``only_sanitized`` only rows marked 'yes' take part, as in a stored
    participants table.  A key with two address rows gives two rows.
    """
    p = participants.where(F.col(C.SANITIZED) == C.SANITIZED_YES) if only_sanitized else participants
    return p.select(C.IDENTIFIER, C.NAME).join(addresses, C.IDENTIFIER, "inner").select(*C.DIRECTORY_COLUMNS)


def plan_directory(
    feed: DataFrame,
    registry: DataFrame,
    n: int | None = None,
    seed: int = C.SAMPLE_SEED,
    seed_rows: int = 0,
) -> DirectoryPlan:
    """Plan the batch job.  ``n=None`` enriches every candidate.

    ``seed_rows > 0`` turns on demo seeding when no participant lacks the
    capability (100 gives the classic demo seeding).
    """
    valid = P.valid_feed_rows(feed.select(C.IDENTIFIER, C.NAME, C.CREDITNOTE_FLAG))
    participants = P.dedup_participants(feed)
    if seed_rows > 0:
        participants = P.seed_if_empty(participants, seed_rows, seed)
    cands = P.candidates(participants)
    keys = cands if n is None else P.sample_n(cands, n, seed)
    found = R.lookup(keys, registry, at_most=n)
    misses = R.lookup_misses(keys, registry)
    classified = R.classify_addresses(found)
    rejects = R.address_rejects(found)
    # Joins of the wanted keys to the cleaned registry: the participant side
    # keeps the hash partitioning of its deduplication, only the registry moves.
    clean = R.clean_keyed_addresses(registry)
    addresses = clean.join(keys.select(C.IDENTIFIER), C.IDENTIFIER, "left_semi")
    marked = mark_sanitized(participants, addresses)
    directory = keys.join(clean, C.IDENTIFIER, "inner").select(*C.DIRECTORY_COLUMNS)
    return DirectoryPlan(
        feed=feed,
        valid=valid,
        participants=participants,
        candidates=cands,
        keys=keys,
        found=found,
        misses=misses,
        classified=classified,
        addresses=addresses,
        rejects=rejects,
        marked=marked,
        directory=directory,
    )


def counts_by_stage(df: DataFrame, **stages: Column) -> DataFrame:
    """``(stage, n_rows)`` rows from one pass over ``df``: rows meeting each stage's condition."""
    wide = df.agg(*[F.count_if(c).alias(k) for k, c in stages.items()])
    pairs = ", ".join(f"'{k}', `{k}`" for k in stages)
    return wide.selectExpr(f"stack({len(stages)}, {pairs}) AS (stage, n_rows)")


def stage_counts(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Row counts per stage of the full build, one ``(stage, n_rows)`` row each.

    Laws: found + missed = candidates; incomplete + bad_postal_code + directory = found.  The feed is read
    once for its own counts and once for its participants, who are joined to the registry, where numbers are
    unique; every later stage is a condition on that one join.
    """
    lookups = R.classify_addresses(R.with_lookup_key(R.registry_address_rows(registry)))
    known = lookups.where(F.col("_key").isNotNull()).select(F.col("_key").alias(C.IDENTIFIER), F.coalesce("reason", F.lit("usable")).alias("outcome"))
    people = P.dedup_participants(feed).select(C.IDENTIFIER, P.is_candidate().alias("_candidate")).join(known, C.IDENTIFIER, "left")
    candidate, outcome = F.col("_candidate"), F.col("outcome")
    return counts_by_stage(feed.select(C.IDENTIFIER), feed=F.lit(True), valid=valid_key(C.IDENTIFIER)).unionByName(counts_by_stage(
        people, participants=F.lit(True), candidates=candidate,
        found=candidate & outcome.isNotNull(), missed=candidate & outcome.isNull(),
        incomplete=candidate & (outcome == R.INCOMPLETE), bad_postal_code=candidate & (outcome == R.BAD_POSTAL_CODE),
        directory=candidate & (outcome == "usable"),
    ))
