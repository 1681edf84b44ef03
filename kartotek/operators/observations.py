"""What the registry's extract, change log and single replies say together.

Each source knows organisations that another lacks or has outdated.  Their
rows become dated observations, and the latest one that is of use wins.  The
same replies and changes tell which organisations must be looked up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.keys import NINE_DIGITS, key_of
from kartotek.operators import registry as R
from kartotek.operators.changes import DELETE

EXTRACT, REPLY, CHANGE = "extract", "reply", "change"  # on equal dates a later one wins
NEVER, FAILED, CHANGED = "never", "failed", "changed"


def _observed(rows: DataFrame, source: str, rank: int, date: str, number: Column, deleted: Column, prefix: str = "") -> DataFrame:
    return rows.where(F.col(C.REGISTRY_KEY).rlike(NINE_DIGITS)).select(
        C.REGISTRY_KEY, F.col(date).alias("seen_at"), F.lit(rank).alias("rank"), number.cast("bigint").alias("number"), F.lit(source).alias("source"),
        deleted.alias("deleted"), "navn", *[F.col(prefix + f).alias(f) for f in C.ADDRESS_FIELDS])


def latest_usable(registry: DataFrame, changes: DataFrame, replies: DataFrame) -> DataFrame:
    """``(identifier, navn, adresse, postnummer, poststed, landkode, land, source, seen_at)`` per organisation.

    ``replies`` are parsed registry replies.  An observation counts if it is a delete or has a usable
    address; an organisation whose latest one is a delete is left out.  On equal dates a change
    beats a reply and a reply the extract, then the larger event or reply number wins.  The winner is a
    maximum, so redelivered events change nothing and an organisation that changes
    very often is combined before the shuffle.
    """
    no = F.lit(False)
    seen = (
        _observed(registry, EXTRACT, 0, "oppdatert", F.lit(0), no, C.BUSINESS_PREFIX)
        .unionByName(_observed(replies, REPLY, 1, "fetched_at", F.col("doc_id"), no))
        .unionByName(_observed(changes, CHANGE, 2, "changed_at", F.col("change_id"), F.coalesce(F.col("change_type") == DELETE, no), C.BUSINESS_PREFIX))
    )
    counting = R.classify_addresses(seen).where(F.col("deleted") | F.col("reason").isNull())
    address = [F.col("_postnummer").alias("postnummer") if f == "postnummer" else F.col(f) for f in C.ADDRESS_FIELDS]
    last = counting.groupBy(C.REGISTRY_KEY).agg(F.max(F.struct("seen_at", "rank", "number", "deleted", "source", "navn", *address)).alias("last"))
    return last.where(~F.col("last.deleted")).select(
        F.col(C.REGISTRY_KEY).cast("bigint").alias(C.IDENTIFIER), "last.navn", *[f"last.{f}" for f in C.ADDRESS_FIELDS], "last.source", "last.seen_at")


def pending_lookups(candidates: DataFrame, replies: DataFrame, changes: DataFrame) -> DataFrame:
    """``(identifier, reason, attempts, last_answer_at)`` of the candidates that must be looked up.

    ``replies`` are all registry replies with the outcome of their parse.  A reply is an answer if the
    registry said that it has no such organisation, or described the one asked for.  The reasons are
    ``never`` asked, ``failed`` so far, and ``changed`` since the last answer.  Replies and changes are
    reduced to one row per organisation before they are joined.
    """
    answers = (F.col("status") == 404) | (F.col("reason").isNull() & (F.col(C.REGISTRY_KEY) == F.col("requested")))
    asked = replies.where(F.col("requested").rlike(NINE_DIGITS)).groupBy(key_of("requested").alias(C.IDENTIFIER)).agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.when(answers, F.col("fetched_at"))).alias("last_answer_at"))
    changed = changes.where(F.col(C.REGISTRY_KEY).rlike(NINE_DIGITS)).groupBy(key_of(C.REGISTRY_KEY).alias(C.IDENTIFIER)).agg(
        F.max("changed_at").alias("changed_at"))
    known = candidates.select(C.IDENTIFIER).join(asked, C.IDENTIFIER, "left").join(changed, C.IDENTIFIER, "left")
    reason = (
        F.when(F.col("attempts").isNull(), NEVER)
        .when(F.col("last_answer_at").isNull(), FAILED)
        .when(F.col("changed_at") > F.col("last_answer_at"), CHANGED)
    )
    return known.select(C.IDENTIFIER, reason.alias("reason"), F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_answer_at").where(
        F.col("reason").isNotNull())
