"""Past states from dated events: who lacked the capability, and where organisations were, at a given time.

Event times decide; when an event arrived plays no part.  The state at a time
is the last event up to it, found with a grouped maximum, so an organisation
with very many events is combined before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.keys import key_of, valid_key
from kartotek.operators import changes as CH
from kartotek.operators import registry as R

DAY_MICROS = 86_400_000_000


def capability_events(feed: DataFrame, flag: str = C.CREDITNOTE_FLAG) -> DataFrame:
    """``(identifier, registered_at, flag, name)``: each distinct event of a participant's flag.

    ``name`` is the first by code point among the feed rows of the event, null if none has one.
    """
    rows = feed.where(valid_key(C.IDENTIFIER) & F.col("registered_at").isNotNull())
    return rows.groupBy(key_of(C.IDENTIFIER).alias(C.IDENTIFIER), "registered_at", F.col(flag).alias("flag")).agg(F.min(C.NAME).alias(C.NAME))


def _last_event(*more: str) -> Column:
    """Aggregate: the last event by time; of those at one time the greatest flag, null being the greatest."""
    return F.max(F.struct("registered_at", F.col("flag").isNull().alias("no_flag"), "flag", *more)).alias("last")


def candidates_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """``(identifier, name)`` of the participants that lacked the capability at that time."""
    events = capability_events(feed.where(F.col("registered_at") <= F.lit(as_of)))
    last = events.groupBy(C.IDENTIFIER).agg(_last_event(C.NAME))
    return last.where(F.col("last.flag") == C.FLAG_NO).select(C.IDENTIFIER, f"last.{C.NAME}")


def registry_as_of(registry: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """The registry's rows at that time: the last version of each organisation, deleted ones left out.

    A redelivered event changes nothing, since the last version is a maximum.
    """
    versions = CH.extract_versions(registry.where(F.col("oppdatert") <= F.lit(as_of))).unionByName(
        CH.event_versions(changes.where(F.col("changed_at") <= F.lit(as_of))))
    return CH.present(CH.latest_versions(versions))


def directory_as_of(feed: DataFrame, registry: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """The directory as it stood at that time: candidates of that time with their usable address of that time."""
    addresses = R.clean_keyed_addresses(registry_as_of(registry, changes, as_of))
    return candidates_as_of(feed, as_of).join(addresses, C.IDENTIFIER).select(*C.DIRECTORY_COLUMNS)


def adoption_by_month(feed: DataFrame) -> DataFrame:
    """``(month, participants, lacking, gained, lost)`` for every month (in UTC) with an event.

    A participant keeps its flag until its next event, however many months later.  Instead of a row for
    every participant and month, each change of a flag counts once, with its sign, in the month it shows,
    and sums over the months give the totals.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("registered_at") / DAY_MICROS).cast("int"))
    months = capability_events(feed).groupBy(C.IDENTIFIER, F.trunc(day, "month").alias("month")).agg(_last_event())
    # At most one row per participant and month is left, so the window holds no more than the calendar has months.
    order = Window.partitionBy(C.IDENTIFIER).orderBy("month")
    steps = months.select(
        "month", F.col("last.flag").alias("now"), F.lag("last.flag").over(order).alias("before"), (F.row_number().over(order) == 1).alias("new"))

    def was(column: str, flag: str) -> Column:
        return F.coalesce(F.col(column) == flag, F.lit(False))

    lacks, lacked = was("now", C.FLAG_NO), was("before", C.FLAG_NO)
    signed = steps.groupBy("month").agg(
        F.count_if("new").alias("new"),
        F.sum(lacks.cast("int") - lacked.cast("int")).alias("more_lacking"),
        F.count_if(lacked & was("now", C.FLAG_YES)).alias("gained"),
        F.count_if(lacks & was("before", C.FLAG_YES)).alias("lost"),
    )
    so_far = Window.orderBy("month")  # one row per month
    return signed.select(
        "month", F.sum("new").over(so_far).alias("participants"), F.sum("more_lacking").over(so_far).alias("lacking"), "gained", "lost")
