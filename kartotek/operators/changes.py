"""Registry change log: deduplicated deliveries, upserts and dated histories.

A change event redelivered by the feed repeats its whole row, so events are
deduplicated by ``change_id`` first.  The current registry keeps, per
organisation, the latest version among its extract row (dated ``oppdatert``)
and its events (dated ``changed_at``); an event beats the extract row on equal
dates and a larger ``change_id`` beats a smaller one.  The winner is found
with a grouped ``max`` over a struct that encodes this order, so an
organisation that changes very often is combined map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.keys import key_of, valid_key
from kartotek.operators.sorting import numbered_per_key, with_previous

EVENT_COLUMNS = (
    "organisasjonsnummer", "change_type", "changed_at", "published_at", "navn",
) + C.REGISTRY_ADDRESS_COLUMNS
REGISTRY_COLUMNS = (
    "organisasjonsnummer", "navn", "organisasjonsform",
) + C.REGISTRY_ADDRESS_COLUMNS + ("oppdatert",)
EXTRACT = "extract"
DELETE = "delete"
HOUR_MICROS = 3_600_000_000


def dedupe_deliveries(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` with its columns and the number of deliveries."""
    return changes.groupBy("change_id").agg(
        *[F.any_value(c).alias(c) for c in EVENT_COLUMNS],
        F.count(F.lit(1)).alias("deliveries"),
    )


def distinct_events(changes: DataFrame) -> DataFrame:
    """Change events with redeliveries removed."""
    return dedupe_deliveries(changes).drop("deliveries")


def extract_versions(registry: DataFrame) -> DataFrame:
    """Extract rows as dated versions (dated ``oppdatert``, before any event of that date)."""
    return registry.select(
        "organisasjonsnummer",
        F.col("oppdatert").alias("_date"),
        F.lit(0).alias("_is_event"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(EXTRACT).alias("change_type"),
        "navn",
        *C.REGISTRY_ADDRESS_COLUMNS,
        "organisasjonsform",
    )


def _versions(registry: DataFrame, events: DataFrame) -> DataFrame:
    """Extract rows and events as one table of dated versions."""
    return extract_versions(registry).unionByName(event_versions(events))


VERSION_COLUMNS = ("_date", "_is_event", "change_id", "change_type", "navn", *C.REGISTRY_ADDRESS_COLUMNS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per organisation the winning version, with the fields that decide later merges.

    ``versions`` has ``organisasjonsnummer``, the ``VERSION_COLUMNS`` and
    ``organisasjonsform`` (set on extract rows).  The result keeps one row per
    organisation, deletes included, so it can be merged with later events:
    the rule is a maximum and does not depend on the order of merging.
    """
    win = versions.groupBy("organisasjonsnummer").agg(
        F.max(F.struct(*VERSION_COLUMNS)).alias("w"),
        F.max("organisasjonsform").alias("organisasjonsform"),
    )
    return win.select("organisasjonsnummer", *[F.col(f"w.{c}").alias(c) for c in VERSION_COLUMNS], "organisasjonsform")


def present(winners: DataFrame) -> DataFrame:
    """The registry rows of winning versions: deletes left out, ``oppdatert`` from the version date."""
    return winners.where(F.col("change_type") != DELETE).select(
        "organisasjonsnummer",
        "navn",
        "organisasjonsform",
        *C.REGISTRY_ADDRESS_COLUMNS,
        F.col("_date").alias("oppdatert"),
    )


def event_versions(events: DataFrame) -> DataFrame:
    """Distinct events as dated versions."""
    return events.select(
        "organisasjonsnummer",
        F.col("changed_at").alias("_date"),
        F.lit(1).alias("_is_event"),
        "change_id",
        "change_type",
        "navn",
        *C.REGISTRY_ADDRESS_COLUMNS,
        F.lit(None).cast("string").alias("organisasjonsform"),
    )


def apply_changes(registry: DataFrame, events: DataFrame) -> DataFrame:
    """The current registry after upserting distinct ``events`` into ``registry``.

    A winning 'delete' removes the organisation; a winning 'new' or 'update'
    gives its name and address values, ``organisasjonsform`` from the extract
    (null when the extract lacks the organisation) and ``oppdatert`` set to
    ``changed_at``; a winning extract row is kept unchanged.  Delivery time
    plays no part.
    """
    return present(latest_versions(_versions(registry, events)))


def address_history(registry: DataFrame, events: DataFrame) -> DataFrame:
    """Every dated version of each organisation's business address.

    Versions are ordered by ``valid_from``, then the extract row first, then
    ``change_id``; ``valid_to`` is the next version's ``valid_from``.  Equal
    consecutive versions are kept.  Numbering runs per organisation and day,
    so an organisation that changes very often is spread over many tasks.
    """
    v = _versions(registry, events)
    numbered = numbered_per_key(v, "organisasjonsnummer", "_date", [F.col("_is_event"), F.col("change_id")],
                                "version", "valid_to")
    return numbered.select(
        "organisasjonsnummer",
        "version",
        "change_id",
        "change_type",
        F.col("_date").alias("valid_from"),
        "valid_to",
        *[F.col(C.BUSINESS_PREFIX + f).alias(f) for f in C.ADDRESS_FIELDS],
    )


def capability_history(feed: DataFrame, flag: str = C.CREDITNOTE_FLAG) -> DataFrame:
    """Dated versions of each participant's flag from the feed's event times.

    Events are the distinct ``(key, registered_at, flag)`` of valid rows with a
    ``registered_at``; a version starts at the first event and wherever the
    raw flag differs from the previous event's (null equals null).  The
    distinct step combines exact copies of a flooding key map-side, and the
    previous event and version numbers are found per key and day.
    """
    events = (
        feed.where(valid_key(C.IDENTIFIER) & F.col("registered_at").isNotNull())
        .select(key_of(C.IDENTIFIER).alias(C.IDENTIFIER), "registered_at", F.col(flag).alias("flag"))
        .distinct()
    )
    ties = [F.col("flag").isNull(), F.col("flag")]
    marked = with_previous(events, C.IDENTIFIER, "registered_at", ties, "flag")
    starts = marked.where(~F.col("_has_prev") | ~F.col("flag").eqNullSafe(F.col("_prev"))).drop("_prev", "_has_prev")
    numbered = numbered_per_key(starts, C.IDENTIFIER, "registered_at", ties, "version", "valid_to")
    return numbered.select(
        C.IDENTIFIER, "version", "flag", F.col("registered_at").alias("valid_from"), "valid_to"
    )


def diff_directories(old: DataFrame, new: DataFrame, key: str = C.IDENTIFIER) -> DataFrame:
    """Per key present in either directory whose rows differ: added, removed or changed."""
    value_cols = [c for c in C.DIRECTORY_COLUMNS if c != key]
    o = old.select(key, F.struct(*value_cols).alias("_old"))
    n = new.select(key, F.struct(*value_cols).alias("_new"))
    j = o.join(n, key, "full_outer")
    same: Column = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(~same, "changed")
    )
    return j.select(key, change.alias("change")).where(F.col("change").isNotNull())


def with_prior_max(events: DataFrame) -> DataFrame:
    """Add ``_prior``: the largest ``changed_at`` among events published strictly earlier.

    The running maximum is computed without a global window: events are
    bucketed by publication hour, each hour's maximum is carried forward over
    the small table of hours (one row per hour of the log's span, so it is
    broadcast), and only the within-hour running maximum uses a window,
    partitioned by hour.
    """
    ev = events.withColumn("_hour", F.floor(F.unix_micros("published_at") / HOUR_MICROS))
    daily = ev.groupBy("_hour").agg(F.max("changed_at").alias("_hour_max"))
    carried = daily.select(
        "_hour",
        F.max("_hour_max").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    within = Window.partitionBy("_hour").orderBy(F.unix_micros("published_at")).rangeBetween(Window.unboundedPreceding, -1)
    scored = ev.join(F.broadcast(carried), "_hour").select("*", F.max("changed_at").over(within).alias("_today"))
    return scored.withColumn("_prior", F.greatest("_before", "_today")).drop("_hour", "_hour_max", "_before", "_today")


def is_late(prior: Column, allowance_days: int) -> Column:
    """``changed_at`` lies more than the allowance before ``prior``."""
    return F.coalesce(
        F.unix_micros("changed_at") < F.unix_micros(prior) - allowance_days * 86_400_000_000, F.lit(False)
    )


def delay_seconds() -> Column:
    """Whole seconds from ``changed_at`` to ``published_at``, rounded down."""
    return F.floor((F.unix_micros("published_at") - F.unix_micros("changed_at")) / 1_000_000).cast("bigint")


LATE_COLUMNS = ("change_id", "organisasjonsnummer", "change_type", "changed_at", "published_at")
ALLOWANCE_DAYS = 7


def late_events(events: DataFrame, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """Distinct events whose ``changed_at`` lies more than the allowance before the
    latest ``changed_at`` among events published strictly earlier."""
    scored = with_prior_max(events)
    return scored.where(is_late(F.col("_prior"), allowance_days)).select(
        *LATE_COLUMNS, delay_seconds().alias("delay_seconds")
    )


def on_time_events(events: DataFrame, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """The distinct events that are not late."""
    scored = with_prior_max(events)
    return scored.where(~is_late(F.col("_prior"), allowance_days)).drop("_prior")
