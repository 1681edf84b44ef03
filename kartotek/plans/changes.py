"""Queries over the registry change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kartotek import config as C
from kartotek.operators import changes as CH
from kartotek.operators import directory as D
from kartotek.operators import participants as P
from kartotek.operators import registry as R
from kartotek.plans.directory import BUILD_DIRECTORY_FULL_SQL, DIRECTORY_SCHEMA
from kartotek.plans.participants import KEY_SQL, VALID_SQL
from kartotek.sources import directory_store, snapshots
from kartotek.sources.tables import participant_feed, registry_changes, registry_units

REGISTRY_SCHEMA = (
    "organisasjonsnummer STRING, navn STRING, organisasjonsform STRING, forretningsadresse_adresse STRING, "
    "forretningsadresse_postnummer STRING, forretningsadresse_poststed STRING, "
    "forretningsadresse_landkode STRING, forretningsadresse_land STRING, oppdatert TIMESTAMP"
)

_ADDR = ("forretningsadresse_adresse, forretningsadresse_postnummer, forretningsadresse_poststed, "
         "forretningsadresse_landkode, forretningsadresse_land")

DEDUPE_CHANGE_DELIVERIES_SQL = f"""
SELECT change_id, min(organisasjonsnummer) AS organisasjonsnummer, min(change_type) AS change_type,
       min(changed_at) AS changed_at, min(published_at) AS published_at, min(navn) AS navn,
       min(forretningsadresse_adresse) AS forretningsadresse_adresse,
       min(forretningsadresse_postnummer) AS forretningsadresse_postnummer,
       min(forretningsadresse_poststed) AS forretningsadresse_poststed,
       min(forretningsadresse_landkode) AS forretningsadresse_landkode,
       min(forretningsadresse_land) AS forretningsadresse_land,
       CAST(count(*) AS BIGINT) AS deliveries
FROM registry_changes GROUP BY change_id
"""

# DuckDB: extract rows and distinct events as dated versions.
_VERSIONS_SQL = f"""
SELECT organisasjonsnummer, oppdatert AS d, 0 AS is_event, CAST(NULL AS BIGINT) AS change_id,
       'extract' AS change_type, navn, {_ADDR}
FROM registry_units
UNION ALL
SELECT organisasjonsnummer, changed_at, 1, change_id, change_type, navn, {_ADDR}
FROM (SELECT DISTINCT * FROM registry_changes)
"""

APPLY_REGISTRY_CHANGES_SQL = f"""
WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY organisasjonsnummer
                               ORDER BY d DESC, is_event DESC, change_id DESC NULLS LAST) AS rn
  FROM ({_VERSIONS_SQL})
)
SELECT w.organisasjonsnummer, w.navn, u.organisasjonsform, w.forretningsadresse_adresse,
       w.forretningsadresse_postnummer, w.forretningsadresse_poststed, w.forretningsadresse_landkode,
       w.forretningsadresse_land, w.d AS oppdatert
FROM w LEFT JOIN registry_units u ON w.organisasjonsnummer = u.organisasjonsnummer
WHERE w.rn = 1 AND w.change_type <> 'delete'
"""

REGISTRY_ADDRESS_HISTORY_SQL = f"""
SELECT organisasjonsnummer,
       CAST(row_number() OVER w AS INTEGER) AS version, change_id, change_type,
       d AS valid_from, lead(d) OVER w AS valid_to,
       forretningsadresse_adresse AS adresse, forretningsadresse_postnummer AS postnummer,
       forretningsadresse_poststed AS poststed, forretningsadresse_landkode AS landkode,
       forretningsadresse_land AS land
FROM ({_VERSIONS_SQL})
WINDOW w AS (PARTITION BY organisasjonsnummer ORDER BY d, is_event, change_id)
"""

CAPABILITY_HISTORY_SQL = f"""
WITH e AS (
  SELECT DISTINCT {KEY_SQL} AS identifier, registered_at, EHF_CREDITNOTE_2_0 AS flag
  FROM participant_feed WHERE {VALID_SQL} AND registered_at IS NOT NULL
), o AS (
  SELECT *, lag(flag) OVER w AS prev, row_number() OVER w AS n FROM e
  WINDOW w AS (PARTITION BY identifier ORDER BY registered_at, flag NULLS LAST)
), s AS (SELECT * FROM o WHERE n = 1 OR prev IS DISTINCT FROM flag)
SELECT identifier, CAST(row_number() OVER w AS INTEGER) AS version, flag,
       registered_at AS valid_from, lead(registered_at) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY identifier ORDER BY registered_at, flag NULLS LAST)
"""

REFRESH_DIRECTORY_FROM_CHANGES_SQL = BUILD_DIRECTORY_FULL_SQL.replace(
    "FROM registry_units", f"FROM ({APPLY_REGISTRY_CHANGES_SQL})"
)

DIRECTORY_CHANGES_SQL = f"""
WITH o AS ({BUILD_DIRECTORY_FULL_SQL}), n AS ({REFRESH_DIRECTORY_FROM_CHANGES_SQL})
SELECT coalesce(o.identifier, n.identifier) AS identifier,
       CASE WHEN o.identifier IS NULL THEN 'added' WHEN n.identifier IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n ON o.identifier = n.identifier
WHERE o.identifier IS NULL OR n.identifier IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.adresse IS DISTINCT FROM n.adresse
   OR o.postnummer IS DISTINCT FROM n.postnummer OR o.poststed IS DISTINCT FROM n.poststed
   OR o.landkode IS DISTINCT FROM n.landkode OR o.land IS DISTINCT FROM n.land
"""


def dedupe_change_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change event once, with its delivery count."""
    return CH.dedupe_deliveries(registry_changes(spark, data_dir))


def current_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy plan of the registry with every distinct change event applied."""
    return CH.apply_changes(registry_units(spark, data_dir), CH.distinct_events(registry_changes(spark, data_dir)))


def apply_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current registry as a new table version and return it.

    The result is a pure function of the extract and the distinct events, so
    rerunning after a stop rewrites the same version without applying any
    event twice.
    """
    path = snapshots.new_run_dir(spark, "registry") + "/current"
    snapshots.write_snapshot(current_registry(spark, data_dir), path)
    return snapshots.read_snapshot(spark, path, REGISTRY_SCHEMA)


def registry_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated version of each organisation's business address."""
    return CH.address_history(registry_units(spark, data_dir), CH.distinct_events(registry_changes(spark, data_dir)))


def capability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of each participant's credit-note flag."""
    return CH.capability_history(participant_feed(spark, data_dir))


def refresh_directory_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log, then update the published directory in place.

    The current registry is written as a table.  The directory built from the
    extract is published as the base of a directory store; the difference to
    the directory built from the current registry is published as one change
    set (inserts, updates, deletes), and the returned directory is the base
    with that change set applied.  The candidates are stored once and serve
    both builds.
    """
    feed = participant_feed(spark, data_dir)
    run = snapshots.new_run_dir(spark, "refresh_directory")
    reg_path = snapshots.write_snapshot(current_registry(spark, data_dir), f"{run}/registry")
    current = snapshots.read_snapshot(spark, reg_path, REGISTRY_SCHEMA)
    cand_path = snapshots.write_snapshot(P.candidates(P.dedup_participants(feed)), f"{run}/candidates")
    cands = snapshots.read_snapshot(spark, cand_path, "identifier BIGINT, name STRING")
    store = f"{run}/directory"

    def build(registry: DataFrame) -> DataFrame:
        return cands.join(R.clean_keyed_addresses(registry), C.IDENTIFIER).select(*C.DIRECTORY_COLUMNS)

    directory_store.publish_base(build(registry_units(spark, data_dir)), store)
    old = snapshots.read_snapshot(spark, f"{store}/base", DIRECTORY_SCHEMA)
    directory_store.publish_changes(directory_store.change_set(old, build(current)), store, 1)
    return directory_store.read_current(spark, store, 1)


def directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations added, removed or changed when the change log is applied."""
    feed = participant_feed(spark, data_dir)
    old = D.plan_directory(feed, registry_units(spark, data_dir)).directory
    new = D.plan_directory(feed, current_registry(spark, data_dir)).directory
    return CH.diff_directories(old, new)
