"""Queries over past states of the directory and of the participants' capability."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from kartotek.operators import history as H
from kartotek.plans.changes import APPLY_REGISTRY_CHANGES_SQL
from kartotek.plans.directory import KEYED_ADDRESSES_SQL
from kartotek.plans.participants import KEY_SQL, VALID_SQL
from kartotek.sources.tables import participant_feed, registry_changes, registry_units

AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)

_AS_OF_SQL = f"TIMESTAMPTZ '{AS_OF:%Y-%m-%d %H:%M:%S}+00'"
_REGISTRY_AS_OF_SQL = APPLY_REGISTRY_CHANGES_SQL.replace(
    "FROM registry_units\n", f"FROM registry_units WHERE oppdatert <= {_AS_OF_SQL}\n"
).replace("FROM registry_changes", f"FROM registry_changes WHERE changed_at <= {_AS_OF_SQL}")

DIRECTORY_AS_OF_SQL = f"""
WITH e AS (
  SELECT {KEY_SQL} AS identifier, name, EHF_CREDITNOTE_2_0 AS flag,
         row_number() OVER (PARTITION BY {KEY_SQL}
                            ORDER BY registered_at DESC, EHF_CREDITNOTE_2_0 DESC NULLS FIRST, name NULLS LAST) AS n
  FROM participant_feed WHERE {VALID_SQL} AND registered_at <= {_AS_OF_SQL}
)
SELECT e.identifier, e.name, a.adresse, a.postnummer, a.poststed, a.landkode, a.land
FROM e JOIN ({KEYED_ADDRESSES_SQL.replace("FROM registry_units", f"FROM ({_REGISTRY_AS_OF_SQL})")}) a ON e.identifier = a.identifier
WHERE e.n = 1 AND e.flag = 'Nei'
"""

# Every participant's flag before and at the end of every month, one by one.
CAPABILITY_ADOPTION_BY_MONTH_SQL = f"""
WITH e AS (
  SELECT {KEY_SQL} AS identifier, registered_at, EHF_CREDITNOTE_2_0 AS flag,
         CAST(date_trunc('month', registered_at) AS DATE) AS month
  FROM participant_feed WHERE {VALID_SQL} AND registered_at IS NOT NULL
), m AS (SELECT DISTINCT month FROM e),
now AS (
  SELECT m.month, e.identifier, e.flag FROM m JOIN e ON e.month <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, e.identifier ORDER BY e.registered_at DESC, e.flag DESC NULLS FIRST) = 1
), before AS (
  SELECT m.month, e.identifier, e.flag FROM m JOIN e ON e.month < m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, e.identifier ORDER BY e.registered_at DESC, e.flag DESC NULLS FIRST) = 1
)
SELECT month, count(*) AS participants, count(*) FILTER (WHERE now.flag = 'Nei') AS lacking,
       count(*) FILTER (WHERE before.flag = 'Nei' AND now.flag = 'Ja') AS gained,
       count(*) FILTER (WHERE before.flag = 'Ja' AND now.flag = 'Nei') AS lost
FROM now LEFT JOIN before USING (month, identifier) GROUP BY month
"""


def directory_as_of(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The full directory as it stood at a time, from the events dated up to it."""
    return H.directory_as_of(participant_feed(spark, data_dir), registry_units(spark, data_dir), registry_changes(spark, data_dir), as_of)


def capability_adoption_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month how many participants lack the capability and how many gained or lost it."""
    return H.adoption_by_month(participant_feed(spark, data_dir))
