"""Queries that combine the registry's sources, plan lookups and address letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kartotek.operators import mailing, observations
from kartotek.operators import participants as P
from kartotek.plans.directory import CANDIDATES_SQL
from kartotek.plans.documents import PARSE_REGISTRY_DOCS_SQL, REPLY_LINES_SQL
from kartotek.plans.participants import WS
from kartotek.sources.documents import parse_replies, parsed_records
from kartotek.sources.snapshots import spread
from kartotek.sources.tables import participant_feed, registry_changes, registry_docs, registry_units

_NINE = "regexp_full_match(organisasjonsnummer, '[0-9]{9}')"
_ADDRESS = ("forretningsadresse_adresse AS adresse, forretningsadresse_postnummer AS postnummer, forretningsadresse_poststed AS poststed, "
            "forretningsadresse_landkode AS landkode, forretningsadresse_land AS land")

CONSOLIDATE_REGISTRY_SOURCES_SQL = f"""
WITH o AS (
  SELECT organisasjonsnummer, navn, {_ADDRESS}, 'extract' AS source, 0 AS rank, 0 AS number, oppdatert AS seen_at, false AS gone
  FROM registry_units
  UNION ALL
  SELECT organisasjonsnummer, navn, adresse, postnummer, poststed, landkode, land, 'reply', 1, doc_id, fetched_at, false
  FROM ({PARSE_REGISTRY_DOCS_SQL})
  UNION ALL
  SELECT organisasjonsnummer, navn, {_ADDRESS}, 'change', 2, change_id, changed_at, change_type = 'delete'
  FROM (SELECT DISTINCT * FROM registry_changes)
)
SELECT CAST(organisasjonsnummer AS BIGINT) AS identifier, navn, adresse, CAST(trim(postnummer, {WS}) AS INTEGER) AS postnummer,
       poststed, landkode, land, source, seen_at
FROM (
  SELECT * FROM o
  WHERE {_NINE} AND (gone OR (adresse <> '' AND poststed <> '' AND landkode <> '' AND land <> ''
                              AND regexp_full_match(trim(postnummer, {WS}), '[0-9]+')))
  QUALIFY row_number() OVER (PARTITION BY organisasjonsnummer ORDER BY seen_at DESC NULLS LAST, rank DESC, number DESC) = 1
) WHERE NOT gone
"""

PLAN_REGISTRY_LOOKUPS_SQL = f"""
WITH p AS (SELECT doc_id, organisasjonsnummer FROM ({PARSE_REGISTRY_DOCS_SQL})),
r AS (
  SELECT l.requested, count(*) AS attempts,
         max(l.fetched_at) FILTER (WHERE l.status = 404 OR p.organisasjonsnummer = l.requested) AS last_answer_at
  FROM ({REPLY_LINES_SQL}) l LEFT JOIN p ON l.doc_id = p.doc_id GROUP BY l.requested
), c AS (SELECT identifier, lpad(CAST(identifier AS VARCHAR), 9, '0') AS number FROM ({CANDIDATES_SQL}))
SELECT c.identifier,
       CASE WHEN r.attempts IS NULL THEN 'never' WHEN r.last_answer_at IS NULL THEN 'failed' ELSE 'changed' END AS reason,
       coalesce(r.attempts, 0) AS attempts, r.last_answer_at
FROM c LEFT JOIN r ON r.requested = c.number
WHERE r.last_answer_at IS NULL
   OR EXISTS (SELECT 1 FROM registry_changes x WHERE x.organisasjonsnummer = c.number AND x.changed_at > r.last_answer_at)
"""


def _line(column: str) -> str:
    return f"trim(regexp_replace({column}, '[ ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || ']+', ' ', 'g'))"


BUILD_MAILING_LIST_SQL = f"""
WITH a AS (
  SELECT CAST(organisasjonsnummer AS BIGINT) AS identifier, navn, {_line('forretningsadresse_adresse')} AS adresse,
         {_line('forretningsadresse_postnummer')} AS postnummer, {_line('forretningsadresse_poststed')} AS poststed,
         {_line('forretningsadresse_landkode')} AS landkode, {_line('forretningsadresse_land')} AS land
  FROM registry_units WHERE {_NINE}
)
SELECT adresse, postnummer, poststed, landkode, land, count(*) AS organisations, list(c.identifier ORDER BY c.identifier) AS identifiers,
       list(CASE WHEN coalesce({_line('c.name')}, '') = '' THEN a.navn ELSE c.name END ORDER BY c.identifier) AS recipients
FROM ({CANDIDATES_SQL}) c JOIN a ON a.identifier = c.identifier
WHERE adresse <> '' AND postnummer <> '' AND poststed <> '' AND landkode <> '' AND land <> ''
GROUP BY adresse, postnummer, poststed, landkode, land
"""


def consolidate_registry_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every organisation's latest usable address, whichever source of the registry has it."""
    replies = parsed_records(spread(registry_docs(spark, data_dir)))
    return observations.latest_usable(registry_units(spark, data_dir), registry_changes(spark, data_dir), replies)


def plan_registry_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidates to look up next: never asked, failed so far, or changed since the last answer."""
    candidates = P.candidates(P.dedup_participants(participant_feed(spark, data_dir)))
    return observations.pending_lookups(candidates, parse_replies(spread(registry_docs(spark, data_dir))), registry_changes(spark, data_dir))


def build_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One letter per address of the organisations that lack the capability."""
    return mailing.letters(P.candidates(P.dedup_participants(participant_feed(spark, data_dir))), registry_units(spark, data_dir))
