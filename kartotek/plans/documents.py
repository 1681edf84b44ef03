"""Queries over the stored per-organisation registry replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartotek.sources import snapshots
from kartotek.sources.documents import PARSED_FIELDS, first_line, parse_replies, reply_rejects
from kartotek.sources.tables import registry_docs

PARSED_SCHEMA = (
    "doc_id BIGINT, fetched_at TIMESTAMP, organisasjonsnummer STRING, navn STRING, adresse STRING, "
    "postnummer STRING, poststed STRING, landkode STRING, land STRING"
)

# DuckDB: every reply with its lines, record count, header and record fields.
REPLY_LINES_SQL = r"""
WITH d AS (
  SELECT doc_id, requested, fetched_at, status,
         string_split_regex(regexp_replace(coalesce(body, ''), '\r?\n$', ''), '\r?\n') AS lines
  FROM registry_docs
), c AS (
  SELECT *,
         CASE WHEN len(lines) < 2 THEN 0 ELSE len(list_filter(range(2, len(lines) + 1),
              lambda i: list_sum(list_transform(lines[1:i - 1],
                                           lambda l: length(l) - length(replace(l, '"', '')))) % 2 = 0)) END
           AS n_records,
         len(lines) = 2
           AND regexp_full_match(lines[1], '"(?:[^"]|"")*"(?:;"(?:[^"]|"")*")*')
           AND regexp_full_match(lines[2], '"(?:[^"]|"")*"(?:;"(?:[^"]|"")*")*') AS well_formed
  FROM d
), f AS (
  SELECT *,
         CASE WHEN well_formed THEN list_transform(regexp_extract_all(lines[1], '"((?:[^"]|"")*)"', 1),
                                                   lambda x: replace(x, '""', '"')) END AS header,
         CASE WHEN well_formed THEN list_transform(regexp_extract_all(lines[2], '"((?:[^"]|"")*)"', 1),
                                                   lambda x: replace(x, '""', '"')) END AS record
  FROM c
)
SELECT doc_id, requested, fetched_at, status, header, record,
       CASE WHEN status IS NULL THEN 'no_reply'
            WHEN status <> 200 THEN 'not_ok'
            WHEN n_records = 0 THEN 'no_record'
            WHEN n_records > 1 THEN 'several_records'
            WHEN NOT well_formed OR len(header) <> len(record) THEN 'malformed' END AS reason
FROM f
"""


def _field_sql(name: str) -> str:
    return f"nullif(record[list_position(header, '{name}')], '')"


PARSE_REGISTRY_DOCS_SQL = f"""
SELECT doc_id, fetched_at, {_field_sql('organisasjonsnummer')} AS organisasjonsnummer,
       {_field_sql('navn')} AS navn, {_field_sql('forretningsadresse.adresse')} AS adresse,
       {_field_sql('forretningsadresse.postnummer')} AS postnummer,
       {_field_sql('forretningsadresse.poststed')} AS poststed,
       {_field_sql('forretningsadresse.landkode')} AS landkode,
       {_field_sql('forretningsadresse.land')} AS land
FROM ({REPLY_LINES_SQL}) WHERE reason IS NULL
"""

REGISTRY_DOC_REJECTS_SQL = f"""
SELECT doc_id, requested, status, reason FROM ({REPLY_LINES_SQL}) WHERE reason IS NOT NULL
"""

DOC_KEY_MISMATCH_SQL = f"""
SELECT doc_id, requested, organisasjonsnummer FROM (
  SELECT doc_id, requested, {_field_sql('organisasjonsnummer')} AS organisasjonsnummer
  FROM ({REPLY_LINES_SQL}) WHERE reason IS NULL
) WHERE organisasjonsnummer IS DISTINCT FROM requested
"""

DOC_LOOKUP_OUTCOMES_SQL = f"""
SELECT requested, CAST(count(*) AS BIGINT) AS docs,
       CASE WHEN bool_or(reason IS NULL) THEN 'found'
            WHEN bool_or(coalesce(status = 404, false)) THEN 'not_found' ELSE 'failed' END AS outcome,
       max(fetched_at) AS last_fetched_at
FROM ({REPLY_LINES_SQL}) GROUP BY requested
"""

FETCH_STATUS_SUMMARY_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS docs, CAST(count(DISTINCT requested) AS BIGINT) AS keys,
       count(*) / (SELECT count(*) FROM registry_docs) AS share
FROM registry_docs GROUP BY status
"""

DOC_HEADER_LAYOUTS_SQL = """
SELECT regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', '') AS header,
       CAST(count(*) AS BIGINT) AS docs
FROM registry_docs WHERE status = 200 AND body IS NOT NULL AND body <> ''
GROUP BY 1
"""


REPLIES_SCHEMA = (
    "doc_id BIGINT, requested STRING, fetched_at TIMESTAMP, status INT, reason STRING, "
    "organisasjonsnummer STRING, navn STRING, adresse STRING, postnummer STRING, poststed STRING, "
    "landkode STRING, land STRING, parsed BOOLEAN"
)


def store_parsed_replies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Parse every reply once and store it, partitioned into records and quarantine.

    ``parsed=true`` holds one typed record per well-formed reply;
    ``parsed=false`` holds the refused replies with their reason.  Returns the
    stored table.
    """
    classified = parse_replies(snapshots.spread(docs)).select(
        "doc_id", "requested", "fetched_at", "status", "reason", *PARSED_FIELDS,
        F.col("reason").isNull().alias("parsed"),
    )
    snapshots.write_snapshot(classified, path, partition_by=["parsed"])
    return spark.read.schema(REPLIES_SCHEMA).option("basePath", path).parquet(path)


def parse_registry_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per well-formed reply, stored with its quarantine.

    The job parses each reply once, stores records and refused replies (with
    the reason) side by side and returns the stored records.
    """
    out = snapshots.new_run_dir(spark, "parse_registry_docs")
    replies = store_parsed_replies(spark, registry_docs(spark, data_dir), f"{out}/replies")
    return replies.where(F.col("parsed")).select("doc_id", "fetched_at", *PARSED_FIELDS)


def registry_doc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that yield no record, with the first reason that applies."""
    return reply_rejects(registry_docs(spark, data_dir))


def doc_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header lines of successful replies and how many replies use each."""
    docs = registry_docs(spark, data_dir)
    ok = docs.where((F.col("status") == 200) & F.col("body").isNotNull() & (F.col("body") != ""))
    return ok.groupBy(first_line(F.col("body")).alias("header")).agg(F.count(F.lit(1)).alias("docs"))


def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies per status (null = no reply), distinct keys and share of all replies.

    The per-status table has one row per distinct status, so the share is
    taken with a window over that small table.
    """
    docs = registry_docs(spark, data_dir)
    per = docs.groupBy("status").agg(
        F.count(F.lit(1)).alias("docs"), F.count_distinct("requested").alias("keys")
    )
    total = F.sum("docs").over(Window.partitionBy(F.lit(0)))
    return per.select("status", "docs", "keys", (F.col("docs") / total).cast("double").alias("share"))


def doc_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed replies that describe another organisation than the one requested."""
    docs = parse_replies(registry_docs(spark, data_dir)).where(F.col("reason").isNull())
    return docs.where(~F.col("organisasjonsnummer").eqNullSafe(F.col("requested"))).select(
        "doc_id", "requested", "organisasjonsnummer"
    )


def doc_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per looked-up number: found, not_found or failed."""
    docs = parse_replies(registry_docs(spark, data_dir))
    return (
        docs.groupBy("requested")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.max(F.col("reason").isNull().cast("int")).alias("_found"),
            F.max((F.col("status") == 404).cast("int")).alias("_404"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .select(
            "requested",
            "docs",
            F.when(F.col("_found") == 1, "found")
            .when(F.col("_404") == 1, "not_found")
            .otherwise("failed")
            .alias("outcome"),
            "last_fetched_at",
        )
    )
