"""Queries over the participant feed.

Each query takes ``(spark, data_dir)``, reads the landed tables from
``data_dir`` and returns a lazy DataFrame.  SQL constants beside a query state
the same result for DuckDB over the same tables (views named after them);
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.keys import key_of, valid_key
from kartotek.functions.text import has_non_ascii, norm_name
from kartotek.operators import participants as P
from kartotek.sources import snapshots
from kartotek.sources.tables import participant_feed

# DuckDB pieces shared by the SQL below: the trimmed text and the key of an identifier.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
KEY_SQL = f"CAST(trim(identifier, {WS}) AS BIGINT)"
VALID_SQL = f"regexp_full_match(trim(identifier, {WS}), '[0-9]{{9}}')"

DEDUP_PARTICIPANTS_SQL = f"""
SELECT identifier, name, EHF_CREDITNOTE_2_0 FROM (
  SELECT {KEY_SQL} AS identifier, name, EHF_CREDITNOTE_2_0,
         row_number() OVER (PARTITION BY {KEY_SQL}
                            ORDER BY name ASC NULLS LAST, EHF_CREDITNOTE_2_0 ASC NULLS LAST) AS rn
  FROM participant_feed WHERE {VALID_SQL}
) WHERE rn = 1
"""

INGEST_PARTICIPANT_FEED_SQL = f"""
SELECT {KEY_SQL} AS identifier, name, EHF_CREDITNOTE_2_0, EHF_INVOICE_2_0, EHF_ORDER_2_0,
       registered_at, fetched_at
FROM participant_feed WHERE {VALID_SQL}
"""

FEED_REJECTS_SQL = f"""
SELECT identifier AS raw_identifier, name, fetched_at
FROM participant_feed WHERE NOT coalesce({VALID_SQL}, false)
"""

NON_EHF_CANDIDATES_SQL = f"""
SELECT identifier, name FROM ({DEDUP_PARTICIPANTS_SQL}) WHERE EHF_CREDITNOTE_2_0 = 'Nei'
"""

COUNT_NON_EHF_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE EHF_CREDITNOTE_2_0 = 'Nei') AS BIGINT) AS n
FROM ({DEDUP_PARTICIPANTS_SQL})
"""

SAMPLE_CANDIDATES_SQL = f"""
SELECT identifier, name FROM ({NON_EHF_CANDIDATES_SQL})
ORDER BY md5('42:' || CAST(identifier AS VARCHAR)), identifier LIMIT 125
"""

SEED_IF_EMPTY_SQL = f"""
WITH p AS (SELECT * FROM ({DEDUP_PARTICIPANTS_SQL}) WHERE EHF_CREDITNOTE_2_0 = 'Ja'),
chosen AS (SELECT identifier FROM p ORDER BY md5('42:' || CAST(identifier AS VARCHAR)), identifier LIMIT 100)
SELECT p.identifier, p.name,
       CASE WHEN chosen.identifier IS NOT NULL THEN 'Nei' ELSE p.EHF_CREDITNOTE_2_0 END AS EHF_CREDITNOTE_2_0
FROM p LEFT JOIN chosen ON p.identifier = chosen.identifier
"""

SNAPSHOT_PARTICIPANTS_SQL = f"""
SELECT identifier, name, EHF_CREDITNOTE_2_0, 'no' AS sanitized FROM ({DEDUP_PARTICIPANTS_SQL})
"""

LATEST_PARTICIPANT_STATE_SQL = f"""
SELECT identifier, name, EHF_CREDITNOTE_2_0, EHF_INVOICE_2_0, EHF_ORDER_2_0, registered_at, fetched_at, copies
FROM (
  SELECT {KEY_SQL} AS identifier, name, EHF_CREDITNOTE_2_0, EHF_INVOICE_2_0, EHF_ORDER_2_0,
         registered_at, fetched_at,
         count(*) OVER (PARTITION BY {KEY_SQL}) AS copies,
         row_number() OVER (PARTITION BY {KEY_SQL}
             ORDER BY fetched_at DESC NULLS LAST, registered_at DESC NULLS LAST,
                      name ASC NULLS LAST, EHF_CREDITNOTE_2_0 ASC NULLS LAST,
                      EHF_INVOICE_2_0 ASC NULLS LAST, EHF_ORDER_2_0 ASC NULLS LAST) AS rn
  FROM participant_feed WHERE {VALID_SQL}
) WHERE rn = 1
"""

CAPABILITY_COVERAGE_SQL = f"""
WITH s AS ({LATEST_PARTICIPANT_STATE_SQL}),
u AS (
  SELECT 'EHF_CREDITNOTE_2_0' AS "column", EHF_CREDITNOTE_2_0 AS v FROM s
  UNION ALL SELECT 'EHF_INVOICE_2_0', EHF_INVOICE_2_0 FROM s
  UNION ALL SELECT 'EHF_ORDER_2_0', EHF_ORDER_2_0 FROM s
)
SELECT "column",
       CAST(count(*) FILTER (WHERE v = 'Ja') AS BIGINT) AS yes,
       CAST(count(*) FILTER (WHERE v = 'Nei') AS BIGINT) AS no,
       CAST(count(*) FILTER (WHERE v IS NULL OR v NOT IN ('Ja', 'Nei')) AS BIGINT) AS other,
       CAST(count(*) FILTER (WHERE v = 'Nei') AS DOUBLE) / count(*) AS share_no
FROM u GROUP BY "column"
"""

CONFLICTING_DUPLICATES_SQL = f"""
SELECT {KEY_SQL} AS identifier, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (name, EHF_CREDITNOTE_2_0)) AS BIGINT) AS versions,
       CAST(count(DISTINCT [EHF_CREDITNOTE_2_0]) AS BIGINT) AS flags
FROM participant_feed WHERE {VALID_SQL}
GROUP BY 1 HAVING count(DISTINCT (name, EHF_CREDITNOTE_2_0)) >= 2
"""

HOT_KEYS_SQL = f"""
WITH v AS (SELECT * FROM participant_feed WHERE {VALID_SQL}),
t AS (SELECT count(*) AS total FROM v),
k AS (
  SELECT {KEY_SQL} AS identifier, count(*) AS rows,
         count(DISTINCT (identifier, name, EHF_CREDITNOTE_2_0, EHF_INVOICE_2_0, EHF_ORDER_2_0,
                         registered_at, fetched_at)) AS distinct_rows
  FROM v GROUP BY 1
)
SELECT identifier, CAST(rows AS BIGINT) AS rows, CAST(rows - distinct_rows AS BIGINT) AS exact_copies,
       CAST(rows AS DOUBLE) / total AS share
FROM k, t WHERE rows * 100 >= total
"""

FLAG_VALUE_PROFILE_SQL = """
SELECT 'EHF_CREDITNOTE_2_0' AS "column", EHF_CREDITNOTE_2_0 AS value, CAST(count(*) AS BIGINT) AS rows
FROM participant_feed GROUP BY 2
UNION ALL
SELECT 'EHF_INVOICE_2_0', EHF_INVOICE_2_0, CAST(count(*) AS BIGINT) FROM participant_feed GROUP BY 2
UNION ALL
SELECT 'EHF_ORDER_2_0', EHF_ORDER_2_0, CAST(count(*) AS BIGINT) FROM participant_feed GROUP BY 2
"""

NAME_COLLISIONS_SQL = f"""
WITH p AS ({DEDUP_PARTICIPANTS_SQL}),
n AS (
  SELECT identifier,
         lower(regexp_replace(trim(name, {WS}), '[ \\t\\n\\r\\f\\v]+', ' ', 'g')) AS norm_name
  FROM p WHERE name IS NOT NULL
)
SELECT norm_name, CAST(count(*) AS BIGINT) AS keys, min(identifier) AS first_key
FROM n GROUP BY norm_name HAVING count(*) >= 2
"""

TEXT_ENCODING_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_names,
       CAST(count(*) FILTER (WHERE regexp_matches(name, '[^\\x00-\\x7F]')) AS BIGINT) AS non_ascii,
       CAST(count(*) FILTER (WHERE starts_with(name, ' ') OR ends_with(name, ' ')) AS BIGINT) AS edge_space,
       CAST(count(*) FILTER (WHERE length(name) > 100) AS BIGINT) AS long_names,
       CAST(count(*) FILTER (WHERE contains(name, '"')) AS BIGINT) AS quotes
FROM participant_feed
"""


FEED_ROWS_SCHEMA = (
    "identifier BIGINT, name STRING, EHF_CREDITNOTE_2_0 STRING, EHF_INVOICE_2_0 STRING, EHF_ORDER_2_0 STRING, "
    "registered_at TIMESTAMP, fetched_at TIMESTAMP"
)


def ingest_participant_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed valid feed rows and the quarantined ones; return the stored rows.

    Every repeat is kept.  See :func:`ingest_feed` for the job itself.
    """
    paths = ingest_feed(spark, data_dir, snapshots.new_run_dir(spark, "ingest_participant_feed"))
    return snapshots.read_snapshot(spark, paths["rows"], FEED_ROWS_SCHEMA)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose organisation number is not nine digits, as delivered."""
    return P.feed_rejects(participant_feed(spark, data_dir))


def ingest_feed(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the typed feed rows and the quarantined rows as tables under ``out_dir``.

    Both writes replace their own folder, so a rerun after a stop leaves no
    duplicate rows.
    """
    feed = participant_feed(spark, data_dir)
    return {
        "rows": snapshots.write_snapshot(P.valid_feed_rows(feed), f"{out_dir}/participant_rows"),
        "rejects": snapshots.write_snapshot(P.feed_rejects(feed), f"{out_dir}/participant_rejects"),
    }


def dedup_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per organisation number with a defined surviving row."""
    return P.dedup_participants(participant_feed(spark, data_dir))


def non_ehf_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated participants whose credit-note flag is exactly 'Nei'."""
    return P.candidates(P.dedup_participants(participant_feed(spark, data_dir)))


def count_non_ehf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of participants lacking credit-note capability (decides demo seeding)."""
    return P.count_flag(P.dedup_participants(participant_feed(spark, data_dir)))


def sample_candidates(spark: SparkSession, data_dir: str, n: int = C.SAMPLE_SIZE, seed: int = C.SAMPLE_SEED) -> DataFrame:
    """The reproducible sample of candidates that is looked up in the registry."""
    return P.sample_n(non_ehf_candidates(spark, data_dir), n, seed)


def seed_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demo seeding over the participants whose flag is 'Ja', which hold no 'Nei'."""
    p = P.dedup_participants(participant_feed(spark, data_dir))
    return P.seed_if_empty(p.where(F.col(C.CREDITNOTE_FLAG) == C.FLAG_YES), C.SEED_ROWS, C.SAMPLE_SEED)


def snapshot_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the participants with ``sanitized = 'no'`` and return the stored rows.

    The snapshot goes to a new run folder, never over a table being read.
    """
    p = P.with_default(P.dedup_participants(participant_feed(spark, data_dir)), C.SANITIZED, C.SANITIZED_NO)
    path = snapshots.write_snapshot(p, snapshots.new_run_dir(spark, "participants") + "/participants")
    return snapshots.read_snapshot(
        spark, path, "identifier BIGINT, name STRING, EHF_CREDITNOTE_2_0 STRING, sanitized STRING"
    )


def latest_participant_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's most recently downloaded row, with its copy count."""
    return P.latest_participant_state(participant_feed(spark, data_dir))


def capability_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flag column: participants saying 'Ja', 'Nei' or anything else."""
    s = P.latest_participant_state(participant_feed(spark, data_dir))
    aggs = []
    for c in C.FLAG_COLUMNS:
        aggs += [
            F.count_if(F.col(c) == C.FLAG_YES).alias(f"{c}__yes"),
            F.count_if(F.col(c) == C.FLAG_NO).alias(f"{c}__no"),
            F.count_if(F.col(c).isNull() | ~F.col(c).isin(C.FLAG_YES, C.FLAG_NO)).alias(f"{c}__other"),
        ]
    wide = s.agg(F.count(F.lit(1)).alias("total"), *aggs)
    stack = ", ".join(f"'{c}', `{c}__yes`, `{c}__no`, `{c}__other`" for c in C.FLAG_COLUMNS)
    long = wide.selectExpr("total", f"stack({len(C.FLAG_COLUMNS)}, {stack}) AS (column, yes, no, other)")
    return long.select(
        "column",
        F.col("yes").cast("bigint").alias("yes"),
        F.col("no").cast("bigint").alias("no"),
        F.col("other").cast("bigint").alias("other"),
        (F.col("no") / F.col("total")).cast("double").alias("share_no"),
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose repeated rows disagree on name or flag."""
    rows = P.valid_feed_rows(participant_feed(spark, data_dir).select(C.IDENTIFIER, C.NAME, C.CREDITNOTE_FLAG))
    return (
        rows.groupBy(C.IDENTIFIER)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(C.NAME, C.CREDITNOTE_FLAG)).alias("versions"),
            F.count_distinct(F.struct(C.CREDITNOTE_FLAG)).alias("flags"),
        )
        .where(F.col("versions") >= 2)
        .select(C.IDENTIFIER, "rows", "versions", "flags")
    )


def hot_keys(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the valid feed rows.

    The valid-row total is one scalar computed first; the per-key counts are
    a partially aggregated group-by, so the flooding key itself costs one
    row per task in the shuffle.
    """
    feed = participant_feed(spark, data_dir)
    valid = feed.where(valid_key(C.IDENTIFIER))
    total = valid.count()
    raw = [F.col(c) for c in feed.columns]
    per_key = valid.groupBy(key_of(C.IDENTIFIER).alias(C.IDENTIFIER)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*raw)).alias("distinct_rows"),
    )
    return per_key.where(F.col("rows") * F.lit(1.0) >= F.lit(min_share * total)).select(
        C.IDENTIFIER,
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        (F.col("rows") / F.lit(float(max(total, 1)))).alias("share"),
    )


def flag_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values of the three flag columns with their row counts."""
    feed = participant_feed(spark, data_dir)
    stack = ", ".join(f"'{c}', `{c}`" for c in C.FLAG_COLUMNS)
    long = feed.selectExpr(f"stack({len(C.FLAG_COLUMNS)}, {stack}) AS (column, value)")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several organisation numbers once case and spacing are ignored."""
    p = P.dedup_participants(participant_feed(spark, data_dir))
    return (
        p.where(F.col(C.NAME).isNotNull())
        .select(C.IDENTIFIER, norm_name(C.NAME).alias("norm_name"))
        .groupBy("norm_name")
        .agg(F.count(F.lit(1)).alias("keys"), F.min(C.IDENTIFIER).alias("first_key"))
        .where(F.col("keys") >= 2)
    )


def text_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of names that trouble naive exports: nulls, non-ASCII, edge spaces, length, quotes."""
    name = F.col(C.NAME)
    return participant_feed(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(name.isNull()).alias("null_names"),
        F.count_if(has_non_ascii(name)).alias("non_ascii"),
        F.count_if(name.startswith(" ") | name.endswith(" ")).alias("edge_space"),
        F.count_if(F.char_length(name) > 100).alias("long_names"),
        F.count_if(name.contains('"')).alias("quotes"),
    )


def _flag_class(c: str) -> F.Column:
    return F.when(F.col(c) == C.FLAG_YES, "Ja").when(F.col(c) == C.FLAG_NO, "Nei").otherwise("other")


CAPABILITY_FLAG_COMBINATIONS_SQL = f"""
WITH s AS ({LATEST_PARTICIPANT_STATE_SQL}),
c AS (
  SELECT CASE WHEN EHF_CREDITNOTE_2_0 = 'Ja' THEN 'Ja' WHEN EHF_CREDITNOTE_2_0 = 'Nei' THEN 'Nei' ELSE 'other' END AS creditnote,
         CASE WHEN EHF_INVOICE_2_0 = 'Ja' THEN 'Ja' WHEN EHF_INVOICE_2_0 = 'Nei' THEN 'Nei' ELSE 'other' END AS invoice,
         CASE WHEN EHF_ORDER_2_0 = 'Ja' THEN 'Ja' WHEN EHF_ORDER_2_0 = 'Nei' THEN 'Nei' ELSE 'other' END AS "order"
  FROM s
)
SELECT creditnote, invoice, "order", CAST(count(*) AS BIGINT) AS participants,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY creditnote, invoice, "order"
"""


def capability_flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per combination of credit-note, invoice and order capability.

    From each participant's latest feed row; a flag other than exactly 'Ja'
    or 'Nei' counts as 'other'.  Shows which document types participants
    support together, for planning which formats to offer.
    """
    s = P.latest_participant_state(participant_feed(spark, data_dir))
    combos = s.groupBy(
        _flag_class(C.CREDITNOTE_FLAG).alias("creditnote"),
        _flag_class(C.INVOICE_FLAG).alias("invoice"),
        _flag_class(C.ORDER_FLAG).alias("order"),
    ).agg(F.count(F.lit(1)).alias("participants"))
    # At most 27 combinations: the share is taken over this small table.
    total = F.sum("participants").over(Window.partitionBy(F.lit(0)))
    return combos.select("creditnote", "invoice", "order", "participants",
                         (F.col("participants") / total).cast("double").alias("share"))
