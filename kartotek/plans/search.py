"""Search queries over the stored directory and over the search log.

A search reads a directory that was stored for searching.  Each function takes
the path of such a store; without one it first stores the full directory built
from the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.text import ascii_lower_text
from kartotek.operators import search as S
from kartotek.plans.directory import BUILD_DIRECTORY_FULL_SQL, DIRECTORY_SCHEMA, full_directory
from kartotek.sources import exports, snapshots
from kartotek.sources.search_store import search_store, store_for_search
from kartotek.sources.tables import search_requests

# What the searches look for unless told otherwise: a postal code in the capital
# typed with its leading zero, a town prefix typed in lower case, and limited
# companies in Norway, asked for as CSV.
POSTCODE_PARAM = "0945"
LIKE_COLUMN_PARAM = "poststed"
LIKE_PATTERN_PARAM = "morkkleivv%"
REQUEST_PARAMS = {"name": "% as", "landkode": "no"}

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

SEARCH_DIRECTORY_SQL = BUILD_DIRECTORY_FULL_SQL
FILTER_POSTCODE_SQL = f"SELECT * FROM ({BUILD_DIRECTORY_FULL_SQL}) WHERE postnummer = {int(POSTCODE_PARAM)}"
FILTER_IDENTIFIER_SQL = f"SELECT * FROM ({BUILD_DIRECTORY_FULL_SQL}) WHERE identifier = (SELECT min(identifier) FROM ({BUILD_DIRECTORY_FULL_SQL}))"
FILTER_LIKE_SQL = (
    f"SELECT * FROM ({BUILD_DIRECTORY_FULL_SQL}) "
    f"WHERE translate({LIKE_COLUMN_PARAM}, '{UPPER}', '{LOWER}') LIKE '{LIKE_PATTERN_PARAM}'"
)
ANSWER_SEARCH_REQUEST_SQL = f"""
SELECT * FROM ({BUILD_DIRECTORY_FULL_SQL})
WHERE translate(name, '{UPPER}', '{LOWER}') LIKE '% as' AND translate(landkode, '{UPPER}', '{LOWER}') = 'no'
"""

# DuckDB: activity and error flags of each logged request.
_REQUEST_FLAGS_SQL = """
SELECT *,
       length(postnummer) BETWEEN 1 AND 4 AS a_postnummer, length(name) > 0 AS a_name,
       length(adresse) > 0 AS a_adresse, length(poststed) > 0 AS a_poststed, length(land) > 0 AS a_land,
       length(landkode) > 0 AS a_landkode, length(identifier) = 9 AS a_identifier,
       (length(postnummer) BETWEEN 1 AND 4 AND NOT regexp_full_match(postnummer, '[0-9]+'))
         OR (length(identifier) = 9 AND NOT regexp_full_match(identifier, '[0-9]+')) AS error,
       CASE lower(encoding) WHEN 'csv' THEN 'csv' WHEN 'html' THEN 'html' ELSE 'json' END AS format
FROM search_requests
"""

SEARCH_REQUEST_VALIDATION_SQL = f"""
SELECT request_id,
       concat_ws(',', CASE WHEN a_postnummer THEN 'postnummer' END, CASE WHEN a_name THEN 'name' END,
                 CASE WHEN a_adresse THEN 'adresse' END, CASE WHEN a_poststed THEN 'poststed' END,
                 CASE WHEN a_land THEN 'land' END, CASE WHEN a_landkode THEN 'landkode' END,
                 CASE WHEN a_identifier THEN 'identifier' END) AS active,
       concat_ws(',', CASE WHEN length(postnummer) > 0 AND NOT a_postnummer THEN 'postnummer' END,
                 CASE WHEN length(identifier) > 0 AND NOT a_identifier THEN 'identifier' END) AS ignored,
       error, format
FROM ({_REQUEST_FLAGS_SQL})
"""

SEARCH_USAGE_BY_CRITERION_SQL = f"""
SELECT active, format, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE error) AS BIGINT) AS errors
FROM ({SEARCH_REQUEST_VALIDATION_SQL}) GROUP BY active, format
"""

SEARCH_TRAFFIC_BY_CLIENT_SQL = f"""
SELECT client_id, CAST(count(*) AS BIGINT) AS requests, min(requested_at) AS first_at,
       max(requested_at) AS last_at,
       CAST(count(*) FILTER (WHERE NOT (a_postnummer OR a_name OR a_adresse OR a_poststed OR a_land
                                        OR a_landkode OR a_identifier)) AS BIGINT) AS full_listings
FROM ({_REQUEST_FLAGS_SQL}) GROUP BY client_id
"""


def _fold(x: str) -> str:
    return f"translate({x}, '{UPPER}', '{LOWER}')"


REPLAY_SEARCH_LOG_SQL = f"""
WITH r AS ({_REQUEST_FLAGS_SQL}),
d AS ({BUILD_DIRECTORY_FULL_SQL}),
m AS (
  SELECT r.request_id, count(d.identifier) AS hits
  FROM r LEFT JOIN d ON
        (NOT r.a_postnummer OR d.postnummer = TRY_CAST(r.postnummer AS INTEGER))
    AND (NOT r.a_identifier OR d.identifier = TRY_CAST(r.identifier AS BIGINT))
    AND (NOT r.a_name OR {_fold('d.name')} LIKE {_fold('r.name')})
    AND (NOT r.a_adresse OR {_fold('d.adresse')} LIKE {_fold('r.adresse')})
    AND (NOT r.a_poststed OR {_fold('d.poststed')} LIKE {_fold('r.poststed')})
    AND (NOT r.a_land OR {_fold('d.land')} LIKE {_fold('r.land')})
    AND (NOT r.a_landkode OR {_fold('d.landkode')} LIKE {_fold('r.landkode')})
  WHERE NOT r.error
  GROUP BY r.request_id
)
SELECT r.request_id, CASE WHEN r.error THEN 'error' ELSE 'ok' END AS outcome,
       CASE WHEN r.error THEN NULL ELSE CAST(coalesce(m.hits, 0) AS BIGINT) END AS hits, r.format
FROM r LEFT JOIN m ON r.request_id = m.request_id
"""


def publish_for_search(spark: SparkSession, data_dir: str) -> str:
    """Store the full directory for searching; returns the path of the store."""
    return store_for_search(full_directory(spark, data_dir), snapshots.new_run_dir(spark, "search_store"))


def search_directory(spark: SparkSession, data_dir: str, store: str | None = None, **criteria: str) -> DataFrame:
    """Search the stored directory; without criteria every row is returned."""
    return search_store(spark, store or publish_for_search(spark, data_dir), **criteria)


def filter_postcode(spark: SparkSession, data_dir: str, code: str = POSTCODE_PARAM, store: str | None = None) -> DataFrame:
    """Directory rows with a postal code typed as text (compared as a number)."""
    return search_directory(spark, data_dir, store, postnummer=code)


def filter_identifier(spark: SparkSession, data_dir: str, text: str | None = None, store: str | None = None) -> DataFrame:
    """Directory rows of an organisation number typed as nine-character text; by default the smallest number there is."""
    store = store or publish_for_search(spark, data_dir)
    if text is None:
        least = search_store(spark, store).agg(F.min(C.IDENTIFIER)).first()[0]
        text = "" if least is None else f"{least:09d}"
    return search_store(spark, store, identifier=text)


def filter_like(
    spark: SparkSession, data_dir: str, column: str = LIKE_COLUMN_PARAM, pattern: str = LIKE_PATTERN_PARAM, store: str | None = None
) -> DataFrame:
    """Directory rows whose column matches a wildcard pattern (ASCII case folded)."""
    return S.filter_like(search_directory(spark, data_dir, store), column, pattern)


def answer_search(spark: SparkSession, store: str, encoding: str = "", **criteria: str) -> DataFrame:
    """Answer one search from a stored directory in the format it asks for; returns the rows of the written answer.

    ``encoding`` 'csv', in any case of its letters, gives CSV; every other text gives JSON.  It never changes
    the rows, and a search without a match has an empty answer.
    """
    found = search_store(spark, store, **criteria)
    answer = snapshots.new_run_dir(spark, "search_answer")
    if ascii_lower_text(encoding) == "csv":
        return exports.read_csv_export(spark, exports.export_csv(found, answer), DIRECTORY_SCHEMA)
    return exports.read_json_export(spark, exports.export_json(found, answer), DIRECTORY_SCHEMA).select(*C.DIRECTORY_COLUMNS)


def answer_search_request(
    spark: SparkSession, data_dir: str, encoding: str = "CSV", store: str | None = None, **criteria: str
) -> DataFrame:
    """Store the directory and answer one search from it, by default for all limited companies in Norway."""
    return answer_search(spark, store or publish_for_search(spark, data_dir), encoding, **(criteria or REQUEST_PARAMS))


def search_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged request: active and ignored criteria, error flag and format."""
    return S.classify_requests(search_requests(spark, data_dir)).select(
        "request_id", "active", "ignored", "error", "format"
    )


def search_usage_by_criterion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and errors per combination of active criteria and format."""
    v = S.classify_requests(search_requests(spark, data_dir))
    return v.groupBy("active", "format").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("error")).alias("errors")
    )


def search_traffic_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller: requests, first and last request time and unfiltered listings."""
    v = S.classify_requests(search_requests(spark, data_dir))
    return v.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count_if(F.col("active") == "").alias("full_listings"),
    )


def replay_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search run against the full directory: outcome and hit count.

    The directory is published as a snapshot first and the log is replayed
    against the stored table, as the search service reads it.
    """
    path = snapshots.new_run_dir(spark, "replay_search_log") + "/directory"
    snapshots.write_snapshot(full_directory(spark, data_dir), path)
    directory = snapshots.read_snapshot(spark, path, DIRECTORY_SCHEMA)
    return S.replay(search_requests(spark, data_dir), directory)


SEARCH_ZERO_HITS_SQL = f"""
SELECT v.active, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE r.hits = 0) AS BIGINT) AS zero_hits,
       CAST(count(*) FILTER (WHERE r.hits = 0) AS DOUBLE) / count(*) AS share
FROM ({REPLAY_SEARCH_LOG_SQL}) r JOIN ({SEARCH_REQUEST_VALIDATION_SQL}) v ON r.request_id = v.request_id
WHERE r.outcome = 'ok' AND v.active <> ''
GROUP BY v.active
"""


def search_zero_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per combination of active criteria: successful filtered searches and how many found nothing.

    A high share of empty answers points at missing directory entries or at
    patterns callers type wrongly (for instance without wildcards).
    """
    path = snapshots.new_run_dir(spark, "search_zero_hits") + "/directory"
    snapshots.write_snapshot(full_directory(spark, data_dir), path)
    directory = snapshots.read_snapshot(spark, path, DIRECTORY_SCHEMA)
    requests = search_requests(spark, data_dir)
    replayed = S.replay(requests, directory).where(F.col("outcome") == "ok")
    active = S.classify_requests(requests).select("request_id", "active").where(F.col("active") != "")
    return (
        replayed.join(active, "request_id")
        .groupBy("active")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("hits") == 0).alias("zero_hits"))
        .select("active", "requests", "zero_hits", (F.col("zero_hits") / F.col("requests")).alias("share"))
    )
