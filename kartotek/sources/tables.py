"""Readers for the landed input tables.

Each input is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers pass
an explicit schema, so no file footer decides the types, and they return the
scan unprojected: the callers' ``select``/``where`` reach the Parquet reader
as ``ReadSchema`` and ``PushedFilters`` through Catalyst.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kartotek import config as C

S, TS, L, I = T.StringType(), T.TimestampType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARTICIPANT_FEED_SCHEMA = _schema(
    ("identifier", S), ("name", S), ("EHF_CREDITNOTE_2_0", S), ("EHF_INVOICE_2_0", S),
    ("EHF_ORDER_2_0", S), ("registered_at", TS), ("fetched_at", TS),
)

REGISTRY_UNITS_SCHEMA = _schema(
    ("organisasjonsnummer", S), ("navn", S), ("organisasjonsform", S),
    ("forretningsadresse_adresse", S), ("forretningsadresse_postnummer", S),
    ("forretningsadresse_poststed", S), ("forretningsadresse_landkode", S),
    ("forretningsadresse_land", S), ("oppdatert", TS),
)

REGISTRY_DOCS_SCHEMA = _schema(
    ("doc_id", L), ("requested", S), ("fetched_at", TS), ("status", I), ("body", S),
)

REGISTRY_CHANGES_SCHEMA = _schema(
    ("change_id", L), ("organisasjonsnummer", S), ("change_type", S), ("changed_at", TS),
    ("published_at", TS), ("navn", S), ("forretningsadresse_adresse", S),
    ("forretningsadresse_postnummer", S), ("forretningsadresse_poststed", S),
    ("forretningsadresse_landkode", S), ("forretningsadresse_land", S),
)

SEARCH_REQUESTS_SCHEMA = _schema(
    ("request_id", L), ("requested_at", TS), ("client_id", L), ("postnummer", S), ("name", S),
    ("adresse", S), ("poststed", S), ("land", S), ("landkode", S), ("identifier", S),
    ("encoding", S),
)

SCHEMAS = {
    C.PARTICIPANT_FEED: PARTICIPANT_FEED_SCHEMA,
    C.REGISTRY_UNITS: REGISTRY_UNITS_SCHEMA,
    C.REGISTRY_DOCS: REGISTRY_DOCS_SCHEMA,
    C.REGISTRY_CHANGES: REGISTRY_CHANGES_SCHEMA,
    C.SEARCH_REQUESTS: SEARCH_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def participant_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, C.PARTICIPANT_FEED)


def registry_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, C.REGISTRY_UNITS)


def registry_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, C.REGISTRY_DOCS)


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, C.REGISTRY_CHANGES)


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, C.SEARCH_REQUESTS)
