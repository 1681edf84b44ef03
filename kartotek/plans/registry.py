"""Queries over the bulk registry extract: cleaning, rejects and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.postal import postal_code_class
from kartotek.operators import registry as R
from kartotek.operators.fuzzy import address_clusters
from kartotek.sources import snapshots
from kartotek.sources.tables import registry_units

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

# Address fields of registry_units, renamed, with the reason a row is unusable (DuckDB).
REGISTRY_ROWS_SQL = f"""
SELECT organisasjonsnummer,
       forretningsadresse_adresse AS adresse, forretningsadresse_postnummer AS postnummer,
       forretningsadresse_poststed AS poststed, forretningsadresse_landkode AS landkode,
       forretningsadresse_land AS land,
       CASE WHEN coalesce(forretningsadresse_adresse, '') = '' OR coalesce(forretningsadresse_postnummer, '') = ''
              OR coalesce(forretningsadresse_poststed, '') = '' OR coalesce(forretningsadresse_landkode, '') = ''
              OR coalesce(forretningsadresse_land, '') = '' THEN 'incomplete'
            WHEN NOT regexp_full_match(trim(forretningsadresse_postnummer, {WS}), '[0-9]+') THEN 'bad_postal_code'
       END AS reason
FROM registry_units
"""

CLEAN_REGISTRY_ADDRESSES_SQL = f"""
SELECT TRY_CAST(organisasjonsnummer AS BIGINT) AS identifier, adresse,
       CAST(trim(postnummer, {WS}) AS INTEGER) AS postnummer, poststed, landkode, land
FROM ({REGISTRY_ROWS_SQL}) WHERE reason IS NULL
"""

ADDRESS_REJECTS_SQL = f"""
SELECT organisasjonsnummer, postnummer, reason FROM ({REGISTRY_ROWS_SQL}) WHERE reason IS NOT NULL
"""

POSTAL_CODE_PROFILE_SQL = """
SELECT class, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE starts_with(ltrim(code), '0')) AS BIGINT) AS leading_zero
FROM (
  SELECT forretningsadresse_postnummer AS code,
         CASE WHEN forretningsadresse_postnummer IS NULL THEN 'null'
              WHEN forretningsadresse_postnummer = '' THEN 'empty'
              WHEN regexp_full_match(forretningsadresse_postnummer, '[0-9]{4}') THEN 'four_digits'
              WHEN regexp_full_match(forretningsadresse_postnummer, '[0-9]+') THEN 'other_digits'
              WHEN regexp_full_match(forretningsadresse_postnummer, ' *[0-9]+ *') THEN 'padded'
              ELSE 'other' END AS class
  FROM registry_units
) GROUP BY class
"""

SHARED_ADDRESSES_SQL = f"""
SELECT adresse, postnummer, poststed, CAST(count(*) AS BIGINT) AS organisations,
       min(identifier) AS first_identifier
FROM ({CLEAN_REGISTRY_ADDRESSES_SQL})
GROUP BY adresse, postnummer, poststed HAVING count(*) >= 2
"""


CLASSIFIED_SCHEMA = (
    "organisasjonsnummer STRING, adresse STRING, postnummer STRING, poststed STRING, landkode STRING, "
    "land STRING, reason STRING, _postnummer INT, usable BOOLEAN"
)


def clean_addresses_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy plan of every usable business address in the registry."""
    return R.clean_addresses(R.registry_address_rows(registry_units(spark, data_dir)))


def clean_registry_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registry's usable addresses and its rejected rows; return the stored addresses.

    The rows are classified once and written as one table partitioned into
    usable addresses and rejects with their reason.
    """
    rows = R.classify_addresses(R.registry_address_rows(registry_units(spark, data_dir)))
    path = snapshots.new_run_dir(spark, "clean_registry_addresses") + "/addresses"
    snapshots.write_snapshot(rows.withColumn("usable", F.col("reason").isNull()), path, partition_by=["usable"])
    stored = spark.read.schema(CLASSIFIED_SCHEMA).option("basePath", path).parquet(path)
    return stored.where(F.col("usable")).select(
        F.col(C.REGISTRY_KEY).try_cast("bigint").alias(C.IDENTIFIER),
        "adresse",
        F.col("_postnummer").alias("postnummer"),
        "poststed",
        "landkode",
        "land",
    )


def address_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows that give no usable address, with the reason."""
    return R.address_rejects(R.registry_address_rows(registry_units(spark, data_dir)))


def postal_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of registry postal codes and how many start with a zero."""
    code = F.col("forretningsadresse_postnummer")
    return (
        registry_units(spark, data_dir)
        .select(postal_code_class(code).alias("class"), F.ltrim(code).startswith("0").alias("_zero"))
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_zero")).alias("leading_zero"))
    )


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses held by two or more organisations (offices, accountants, care-of)."""
    return (
        clean_addresses_plan(spark, data_dir)
        .groupBy("adresse", "postnummer", "poststed")
        .agg(F.count(F.lit(1)).alias("organisations"), F.min(C.IDENTIFIER).alias("first_identifier"))
        .where(F.col("organisations") >= 2)
    )


def fuzzy_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of registry addresses that denote the same place.

    One row per clean registry address: its normalised street key and house
    numbers, the cluster's smallest organisation number and the cluster size.
    """
    clean = clean_addresses_plan(spark, data_dir)
    return address_clusters(clean).select(
        C.IDENTIFIER, "adresse", "postnummer", "poststed", "street_key", "house_numbers", "cluster_id", "cluster_size"
    )
