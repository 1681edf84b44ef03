"""Registry lookups and address cleaning.

The registry is joined, not called: a lookup is a semi join of the wanted
keys against the landed registry table, and a miss is the anti join.  Keys are
compared as nine-digit text, the registry's own form, so no cast runs on the
registry side and key filters reach its Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.postal import postal_code_int

INCOMPLETE = "incomplete"
BAD_POSTAL_CODE = "bad_postal_code"
BROADCAST_KEYS = 500_000  # of eight bytes each


def registry_address_rows(registry: DataFrame, prefix: str = C.BUSINESS_PREFIX) -> DataFrame:
    """Registry key and the five business-address fields, renamed, as raw text."""
    return registry.select(
        C.REGISTRY_KEY, *[F.col(prefix + f).alias(f) for f in C.ADDRESS_FIELDS]
    )


def with_lookup_key(registry: DataFrame) -> DataFrame:
    """Add ``_key``: the registry number as bigint when it is nine-digit text.

    A participant key matches a registry row exactly when the key, written as
    nine digits, equals the registry text; comparing bigints instead is the
    same test and lets the join reuse the hash partitioning that
    deduplication already gave the participant side.
    """
    strict = F.col(C.REGISTRY_KEY).rlike(r"^[0-9]{9}\z")
    return registry.withColumn("_key", F.when(strict, F.col(C.REGISTRY_KEY).cast("bigint")))


def _key_side(keys: DataFrame, key: str, at_most: int | None) -> DataFrame:
    side = keys.select(F.col(key).alias("_key"))
    return F.broadcast(side) if at_most is not None and at_most <= BROADCAST_KEYS else side


def lookup(keys: DataFrame, registry: DataFrame, key: str = C.IDENTIFIER, at_most: int | None = None) -> DataFrame:
    """Registry address rows of the wanted keys; unknown keys are skipped.

    ``at_most`` is a known limit to the number of keys, such as a sample's size.  Up to
    ``BROADCAST_KEYS`` keys are sent to every task, so that the registry is filtered where it is read;
    otherwise Spark picks the join from runtime sizes.
    """
    rows = with_lookup_key(registry_address_rows(registry))
    return rows.join(_key_side(keys, key, at_most), "_key", "left_semi").drop("_key")


def lookup_misses(keys: DataFrame, registry: DataFrame, key: str = C.IDENTIFIER) -> DataFrame:
    """The wanted keys the registry does not know (a reject table)."""
    reg = with_lookup_key(registry.select(C.REGISTRY_KEY)).select(F.col("_key").alias(key))
    return keys.join(reg, key, "left_anti")


def classify_addresses(rows: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a usable address) and the integer postal code.

    'incomplete' when any field is null or empty, else 'bad_postal_code' when
    the trimmed postal code is not all ASCII digits.
    """
    missing = None
    for f in C.ADDRESS_FIELDS:
        m = F.col(f).isNull() | (F.col(f) == "")
        missing = m if missing is None else (missing | m)
    code = postal_code_int("postnummer")
    return rows.withColumn(
        "reason", F.when(missing, INCOMPLETE).when(code.isNull(), BAD_POSTAL_CODE)
    ).withColumn("_postnummer", code)


def clean_addresses(rows: DataFrame) -> DataFrame:
    """Usable addresses keyed by organisation number, postal code as integer."""
    return (
        classify_addresses(rows)
        .where(F.col("reason").isNull())
        .select(
            F.col(C.REGISTRY_KEY).try_cast("bigint").alias(C.IDENTIFIER),
            "adresse",
            F.col("_postnummer").alias("postnummer"),
            "poststed",
            "landkode",
            "land",
        )
    )


def address_rejects(rows: DataFrame) -> DataFrame:
    """Rows that give no usable address: key, raw postal code and reason."""
    return (
        classify_addresses(rows)
        .where(F.col("reason").isNotNull())
        .select(C.REGISTRY_KEY, "postnummer", "reason")
    )


def clean_keyed_addresses(registry: DataFrame) -> DataFrame:
    """Usable addresses of registry rows whose number is nine-digit text, keyed by that number.

    Cleaning looks at one row at a time, so joining wanted keys to this table
    equals looking the keys up first and cleaning the rows found.
    """
    rows = with_lookup_key(registry_address_rows(registry)).where(F.col("_key").isNotNull())
    return (
        classify_addresses(rows)
        .where(F.col("reason").isNull())
        .select(
            F.col("_key").alias(C.IDENTIFIER),
            "adresse",
            F.col("_postnummer").alias("postnummer"),
            "poststed",
            "landkode",
            "land",
        )
    )
