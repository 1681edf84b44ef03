"""One letter per postal address, with everyone it is for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.keys import trimmed
from kartotek.operators import registry as R

SPACES = r"[ \t\n\r\f\x0B]+"


def printable(text: Column) -> Column:
    """The text on one line: no white space at its ends, and a single space for any inside."""
    return trimmed(F.regexp_replace(text, SPACES, " "))


def letters(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per distinct address of the ``candidates(identifier, name)``, with those who are there.

    ``identifiers`` and ``recipients`` name them in the same order, by organisation number; who has no name
    goes by the registry's.  Postal codes stay text, as they are printed.  A candidate without a complete
    address gets no letter.  All recipients of a letter are in one row, since they are printed on it.
    """
    rows = R.with_lookup_key(registry.select(C.REGISTRY_KEY, "navn", *[printable(F.col(C.BUSINESS_PREFIX + f)).alias(f) for f in C.ADDRESS_FIELDS]))
    complete = rows.where(F.col("_key").isNotNull())
    for f in C.ADDRESS_FIELDS:
        complete = complete.where(F.col(f) != "")
    found = candidates.join(complete.withColumnRenamed("_key", C.IDENTIFIER), C.IDENTIFIER)
    name = F.when(F.col(C.NAME).isNull() | (printable(F.col(C.NAME)) == ""), F.col("navn")).otherwise(F.col(C.NAME))
    people = found.groupBy(*C.ADDRESS_FIELDS).agg(F.array_sort(F.collect_list(F.struct(C.IDENTIFIER, name.alias("recipient")))).alias("people"))
    return people.select(
        *C.ADDRESS_FIELDS, F.size("people").cast("bigint").alias("organisations"),
        F.col(f"people.{C.IDENTIFIER}").alias("identifiers"), F.col("people.recipient").alias("recipients"))
