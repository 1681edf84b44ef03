"""Fuzzy clustering of business addresses that denote the same place.

An address is reduced to a comparable form:

1. a care-of prefix (``c/o`` and the upper-case name after it) is dropped,
   unless the street is in capitals too and can't be told from the name;
2. the numbers are split off and house letters dropped (``16B`` -> 16);
3. the rest is lower-cased, punctuation and spaces removed, and common
   spellings unified: ``gt``/``gata``/``gaten`` -> ``gate``,
   ``vn``/``veien``/``vegen``/``veg`` -> ``vei``, ``allé`` -> ``alle``,
   ``pb``/``boks`` -> ``postboks``.

Two addresses are linked when they have the same postal code and the same
numbers in the same order, and their street keys are equal after deleting at
most one character from each (a typo, a missing or extra letter, two swapped
letters), with at least one left.  The links are found by equality on deletion
variants, a blocking key, and the clusters are the connected components of the
shared keys, so no list of address pairs is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek.operators.graph import connected_components

# Spelling variants of street words, unified at the end of a word.
STREET_SPELLINGS = (
    (r"(gata|gaten|gt)\b", "gate"),
    (r"(veien|vegen|veg|vn)\b", "vei"),
    (r"allé\b", "alle"),
    (r"\b(pb|boks|postb)\b", "postboks"),
)


def _without_care_of(col: Column) -> Column:
    # The street begins with the first word that has small letters.
    return F.regexp_replace(col, r"^\s*[cC]/[oO]\s+(?:[\p{Lu}\d&'./-]+\s+)+(?=\p{L}+\p{Ll})", "")


def street_parts(adresse: Column) -> tuple[Column, Column]:
    """``(street_key, house_numbers)`` of a whole address; the numbers are joined by spaces."""
    low = F.lower(F.trim(_without_care_of(adresse)))
    numbers = F.array_join(F.regexp_extract_all(low, F.lit(r"0*(\d+)"), F.lit(1)), " ")
    street = F.regexp_replace(low, r"\d+(?:\s*\p{L}(?!\p{L}))?", " ")
    street = F.regexp_replace(street, r"[.,\-']", " ")
    for pattern, repl in STREET_SPELLINGS:
        street = F.regexp_replace(street, pattern, repl)
    return F.regexp_replace(street, r"\s+", ""), numbers


def deletion_variants(key: Column) -> Column:
    """The key and every string with one character deleted that is not empty."""
    deleted = F.transform(
        F.sequence(F.lit(1), F.length(key)),
        lambda i: F.concat(F.substring(key, 1, i - 1), F.substring(key, i + 1, 1 << 20)),
    )
    return F.when(F.length(key) > 1, F.array_distinct(F.concat(F.array(key), deleted))).otherwise(F.array(key))


def address_clusters(addresses: DataFrame, node: str = "identifier") -> DataFrame:
    """Add ``street_key``, ``house_numbers``, ``cluster_id`` (smallest node) and ``cluster_size``."""
    key, numbers = street_parts(F.col("adresse"))
    keyed = addresses.select("*", key.alias("street_key"), numbers.alias("house_numbers"))
    block = F.concat_ws("|", F.col("postnummer").cast("string"), F.col("house_numbers"))
    members = keyed.select(
        F.col(node).alias("node"),
        F.explode(
            F.transform(deletion_variants(F.col("street_key")), lambda v: F.concat(block, F.lit("|"), v))
        ).alias("group"),
    )
    comps = connected_components(members)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    labelled = comps.join(sizes, "component").select(
        F.col("node").alias(node), F.col("component").alias("cluster_id"), "cluster_size"
    )
    return keyed.join(labelled, node)
