"""Generic column and row steps of the build, for inputs with configurable names.

The landed tables already have fixed schemas; these helpers serve raw
delimited extracts, whose column names (dotted registry names such as
``forretningsadresse.adresse``) and types come from each file's header.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek.functions.ordering import asc_nulls_last, first_by


def q(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col(f"`{name}`")


def keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The named columns in the given order; a missing name is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[q(n).alias(n) for n in names])


def normalize_names(df: DataFrame, strip: str = "", mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Remove ``strip`` from every column name, then rename by ``mapping``."""
    renamed = [c.replace(strip, "") if strip else c for c in df.columns]
    out = df.toDF(*renamed)
    return out.withColumnsRenamed(dict(mapping)) if mapping else out


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns to the given types; text that cannot be cast becomes null unless ``strict``."""
    cols = []
    for c in df.columns:
        if c in types:
            cols.append((q(c).cast(types[c]) if strict else q(c).try_cast(types[c])).alias(c))
        else:
            cols.append(q(c))
    return df.select(*cols)


def drop_incomplete(df: DataFrame, cols: Iterable[str], empty_is_missing: bool = True) -> DataFrame:
    """Rows with a value in every listed column (empty text counts as missing)."""
    cond = F.lit(True)
    for c in cols:
        present = q(c).isNotNull()
        if empty_is_missing:
            present = present & (q(c).cast("string") != "")
        cond = cond & present
    return df.where(cond)


def filter_flag(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose column equals ``value`` exactly; null never matches."""
    return df.where(F.coalesce(q(col) == value, F.lit(False)))


def dedup_by_key(df: DataFrame, key: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the first by ``order_by`` (default: the other columns), ascending, nulls last.

    A grouped minimum, combined map-side before the shuffle, so a key that
    floods the input costs one row per task.  Null keys form one group.
    """
    others = [c for c in df.columns if c != key]
    order: list[Column] = []
    for c in order_by if order_by is not None else others:
        order += asc_nulls_last(q(c))
    return df.groupBy(q(key).alias(key)).agg(first_by(order, [q(c).alias(c) for c in others], "r")).select(
        q(key), *[F.col(f"r.`{c}`").alias(c) for c in others]
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` aligned by column name; absent columns become null, duplicates stay."""
    if not dfs:
        raise ValueError("nothing to union")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Ascending order on ``key``, nulls last (a range-partitioned global sort)."""
    return df.orderBy(q(key).asc_nulls_last())
