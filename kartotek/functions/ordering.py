"""Orderings that must not depend on partitioning.

``sample_order`` replaces ``ORDER BY RANDOM()``: a seeded hash of the key gives
a uniform, reproducible order, so a sample is the same however the data is
split and a new seed draws a new sample.

``first_by`` picks one whole row per group by an explicit total order.  It is
an ordinary aggregate (``min`` of a struct), so Spark combines rows map-side
before the shuffle: a key that floods the input collapses to one row per task
instead of landing whole in one window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_order(key: Column | str, seed: int) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``'<seed>:<key in decimal>'``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def asc_nulls_last(col: Column | str) -> list[Column]:
    """Struct fields that sort a value ascending with nulls after every value."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def first_by(order: Sequence[Column], payload: Sequence[Column | str], name: str = "first") -> Column:
    """Aggregate: the payload of the row whose ``order`` struct is smallest.

    ``order`` is a list of Columns compared left to right; ``payload`` columns
    ride along and are read back with ``F.col(f"{name}.<column>")``.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [(F.col(p) if isinstance(p, str) else p) for p in payload]
    return F.min(F.struct(*fields)).alias(name)
