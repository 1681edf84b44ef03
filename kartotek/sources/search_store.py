"""A directory stored once and laid out for searching.

The rows are sorted by postal code, so a search for one reads only the row
groups and pages whose minima and maxima enclose it.  A Bloom filter of the
organisation numbers in each row group rules out nearly all others when one
number is looked up.  Searches read nothing but the store: changes to the feed
or the registry show once the directory is stored anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kartotek import config as C
from kartotek.operators.search import search
from kartotek.sources.directory_store import DIRECTORY_SCHEMA
from kartotek.sources.snapshots import read_snapshot

ROW_GROUP_BYTES = 16 << 20  # smaller than usual, so that more of a file can be skipped
ROW_GROUP_KEYS = 500_000  # that a Bloom filter is sized for


def store_for_search(directory: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> str:
    """Write ``directory`` at ``path``, replacing a partial earlier attempt."""
    order = ["postnummer", C.IDENTIFIER]
    rows = directory.select(*C.DIRECTORY_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.mode("overwrite").options(**{
        "parquet.block.size": row_group_bytes,
        f"parquet.bloom.filter.enabled#{C.IDENTIFIER}": True,
        f"parquet.bloom.filter.expected.ndv#{C.IDENTIFIER}": ROW_GROUP_KEYS,
    }).parquet(path)
    return path


def search_store(spark: SparkSession, path: str, **criteria: str) -> DataFrame:
    """The rows of the stored directory that meet every active criterion (see :func:`~kartotek.operators.search.search`)."""
    return search(read_snapshot(spark, path, DIRECTORY_SCHEMA), **criteria)
