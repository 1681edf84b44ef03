"""Cheap estimates for capacity planning and monitoring.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task
keeps a fixed-size register array per group and only those arrays are
shuffled, so the memory per group is bounded whatever the data size.
Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``), whose
answer is a value present in the data with a bounded rank error.  Top-k
lists are exact: the group-by combines map-side, keeping per task one row per
town or term, and the top-k merge keeps ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.keys import key_of, valid_key
from kartotek.functions.text import ascii_lower
from kartotek.plans.directory import BUILD_DIRECTORY_FULL_SQL, full_directory
from kartotek.plans.registry import clean_addresses_plan
from kartotek.sources.tables import participant_feed, search_requests

# Relative standard errors of the sketches: 0.0075 gives 2^15 registers
# (standard error about 0.57%, so the 2% bound is 3.5 standard errors); per
# town 0.01 gives 2^14 registers (0.81%, the 5% bound is 6 standard errors,
# safe across hundreds of towns).  Spark keeps one buffer column per 64-bit
# register word, so finer settings mostly add code-generation time.
PARTICIPANTS_RSD = 0.0075
ADDRESSES_RSD = 0.01
LAG_QUANTILES = (0.5, 0.9, 0.99)
LAG_ACCURACY = 10_000  # rank error at most 1/10,000 of the row count
TOP_TOWNS = 20
TOP_TERMS = 50

APPROX_TOP_TOWNS_SQL = f"""
SELECT poststed, CAST(count(*) AS BIGINT) AS organisations
FROM ({BUILD_DIRECTORY_FULL_SQL}) GROUP BY poststed
ORDER BY organisations DESC, poststed LIMIT {TOP_TOWNS}
"""

APPROX_SEARCH_TERMS_SQL = f"""
SELECT translate(poststed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
       CAST(count(*) AS BIGINT) AS requests
FROM search_requests WHERE poststed <> '' GROUP BY 1
ORDER BY requests DESC, term LIMIT {TOP_TERMS}
"""


def approx_distinct_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct valid organisation numbers in the feed."""
    feed = participant_feed(spark, data_dir).select(C.IDENTIFIER)
    return feed.where(valid_key(C.IDENTIFIER)).agg(
        F.approx_count_distinct(key_of(C.IDENTIFIER), PARTICIPANTS_RSD).cast("double").alias("participants")
    )


def top_k(df: DataFrame, key: str, count_name: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``key`` (ties by value) with their counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_last())
        .limit(k)
    )


def approx_top_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty postal towns with the most directory organisations."""
    return top_k(full_directory(spark, data_dir), "poststed", "organisations", TOP_TOWNS)


def approx_feed_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail of feed arrival lag in seconds (values present in the data)."""
    feed = participant_feed(spark, data_dir).where(F.col("registered_at").isNotNull())
    lag = (F.unix_micros("fetched_at") - F.unix_micros("registered_at")) / F.lit(1_000_000.0)
    q = feed.agg(F.percentile_approx(lag, list(LAG_QUANTILES), LAG_ACCURACY).alias("v"))
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(x) for x in LAG_QUANTILES]).alias("q"), F.col("v").alias("lag")))
    ).select(F.col("col.q").cast("double").alias("q"), F.col("col.lag").cast("double").alias("lag_seconds"))


def approx_distinct_addresses_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct business addresses per postal town in the cleaned registry."""
    return clean_addresses_plan(spark, data_dir).groupBy("poststed").agg(
        F.approx_count_distinct("adresse", ADDRESSES_RSD).cast("double").alias("addresses")
    )


def approx_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most searched postal-town criteria, A-Z lower-cased."""
    req = search_requests(spark, data_dir).where(F.col("poststed") != "")
    return top_k(req.select(ascii_lower("poststed").alias("term")), "term", "requests", TOP_TERMS)
