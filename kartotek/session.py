"""A SparkSession with the settings the jobs are written for.

On a cluster, pass the cluster's own settings through ``spark-submit``; this
helper only fills in what is unset.  Adaptive query execution re-plans joins
and coalesces shuffle partitions from runtime sizes and splits skewed join
partitions; the session time zone is UTC so that day and hour buckets are
UTC calendar units.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(master: str | None = None, app: str = "kartotek", **conf: str) -> SparkSession:
    """Build or reuse a session; explicit ``conf`` entries win over the defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
