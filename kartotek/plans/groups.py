"""Organisation groups: participants linked by a shared address or name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.text import norm_name
from kartotek.operators.graph import connected_components
from kartotek.plans.directory import JOIN_DIRECTORY_SQL, join_directory

ORGANISATION_GROUPS_SQL = f"""
WITH RECURSIVE n AS ({JOIN_DIRECTORY_SQL}),
m AS (
  SELECT identifier AS v, 'a' || adresse || chr(1) || CAST(postnummer AS VARCHAR) || chr(1) || poststed AS g FROM n
  UNION ALL
  SELECT identifier, 'n' || lower(regexp_replace(trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                                                 '[ \\t\\n\\r\\f\\v]+', ' ', 'g'))
  FROM n WHERE name IS NOT NULL
),
e AS (SELECT DISTINCT a.v AS src, b.v AS dst FROM m a JOIN m b ON a.g = b.g),
r(v, label) AS (
  SELECT identifier, identifier FROM n
  UNION
  SELECT e.dst, r.label FROM r JOIN e ON r.v = e.src
),
c AS (SELECT v, min(label) AS group_id FROM r GROUP BY v)
SELECT v AS identifier, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM c
"""


def organisation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directory participant with the smallest identifier of its group and the group size."""
    nodes = join_directory(spark, data_dir)
    address = F.concat(F.lit("a"), F.to_json(F.struct("adresse", "postnummer", "poststed")))
    name = F.when(F.col(C.NAME).isNotNull(), F.concat(F.lit("n"), norm_name(C.NAME)))
    memberships = nodes.select(
        F.col(C.IDENTIFIER).alias("node"), F.explode(F.array(address, name)).alias("group")
    )
    comps = connected_components(memberships)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias(C.IDENTIFIER), F.col("component").alias("group_id"), "group_size"
    )
