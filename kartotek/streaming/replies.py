"""Registry replies parsed as they are fetched.

The parse is stateless and the same Column expressions as the batch parse
(:mod:`kartotek.sources.documents`), so a header layout never seen before is
handled like any other and the streamed result equals the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.plans.documents import PARSE_REGISTRY_DOCS_SQL, PARSED_SCHEMA
from kartotek.sources import snapshots
from kartotek.sources.documents import PARSED_FIELDS, parse_replies
from kartotek.sources.tables import REGISTRY_DOCS_SCHEMA, table_path
from kartotek.streaming.runner import read_batches, run_until_caught_up, stream_source, write_batch

REJECT_SCHEMA = "doc_id BIGINT, requested STRING, status INT, reason STRING"
STREAM_DOC_PARSE_SQL = PARSE_REGISTRY_DOCS_SQL


def parse_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> dict[str, str]:
    """Parse replies as they land; records and quarantined replies per batch."""
    records_sink, rejects_sink = f"{out_dir}/records", f"{out_dir}/rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_replies(batch).persist()
        write_batch(parsed.where(F.col("reason").isNotNull()).select("doc_id", "requested", "status", "reason"),
                    rejects_sink, batch_id)
        write_batch(parsed.where(F.col("reason").isNull()).select("doc_id", "fetched_at", *PARSED_FIELDS),
                    records_sink, batch_id)
        parsed.unpersist()

    stream = stream_source(spark, source, REGISTRY_DOCS_SCHEMA, max_files)
    run_until_caught_up(stream, process, f"{out_dir}/_checkpoint")
    return {"records": records_sink, "rejects": rejects_sink}


def stream_doc_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed reply parsed by the streaming job."""
    out = snapshots.new_run_dir(spark, "stream_doc_parse")
    sinks = parse_stream(spark, table_path(data_dir, C.REGISTRY_DOCS), out)
    return read_batches(spark, sinks["records"], PARSED_SCHEMA).drop("batch_id")
