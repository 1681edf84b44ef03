"""Raw delimited inputs: the participant feed as downloaded and registry reply files.

* :func:`read_delimited` reads headed, fully quoted ``;``-separated files
  with every field as text.  ``enforceSchema=false`` makes Spark check each
  file's header against the first, so files with another column order fail
  instead of being mapped by position.
* :func:`read_documents` reads a folder of reply files, one reply per file,
  as ``(doc_id, requested, status, body)`` rows: every file is one row, its
  name gives the organisation number that was requested, and the parse of
  :mod:`kartotek.sources.documents` maps its fields by header name.
* :func:`write_bundles` packs very many replies into few files, each body
  unchanged and with its own header, and :func:`read_bundles` gets them back.
  Millions of files of a few hundred bytes each would take far longer to list
  and open than to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A bundle separates replies by the control character for that purpose.  Where a body holds it, or the escape
# character, an escape sequence stands for it.
RECORD_END, ESCAPE = "\x1e", "\x1b"
_SEQUENCES = ((ESCAPE, ESCAPE + "e"), (RECORD_END, ESCAPE + "r"))


def read_delimited(spark: SparkSession, path: str, sep: str = ";", multiline: bool = False) -> DataFrame:
    """A headed, quoted delimited feed; only an empty field is null, ``NA`` stays text."""
    return (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per reply file under ``path`` (files that were fetched with status 200)."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )
    name = F.regexp_extract("path", r"([^/]+?)(\.[^./]*)?$", 1)
    return files.select(
        F.xxhash64("path").alias("doc_id"),
        name.alias("requested"),
        F.current_timestamp().alias("fetched_at"),
        F.lit(200).alias("status"),
        "body",
    )


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def write_bundles(replies: DataFrame, path: str) -> str:
    """Pack ``replies(doc_id, requested, body)`` into text files under ``path``.

    A record is a line with the reply's id and the number that was requested, and then the body as it came.
    """
    head = F.concat_ws(";", F.col("doc_id").cast("string"), F.coalesce("requested", F.lit("")))
    body = _replaced(F.coalesce("body", F.lit("")), list(_SEQUENCES))
    replies.select(F.concat(head, F.lit("\n"), body).alias("value")).write.mode("overwrite").option("lineSep", RECORD_END).text(path)
    return path


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """The replies packed by :func:`write_bundles`, in the columns of :func:`read_documents`.

    Large files are split between tasks at the ends of records.
    """
    record = F.split("value", "\n", 2)
    head = F.split(record[0], ";", 2)
    return spark.read.option("lineSep", RECORD_END).text(path).select(
        head[0].cast("bigint").alias("doc_id"),
        head[1].alias("requested"),
        F.current_timestamp().alias("fetched_at"),
        F.lit(200).alias("status"),
        _replaced(record[1], [(new, old) for old, new in reversed(_SEQUENCES)]).alias("body"),
    )
