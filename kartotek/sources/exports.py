"""Published file formats of the directory.

* CSV: UTF-8, comma-separated, one header line, fields quoted only when they
  hold a comma, a quote or a line break, inner quotes doubled, white space
  kept, null as an empty field.
* JSON: UTF-8 JSON Lines, one object per row, integers as numbers and null
  fields written as ``null``.

Both are written as part files by every task in parallel.  A reader that
needs one file can concatenate the parts in name order; each CSV part has its
own header line, so all but the first must be left out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed, minimally quoted CSV part files under ``path``."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read an export written by :func:`export_csv` with the given schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def export_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as UTF-8 JSON Lines part files, keeping null fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)
    return path


def read_json_export(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
