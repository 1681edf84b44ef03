"""Parse stored registry replies, each against its own header.

A registry lookup returns a small ``;``-separated CSV text: one header line and
one record line, every value in double quotes with inner quotes doubled.
Replies differ in column order and column set, so fields are mapped by header
name rather than by position.

The parse is a set of Column expressions evaluated per row on the executors:
no header is collected to the Spark driver, no per-header job is planned and a new
header layout needs no code change.  Regular expressions use possessive
quantifiers so that long values cannot make the matcher backtrack or recurse
deeply.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek.config import ADDRESS_FIELDS, DOC_BUSINESS_PREFIX, REGISTRY_KEY

# One quoted field: a quote, then runs of non-quotes or doubled quotes, then a quote.
FIELD = r'"(?:[^"]++|"")*+"'
LINE = rf"^{FIELD}(?:;{FIELD})*+\z"
FIELD_VALUE = r'"((?:[^"]++|"")*+)"'

# Reasons a reply yields no record, in the order they are tested.
NO_REPLY, NOT_OK, NO_RECORD, SEVERAL_RECORDS, MALFORMED = (
    "no_reply", "not_ok", "no_record", "several_records", "malformed",
)

PARSED_FIELDS = (REGISTRY_KEY, "navn") + ADDRESS_FIELDS


def _raw_fields(line: Column) -> Column:
    """Field texts of a well-formed line, still with doubled quotes."""
    return F.regexp_extract_all(line, F.lit(FIELD_VALUE), 1)


def body_lines(body: Column) -> Column:
    """The body split into lines after one final LF or CRLF is dropped."""
    return F.split(_drop_final_break(body), r"\r?\n", -1)


def _drop_final_break(body: Column) -> Column:
    return F.regexp_replace(body, r"\r?\n\z", "")


def first_line(body: Column) -> Column:
    """The header line of a body, without its line break."""
    return F.regexp_replace(F.split(body, "\n", 2)[0], r"\r\z", "")


def record_count(body: Column) -> Column:
    """Number of record lines: line breaks outside quoted fields, after the final one is dropped.

    Quoted fields (which may hold line breaks) are removed first, so every
    line break left separates two lines of the document.
    """
    outside = F.regexp_replace(_drop_final_break(body), FIELD, "")
    return F.length(outside) - F.length(F.replace(outside, F.lit("\n"), F.lit("")))


def parse_replies(docs: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the reply parsed) and the parsed record fields.

    Works on batch and streaming DataFrames alike; every column of ``docs`` is
    kept.  A reply parses when its status is 200 and its body, after dropping
    one final line break, is exactly a header line and one record line of
    quoted fields with as many fields as the header.  Empty values and columns
    absent from the header are null.  Header names are compared in their
    quoted form: a wanted name holds no quote, so it equals a raw header field
    exactly when it equals the unescaped one.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    staged = docs.withColumn("_lines", body_lines(body)).withColumn("_n", record_count(body))
    header = F.col("_lines")[0]
    record = F.element_at(F.col("_lines"), 2)
    well_formed = (F.size("_lines") == 2) & header.rlike(LINE) & record.rlike(LINE)
    staged = staged.withColumn(
        "_header", F.when(well_formed, _raw_fields(header))
    ).withColumn("_record", F.when(well_formed, _raw_fields(record)))
    reason = (
        F.when(F.col("status").isNull(), NO_REPLY)
        .when(F.col("status") != 200, NOT_OK)
        .when(F.col("_n") == 0, NO_RECORD)
        .when(F.col("_n") > 1, SEVERAL_RECORDS)
        .when(F.col("_header").isNull() | (F.size("_header") != F.size("_record")), MALFORMED)
    )

    def field(header_name: str) -> Column:
        pos = F.array_position(F.col("_header"), header_name).cast("int")
        value = F.replace(F.get(F.col("_record"), pos - 1), F.lit('""'), F.lit('"'))
        return F.nullif(value, F.lit(""))

    headers = {REGISTRY_KEY: REGISTRY_KEY, "navn": "navn", **{f: DOC_BUSINESS_PREFIX + f for f in ADDRESS_FIELDS}}
    staged = staged.withColumn("_reason", reason)
    record = F.struct(F.col("_reason").alias("reason"), *[F.when(F.col("_reason").isNull(), field(h)).alias(f) for f, h in headers.items()])
    # A generated row is parsed once: later conditions on its fields can't be rewritten into parses of their own.
    return staged.select(*docs.columns, F.inline(F.array(record)))


def parsed_records(docs: DataFrame) -> DataFrame:
    """One typed record per reply that parses (see :func:`parse_replies`)."""
    return (
        parse_replies(docs)
        .where(F.col("reason").isNull())
        .select("doc_id", "fetched_at", *PARSED_FIELDS)
    )


def reply_rejects(docs: DataFrame) -> DataFrame:
    """The replies that yield no record, each with the first reason that applies."""
    return (
        parse_replies(docs)
        .where(F.col("reason").isNotNull())
        .select("doc_id", "requested", "status", "reason")
    )
