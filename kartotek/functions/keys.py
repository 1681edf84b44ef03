"""Organisation numbers.

An organisation number is valid when, trimmed of surrounding white space, it
is exactly nine ASCII digits; the key is then that number.  Registry tables
keep the number as nine-digit text, so keys are turned back into text for
joins against them (this keeps the registry side free of casts and lets the
equality reach the Parquet scan).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kartotek.config import WHITESPACE

NINE_DIGITS = r"^[0-9]{9}\z"


def trimmed(col: Column | str) -> Column:
    """The text with leading and trailing white space (spaces, tabs, breaks) removed."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def valid_key(col: Column | str) -> Column:
    """True when the trimmed text is exactly nine ASCII digits; false for null."""
    return F.coalesce(trimmed(col).rlike(NINE_DIGITS), F.lit(False))


def key_of(col: Column | str) -> Column:
    """The organisation number as a bigint, or null when the text is not valid."""
    return F.when(valid_key(col), trimmed(col).cast("bigint"))


def key_text(col: Column | str) -> Column:
    """A bigint key written back as nine-digit text, leading zeros included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(c.cast("string"), 9, "0")
