"""Postal codes.

The registry keeps postal codes as text.  The directory stores them as
integers, so ``'0256'`` becomes ``256`` (the leading zero is lost, as in the
classic export).  Only codes that are all ASCII digits after trimming can be
converted; foreign codes such as ``'SE-123'`` are rejected rather than guessed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kartotek.config import WHITESPACE

ALL_DIGITS = r"^[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_digits(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _c(col).rlike(ALL_DIGITS)


def postal_code_int(col: Column | str) -> Column:
    """Integer value of a trimmed all-digit code; null for any other text."""
    t = F.trim(_c(col), F.lit(WHITESPACE))
    return F.when(all_digits(t), t.try_cast("int"))


def postal_code_class(col: Column | str) -> Column:
    """Shape of a raw postal code.

    ``null``, ``empty`` (''), ``four_digits`` (exactly four ASCII digits),
    ``other_digits`` (only digits, another length), ``padded`` (digits with
    leading or trailing spaces only) or ``other``.
    """
    c = _c(col)
    return (
        F.when(c.isNull(), "null")
        .when(c == "", "empty")
        .when(c.rlike(r"^[0-9]{4}\z"), "four_digits")
        .when(c.rlike(ALL_DIGITS), "other_digits")
        .when(c.rlike(r"^ *[0-9]+ *\z"), "padded")
        .otherwise("other")
    )
