"""Text helpers for names, addresses and search patterns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kartotek.config import WHITESPACE

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ascii_lower(col: Column | str) -> Column:
    """Lower-cases A-Z only; every other character (Ø, É, digits) is kept as is."""
    return F.translate(_c(col), UPPER_ASCII, LOWER_ASCII)


def ascii_lower_text(text: str) -> str:
    """The Python counterpart of :func:`ascii_lower` for parameters."""
    return text.translate(str.maketrans(UPPER_ASCII, LOWER_ASCII))


def norm_name(col: Column | str) -> Column:
    """Name trimmed, inner white-space runs made one space, lower-cased by Unicode rules.

    Null stays null.  Two names that differ only in case or spacing share a
    ``norm_name``.
    """
    c = F.trim(_c(col), F.lit(WHITESPACE))
    return F.lower(F.regexp_replace(c, r"[ \t\n\r\f\x0B]+", " "))


def has_non_ascii(col: Column | str) -> Column:
    """True when the text holds a character above U+007F."""
    return _c(col).rlike(r"[^\x00-\x7F]")
