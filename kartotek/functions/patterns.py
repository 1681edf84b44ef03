"""Search criteria as typed by a caller.

Seven optional text criteria select directory rows:

* ``postnummer`` is active at 1 to 4 characters and compared as an integer,
  so ``'0256'`` and ``'256'`` are the same; a longer text is ignored.
* ``identifier`` is active at exactly 9 characters; other lengths are ignored.
* ``name``, ``adresse``, ``poststed``, ``land``, ``landkode`` are whole-value
  wildcard patterns when non-empty: ``%`` is any run of characters, ``_``
  exactly one; every other character stands for itself (backslash and quotes
  included).  Letters A-Z match regardless of case; other letters do not.

An active postal code or identifier that is not all ASCII digits is an error.
The same rules exist twice: as Python for parameters of one search and as
Column expressions for a table of logged searches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kartotek.config import PATTERN_CRITERIA
from kartotek.functions.text import ascii_lower, ascii_lower_text

DIGITS = r"^[0-9]+\z"


class InvalidCriterion(ValueError):
    """An active postal code or identifier criterion that is not all digits."""


def postcode_active(text: str) -> bool:
    return 1 <= len(text) <= 4


def identifier_active(text: str) -> bool:
    return len(text) == 9


def parse_postcode(text: str) -> int | None:
    """Integer value of an active postal code criterion, None when inactive."""
    if not postcode_active(text):
        return None
    if not (text.isascii() and text.isdigit()):
        raise InvalidCriterion(f"postal code criterion must be digits: {text!r}")
    return int(text)


def parse_identifier(text: str) -> int | None:
    """Organisation number of an active identifier criterion, None when inactive."""
    if not identifier_active(text):
        return None
    if not (text.isascii() and text.isdigit()):
        raise InvalidCriterion(f"identifier criterion must be nine digits: {text!r}")
    return int(text)


def spark_like_pattern(text: str) -> str:
    """A caller's pattern folded to lower-case ASCII and made safe for Spark's LIKE.

    Spark's LIKE treats backslash as its escape character; doubling it makes
    every backslash an ordinary character, which is what callers mean.
    """
    return ascii_lower_text(text).replace("\\", "\\\\")


def matches_pattern(col: Column | str, text: str) -> Column:
    """Whole-value, ASCII-case-insensitive wildcard match of one column."""
    return ascii_lower(col).like(spark_like_pattern(text))


def matches_pattern_col(col: Column | str, pattern: Column) -> Column:
    """As :func:`matches_pattern`, with the pattern taken from another column."""
    p = F.replace(ascii_lower(pattern), F.lit("\\"), F.lit("\\\\"))
    return F.like(ascii_lower(col), p)


# Column forms of the activation rules, for tables of logged requests.

def postcode_active_col(c: Column) -> Column:
    return F.length(c).between(1, 4)


def identifier_active_col(c: Column) -> Column:
    return F.length(c) == 9


def pattern_active_col(c: Column) -> Column:
    return F.length(c) > 0


def criterion_active_col(name: str, c: Column) -> Column:
    if name == "postnummer":
        return postcode_active_col(c)
    if name == "identifier":
        return identifier_active_col(c)
    if name in PATTERN_CRITERIA:
        return pattern_active_col(c)
    raise ValueError(f"unknown criterion {name}")


def request_error_col(postnummer: Column, identifier: Column) -> Column:
    """True when an active postal code or identifier is not all ASCII digits."""
    bad_pn = postcode_active_col(postnummer) & ~postnummer.rlike(DIGITS)
    bad_id = identifier_active_col(identifier) & ~identifier.rlike(DIGITS)
    return F.coalesce(bad_pn | bad_id, F.lit(False))


def output_format_col(encoding: Column) -> Column:
    """'csv' or 'html' when the encoding names them in any case, else 'json'."""
    e = F.lower(encoding)
    return F.when(e == "csv", "csv").when(e == "html", "html").otherwise("json")
