"""Column expressions used throughout the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so the expressions run inside whole-stage code generation on the
executors; no Python runs per row.
"""

from kartotek.functions.keys import key_of, key_text, trimmed, valid_key
from kartotek.functions.text import ascii_lower, has_non_ascii, norm_name
from kartotek.functions.postal import postal_code_int, postal_code_class, all_digits
from kartotek.functions.ordering import sample_order, first_by

__all__ = [
    "key_of",
    "key_text",
    "trimmed",
    "valid_key",
    "ascii_lower",
    "has_non_ascii",
    "norm_name",
    "postal_code_int",
    "postal_code_class",
    "all_digits",
    "sample_order",
    "first_by",
]
