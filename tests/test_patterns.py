"""Wildcard matching and key rules against plain Python on random and awkward inputs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from kartotek.functions import patterns as PT
from kartotek.functions.keys import key_of, valid_key
from kartotek.functions.postal import postal_code_class, postal_code_int
from kartotek.functions.text import norm_name

ALPHABET = ["a", "A", "b", "ø", "Ø", "å", "%", "_", "\\", '"', "'", ";", " ", ".", "*", "[", "("]


def py_like(value, pattern):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern.translate(fold))
    return value is not None and re.fullmatch(rx, value.translate(fold), re.DOTALL) is not None


def test_random_patterns_match_python(spark):
    rnd = random.Random(11)
    values = ["".join(rnd.choice(ALPHABET[:6] + ["\\", '"', " ", "\n"]) for _ in range(rnd.randint(0, 6)))
              for _ in range(60)] + [None]
    patterns = ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 5))) for _ in range(80)]
    rows = [(v, p) for v in values for p in patterns]
    df = spark.createDataFrame(rows, "v STRING, p STRING")
    got = df.select("v", "p", F.coalesce(PT.matches_pattern_col(F.col("v"), F.col("p")), F.lit(False)).alias("m"))
    mismatches = [(r.v, r.p) for r in got.collect() if r.m != py_like(r.v, r.p)]
    assert mismatches == []
    # The literal-pattern form agrees with the column form.
    for p in patterns[:15]:
        lit_hits = {r.v for r in df.where(F.col("p") == p).where(PT.matches_pattern("v", p)).collect()}
        assert lit_hits == {v for v in values if py_like(v, p)}


@pytest.mark.parametrize("text,valid,key", [
    ("812345678", True, 812345678), (" 812345678", True, 812345678), ("812345678\t", True, 812345678),
    ("012345678", True, 12345678), ("81234567", False, None), ("8123456789", False, None),
    ("812 345 678", False, None), ("NO812345678MVA", False, None), ("81234567X", False, None),
    ("８１２３４５６７８", False, None), (None, False, None), ("", False, None),
])
def test_key_rules(spark, text, valid, key):
    row = spark.createDataFrame([(text,)], "i STRING").select(valid_key("i").alias("v"), key_of("i").alias("k")).first()
    assert (row.v, row.k) == (valid, key)


@pytest.mark.parametrize("code,value,klass", [
    ("0256", 256, "four_digits"), (" 0150", 150, "padded"), ("1304 ", 1304, "padded"), ("64508", 64508, "other_digits"),
    ("SE-123", None, "other"), ("12 34", None, "other"), ("", None, "empty"), (None, None, "null"), ("٣٤٥٦", None, "other"),
])
def test_postal_codes(spark, code, value, klass):
    row = spark.createDataFrame([(code,)], "c STRING").select(
        postal_code_int("c").alias("v"), postal_code_class("c").alias("k")).first()
    assert (row.v, row.k) == (value, klass)


def test_norm_name(spark):
    rows = [("  Bjørk   &\tCo AS ",), ("BJØRK & CO AS",), (None,)]
    got = [r.n for r in spark.createDataFrame(rows, "n STRING").select(norm_name("n").alias("n")).collect()]
    assert got == ["bjørk & co as", "bjørk & co as", None]


@pytest.mark.parametrize("text,ok", [("0256", 256), ("256", 256), ("00256", None), ("", None)])
def test_postcode_criterion(text, ok):
    assert PT.parse_postcode(text) == ok


def test_output_format(spark):
    rows = [("CSV",), ("csv",), ("Html",), ("xml",), ("",), (None,)]
    got = [r.f for r in spark.createDataFrame(rows, "e STRING").select(PT.output_format_col(F.col("e")).alias("f")).collect()]
    assert got == ["csv", "csv", "html", "json", "json", "json"]
