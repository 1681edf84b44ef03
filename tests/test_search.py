"""Directory search rules and search-log replay against a brute-force evaluation."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from kartotek.functions.patterns import InvalidCriterion
from kartotek.operators import search as S
from kartotek.sources.tables import SEARCH_REQUESTS_SCHEMA

DIRECTORY_SCHEMA = (
    "identifier BIGINT, name STRING, adresse STRING, postnummer INT, poststed STRING, landkode STRING, land STRING"
)
# Directory rows below are made up for the tests.
DIRECTORY = [
    (100000001, "ALFA BYGG AS", "Prøvegata 1", 256, "OSLO", "NO", "Norge"),
    (100000002, "BJØRK & CO A/S", "c/o A\\B Testvegen 2", 6814, "FØRDE", "NO", "Norge"),
    (100000003, 'GAMMA, "G" ANS', "Test Road 3; Unit 4", 9000, "WINDHOEK", "NA", "Namibia"),
    (100000004, None, "Storgata 10", 150, "OSLO", "NO", "Norge"),
    (100000005, "name", "Ab", 1, "Å", "SE", "Sverige"),
    (100000006, "ALFA TRANSPORT AS", "C/O Regnskap Storgata 10", 150, "OSLO", "NO", "Norge"),
]

CRITERIA = ("postnummer", "name", "adresse", "poststed", "land", "landkode", "identifier")


def ids(df):
    return sorted(r.identifier % 10 for r in df.collect())


@pytest.fixture(scope="module")
def directory(spark):
    return spark.createDataFrame(DIRECTORY, DIRECTORY_SCHEMA)


@pytest.mark.parametrize(
    "criteria,expected",
    [
        ({}, [1, 2, 3, 4, 5, 6]),
        ({"postnummer": "0256"}, [1]),
        ({"postnummer": "256"}, [1]),
        ({"postnummer": "00256"}, [1, 2, 3, 4, 5, 6]),
        ({"identifier": "100000002"}, [2]),
        ({"identifier": "10000000"}, [1, 2, 3, 4, 5, 6]),
        ({"name": "alfa"}, []),
        ({"name": "alfa%"}, [1, 6]),
        ({"name": '%"G"%'}, [3]),
        ({"name": "name"}, [5]),
        ({"adresse": "%a\\b%"}, [2]),
        ({"poststed": "førde"}, []),
        ({"poststed": "fØrde"}, [2]),
        ({"poststed": "f_rde"}, [2]),
        ({"land": "norge"}, [1, 2, 4, 6]),
        ({"landkode": "no", "poststed": "oslo"}, [1, 4, 6]),
        ({"name": "%"}, [1, 2, 3, 5, 6]),
    ],
)
def test_search_cases(directory, criteria, expected):
    assert ids(S.search(directory, **criteria)) == expected


@pytest.mark.parametrize("criteria", [{"postnummer": "abc"}, {"postnummer": "12a"}, {"identifier": "10000000X"},
                                      {"identifier": " 81234567"}])
def test_invalid_active_criteria_fail(directory, criteria):
    with pytest.raises(InvalidCriterion):
        S.search(directory, **criteria)


def like(value, pattern):
    if value is None:
        return False
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern.translate(fold))
    return re.fullmatch(rx, value.translate(fold), re.DOTALL) is not None


def brute_force(request):
    pn, name, adresse, poststed, land, landkode, ident = request
    if (1 <= len(pn) <= 4 and not pn.isdigit()) or (len(ident) == 9 and not ident.isdigit()):
        return "error", None
    hits = 0
    for row in DIRECTORY:
        ok = True
        if 1 <= len(pn) <= 4:
            ok &= row[3] == int(pn)
        if len(ident) == 9:
            ok &= row[0] == int(ident)
        for text, value in ((name, row[1]), (adresse, row[2]), (poststed, row[4]), (land, row[6]), (landkode, row[5])):
            if text:
                ok &= like(value, text)
        hits += ok
    return "ok", hits


# Logged requests below are made up for the tests; they cover every index key kind.
REQUESTS = [
    ("", "", "", "", "", "", ""),                  # full listing
    ("0150", "", "", "", "", "", ""),              # postal code
    ("abc", "", "", "", "", "", ""),               # error
    ("00150", "", "", "", "", "", ""),             # ignored postal code
    ("", "", "", "", "", "", "100000003"),         # identifier
    ("", "", "", "", "", "", "10000000X"),         # error
    ("", "alfa%", "", "", "", "", ""),             # trigram, inexact
    ("", "%fa%", "", "", "", "", ""),              # bigram, exact
    ("", "%&%", "", "", "", "", ""),               # single character, exact
    ("", "%a%s", "", "", "", "", ""),              # single characters, inexact
    ("", "%", "", "", "", "", ""),                 # wildcards only, minimum length
    ("", "____", "", "", "", "", ""),              # wildcards only, exact length
    ("", "", "c/o%", "", "", "", ""),              # care-of prefix
    ("", "", "%storgata%", "oslo", "", "no", ""),  # several criteria
    ("", "", "", "OSLO", "", "", ""),              # whole value
    ("", "", "", "", "norge", "", "100000004"),    # whole value and identifier
    ("", "name", "", "", "", "", ""),              # a column name is just text
    ("", "", "%\\%", "", "", "", ""),              # backslash
    ("", "zzz%", "", "", "", "", ""),              # no row has the gram
    ("", "", "", "å", "", "", ""),                 # non-ASCII letter is case-sensitive
    ("", "", "", "_", "", "", ""),                 # one character value
]


def test_replay_matches_brute_force(spark, directory):
    t = dt.datetime(2026, 1, 1)
    rows = [(i, t, 1, *r, "CSV" if i % 3 == 0 else "xml") for i, r in enumerate(REQUESTS)]
    req = spark.createDataFrame(rows, SEARCH_REQUESTS_SCHEMA)
    got = {r.request_id: (r.outcome, r.hits, r.format) for r in S.replay(req, directory).collect()}
    for i, r in enumerate(REQUESTS):
        outcome, hits = brute_force(r)
        assert got[i] == (outcome, hits, "csv" if i % 3 == 0 else "json"), (i, r)


def test_request_classification(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, t, 1, "00150", "a%", "", "", "", "", "12345678", "HTML"),
            (2, t, 1, "12a", "", "", "", "", "", "", "")]
    req = spark.createDataFrame(rows, SEARCH_REQUESTS_SCHEMA)
    got = {r.request_id: r for r in S.classify_requests(req).collect()}
    assert (got[1].active, got[1].ignored, got[1].error, got[1].format) == ("name", "postnummer,identifier", False, "html")
    assert (got[2].active, got[2].ignored, got[2].error, got[2].format) == ("postnummer", "", True, "json")


def _requests(spark, patterns):
    """One made-up search for each ``(name, poststed)``."""
    rows = [(i, name, town) for i, (name, town) in enumerate(patterns)]
    return spark.createDataFrame(rows, "request_id LONG, name STRING, poststed STRING").selectExpr(
        "*", "'' AS postnummer", "'' AS adresse", "'' AS land", "'' AS landkode", "'' AS identifier", "'' AS encoding")


def test_replay_never_joins_pairs_back_to_the_directory(spark, directory):
    plan = S.replay(_requests(spark, [("alfa%", ""), ("%a_s%", "oslo")]), directory)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join Inner, \(identifier#\d+L? = identifier#\d+L?\)", plan)


def test_replay_counts_every_row_of_a_repeated_value(spark, directory):
    patterns = ["alfa%", "%transport as", "%a b%g%", "_ame%", "alfa b%", "%transp%", "%\\%"]
    rows = directory.unionByName(directory.selectExpr("identifier + 100 AS identifier", *directory.columns[1:]))
    got = {r.request_id: r.hits for r in S.replay(_requests(spark, [(p, t) for p in patterns for t in ("", "oslo")]), rows).collect()}
    assert [got[i] for i in range(14)] == [4, 4, 2, 2, 2, 2, 2, 0, 2, 2, 2, 2, 0, 0]


def test_searches_go_to_the_rows(spark, directory, monkeypatch):
    requests = _requests(spark, [("alfa%", ""), ("%a_s%", "oslo"), ("%a%", "%o%")])
    found = S.replay(requests, directory)
    assert "hashpartitioning(key#" not in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(S, "BROADCAST_SEARCHES", 0)
    assert sorted(S.replay(requests, directory).collect()) == sorted(found.collect())
