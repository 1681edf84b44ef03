"""Laws of the search and of deduplication on generated inputs."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kartotek.operators import participants as P
from kartotek.operators import search as S
from kartotek.sources.tables import PARTICIPANT_FEED_SCHEMA

DIRECTORY_SCHEMA = (
    "identifier BIGINT, name STRING, adresse STRING, postnummer INT, poststed STRING, landkode STRING, land STRING"
)
LETTERS = st.sampled_from(list("abAØø _%"))
TEXT = st.text(alphabet=LETTERS, min_size=0, max_size=4)

# Generated directory rows are made up for the tests.
ROWS = [
    (100000000 + i, name, f"Gate {i % 3}", 100 + i % 4, town, "NO" if i % 5 else "SE", "Norge" if i % 5 else "Sverige")
    for i, (name, town) in enumerate(
        [("ab", "OSLO"), ("AB AS", "oslo"), ("Øst", "ØST"), (None, "a b"), ("a_b", "AB"), ("øst as", "OSLO"),
         ("b%", "B"), ("", "ab"), ("Ab", "øSt"), ("a", "A")]
    )
]
CRITERIA = st.fixed_dictionaries({}, optional={
    "name": TEXT, "adresse": TEXT, "poststed": TEXT, "land": TEXT, "landkode": TEXT,
    "postnummer": st.sampled_from(["", "100", "0101", "102", "00103"]),
    "identifier": st.sampled_from(["", "100000003", "10000000"]),
})


@pytest.fixture(scope="module")
def directory(spark):
    return spark.createDataFrame(ROWS, DIRECTORY_SCHEMA).cache()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=CRITERIA, extra=CRITERIA)
def test_an_added_criterion_never_adds_rows(directory, base, extra):
    merged = {**extra, **base}
    narrow = {r.identifier for r in S.search(directory, **merged).collect()}
    wide = {r.identifier for r in S.search(directory, **base).collect()}
    assert narrow <= wide <= {r[0] for r in ROWS}


FEED_ROW = st.tuples(
    st.sampled_from(["100000001", " 100000001", "100000002", "100000003\t", "10000004", "x"]),
    st.one_of(st.none(), st.sampled_from(["A", "a", "A ", "B"])),
    st.one_of(st.none(), st.sampled_from(["Nei", "Ja", "nei", ""])),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(FEED_ROW, min_size=0, max_size=12), parts=st.integers(1, 4))
def test_dedup_is_partition_independent(spark, rows, parts):
    feed = spark.createDataFrame([(i, n, f, None, None, None, None) for i, n, f in rows], PARTICIPANT_FEED_SCHEMA)
    got = sorted(map(tuple, P.dedup_participants(feed.repartition(parts)).collect()), key=str)
    want = {}
    for ident, name, flag in rows:
        t = ident.strip(" \t")
        if len(t) == 9 and t.isdigit():
            key = (name is None, name or "", flag is None, flag or "")
            if int(t) not in want or key < want[int(t)][0]:
                want[int(t)] = (key, name, flag)
    assert got == sorted(((k, v[1], v[2]) for k, v in want.items()), key=str)
