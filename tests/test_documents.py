"""Registry reply parsing, compared with a plain Python parser of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from kartotek.sources.documents import parse_replies, parsed_records
from kartotek.sources.tables import REGISTRY_DOCS_SCHEMA

WANTED = {
    "organisasjonsnummer": "organisasjonsnummer",
    "navn": "navn",
    "adresse": "forretningsadresse.adresse",
    "postnummer": "forretningsadresse.postnummer",
    "poststed": "forretningsadresse.poststed",
    "landkode": "forretningsadresse.landkode",
    "land": "forretningsadresse.land",
}
FIELD = r'"(?:[^"]|"")*"'
LINE = re.compile(rf"{FIELD}(?:;{FIELD})*")

H = '"organisasjonsnummer";"navn";"forretningsadresse.adresse";"forretningsadresse.postnummer";' \
    '"forretningsadresse.poststed";"forretningsadresse.landkode";"forretningsadresse.land"'
R = '"800000001";"TEST AS";"Testveien 1";"0150";"OSLO";"NO";"Norge"'

# Reply bodies below are made up for the tests, some deliberately broken.
BODIES = [
    (1, 200, H + "\n" + R + "\n"),                                       # plain
    (2, 200, H + "\r\n" + R + "\r\n"),                                   # CRLF
    (3, 200, H + "\n" + R),                                              # no final break
    (4, 200, '"forretningsadresse.land";"navn";"organisasjonsnummer"\n"Sverige";"X";"800000004"\n'),
    (5, 200, H + "\n" + R + "\n" + R + "\n"),                            # record twice
    (6, 200, H + "\n"),                                                  # header only
    (7, 200, ""),                                                        # empty
    (8, 200, H + "\n" + R[:30]),                                         # truncated
    (9, 200, H + '\n"800000009";"A ""Q"" AS";"Gate 1; 2";"0150";"OSLO";"NO";"Norge"\n'),
    (10, 200, H + '\n"800000010";"LINE\nBREAK";"Gate 1";"0150";"OSLO";"NO";"Norge"\n'),
    (11, 200, '"organisasjonsnummer";"postadresse.adresse"\n"800000011";"Postboks 1"\n'),
    (12, 200, H + "\n" + R + "\r"),                                      # lone CR at end
    (13, 200, H + '\n"800000013";"";"Gate 1";"";"OSLO";"NO";"Norge"\n'),   # empty values
    (14, 200, H + '\n"800000014";"TOO FEW"\n'),                          # field count differs
    (15, 200, H + '\n "800000015";"X";"G";"1";"O";"NO";"N"\n'),          # space outside quotes
    (16, 404, "Not Found"),
    (17, 503, ""),
    (18, None, None),
    (19, 200, H + "\n\n"),                                               # empty record line
    (20, 200, '"a"\n"b"\n"c"\n'),                                        # several records, odd header
    (21, 200, H + '\n"800000021";"A"\n"B";"Gate 1";"0150";"OSLO";"NO";"Norge"\n'),  # unbalanced
]


def py_parse(status, body):
    """The parse rules in plain Python: (reason, fields)."""
    if status is None:
        return "no_reply", None
    if status != 200:
        return "not_ok", None
    b = body or ""
    if b.endswith("\r\n"):
        b = b[:-2]
    elif b.endswith("\n"):
        b = b[:-1]
    inside, breaks = False, 0
    for ch in b:
        if ch == '"':
            inside = not inside
        elif ch == "\n" and not inside:
            breaks += 1
    if breaks == 0:
        return "no_record", None
    if breaks > 1:
        return "several_records", None
    lines = re.split(r"\r?\n", b)
    if len(lines) != 2 or not all(LINE.fullmatch(line) for line in lines):
        return "malformed", None
    head, rec = ([v.replace('""', '"') for v in re.findall(r'"((?:[^"]|"")*)"', line)] for line in lines)
    if len(head) != len(rec):
        return "malformed", None
    values = dict(zip(head, rec))
    return None, {k: (values.get(v) or None) for k, v in WANTED.items()}


@pytest.fixture(scope="module")
def parsed(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(i, "800000000", t, s, b) for i, s, b in BODIES]
    df = spark.createDataFrame(rows, REGISTRY_DOCS_SCHEMA)
    return {r.doc_id: r for r in parse_replies(df).collect()}


@pytest.mark.parametrize("doc_id,status,body", BODIES, ids=[str(b[0]) for b in BODIES])
def test_parse_matches_python_rules(parsed, doc_id, status, body):
    reason, fields = py_parse(status, body)
    row = parsed[doc_id]
    assert row.reason == reason
    if fields is not None:
        assert {k: row[k] for k in WANTED} == fields


def test_expected_reasons(parsed):
    assert parsed[5].reason == "several_records"
    assert parsed[6].reason == "no_record" and parsed[7].reason == "no_record"
    assert parsed[8].reason == "malformed" and parsed[10].reason == "malformed"
    assert parsed[12].reason == "malformed"
    assert parsed[9].navn == 'A "Q" AS' and parsed[9].adresse == "Gate 1; 2"
    assert parsed[4].land == "Sverige" and parsed[4].adresse is None
    assert parsed[11].reason is None and parsed[11].adresse is None
    assert parsed[13].navn is None and parsed[13].postnummer is None


def test_conditions_on_parsed_fields_do_not_parse_again(spark):
    # A reply made up for the test.
    body = '"organisasjonsnummer";"navn";"forretningsadresse.adresse"\n"900000001";"A";"Vei 1"\n'
    docs = spark.createDataFrame([(1, 200, body)], "doc_id LONG, status INT, body STRING")
    docs = docs.selectExpr("*", "'900000001' AS requested", "timestamp'2024-01-01' AS fetched_at")
    found = parsed_records(docs).where("adresse != '' AND navn != '' AND organisasjonsnummer RLIKE '^[0-9]{9}'")
    assert [r.adresse for r in found.collect()] == ["Vei 1"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 2
