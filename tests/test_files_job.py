"""The batch job over raw files, and the generic column helpers."""

from __future__ import annotations

import glob

import pytest

from kartotek.operators import columns as K
from kartotek.sources.delimited import read_delimited

# The feed and replies below are made up for the tests.
FEED = """"identifier";"name";"EHF_CREDITNOTE_2_0";"extra"
"100000001";"ALFA BYGG AS";"Nei";"x"
"100000001";"ALFA BYGG AS";"Nei";"y"
"100000002";"BJØRK & CO A/S";"Nei";"x"
"100000003";"GAMMA, ""G"" ANS";"Nei";""
"100000004";"DELTA AS";"Nei";"x"
"100000004";"DELTA AS";"Ja";"x"
"100000005";"EPSILON AS";"Nei";"x"
"100000006";"ZETA AS";"Nei";"x"
"100000007";"ETA AS";"nei";"x"
"100000008";"THETA AS";"";"x"
"100000009";"IOTA AS";"Nei";"x"
"""

REPLIES = {
    "100000001": '"organisasjonsnummer";"forretningsadresse.adresse";"forretningsadresse.postnummer";'
                 '"forretningsadresse.poststed";"forretningsadresse.landkode";"forretningsadresse.land"\n'
                 '"100000001";"Prøvegata 1";"0256";"OSLO";"NO";"Norge"\n',
    "100000002": '"forretningsadresse.land";"forretningsadresse.landkode";"forretningsadresse.poststed";'
                 '"forretningsadresse.postnummer";"forretningsadresse.adresse";"organisasjonsnummer"\n'
                 '"Norge";"NO";"FØRDE";"6814";"c/o A\\B Testvegen 2";"100000002"\n',
    "100000003": '"organisasjonsnummer";"extra";"forretningsadresse.adresse";"forretningsadresse.postnummer";'
                 '"forretningsadresse.poststed";"forretningsadresse.landkode";"forretningsadresse.land"\n'
                 '"100000003";"";"Test Road 3; Unit 4";"9000";"WINDHOEK";"NA";"Namibia"\n',
    "100000004": '"organisasjonsnummer";"forretningsadresse.adresse";"forretningsadresse.postnummer";'
                 '"forretningsadresse.poststed";"forretningsadresse.landkode";"forretningsadresse.land"\n'
                 '"100000004";"Testgatan 4";"SE-111";"STOCKHOLM";"SE";"Sverige"\n',
    "100000006": '"organisasjonsnummer";"extra"\n"100000006";"x"\n',
    "100000009": '"organisasjonsnummer";"forretningsadresse.adresse";"forretningsadresse.postnummer";'
                 '"forretningsadresse.poststed";"forretningsadresse.landkode";"forretningsadresse.land"\n'
                 '"100000009";"Prøvegata 9";"";"BERGEN";"NO";"Norge"\n',
}


@pytest.fixture()
def files(tmp_path):
    feed = tmp_path / "feed.csv"
    feed.write_text(FEED, encoding="utf-8")
    docs = tmp_path / "replies"
    docs.mkdir()
    for key, body in REPLIES.items():
        (docs / f"{key}.csv").write_text(body, encoding="utf-8")
    return str(feed), str(docs), str(tmp_path / "out")


def test_column_helpers(spark, files):
    feed = read_delimited(spark, files[0])
    assert feed.columns == ["identifier", "name", "EHF_CREDITNOTE_2_0", "extra"]
    assert K.keep_columns(feed, ["name", "identifier"]).columns == ["name", "identifier"]
    with pytest.raises(ValueError):
        K.keep_columns(feed, ["missing"])
    dotted = spark.createDataFrame([("1", "a", "")], "`forretningsadresse.adresse` STRING, `x.y` STRING, z STRING")
    renamed = K.normalize_names(dotted, "forretningsadresse.", {"x.y": "xy"})
    assert renamed.columns == ["adresse", "xy", "z"]
    assert K.drop_incomplete(renamed, ["adresse", "z"]).count() == 0
    assert K.cast_columns(spark.createDataFrame([("0256",), ("SE-1",)], "p STRING"), {"p": "int"}).collect()[0].p == 256
    first = K.dedup_by_key(feed, "identifier", ["EHF_CREDITNOTE_2_0"])
    assert first.count() == 9 and first.where("identifier = '100000004'").first().EHF_CREDITNOTE_2_0 == "Ja"
    assert K.filter_flag(feed, "EHF_CREDITNOTE_2_0", "Nei").count() == 8
    both = K.union_by_name([feed.select("identifier"), feed.select("name")])
    assert both.count() == 2 * feed.count() and both.columns == ["identifier", "name"]
    assert [r.identifier for r in K.sort_by_key(feed, "identifier").limit(2).collect()] == ["100000001", "100000001"]


def test_dedup_serves_a_key_with_a_dot_in_its_name(spark):
    rows = spark.createDataFrame([(1, "b"), (1, "a"), (None, "c")], "`org.id` INT, name STRING")
    assert {tuple(r) for r in K.dedup_by_key(rows, "org.id").collect()} == {(1, "a"), (None, "c")}
