"""Past states, merged sources, planned lookups and letters, each on rows made up and worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from kartotek.operators import history, mailing, observations
from kartotek.sources.tables import PARTICIPANT_FEED_SCHEMA, REGISTRY_CHANGES_SCHEMA, REGISTRY_UNITS_SCHEMA

HOME = ("Gate 1", "0256", "OSLO", "NO", "Norge")
AWAY = ("Vei 2", "5003", "BERGEN", "NO", "Norge")
NOWHERE = (None,) * 5


def at(month: int, day: int = 1) -> datetime:
    return datetime(2026, month, day, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def feed(spark):
    def row(number: str, name: str | None, flag: str | None, when: datetime | None) -> tuple:
        return number, name, flag, None, None, when, at(12)

    rows = [
        row("100000001", "B", "Nei", at(1, 5)), row(" 100000001", "A", "Nei", at(1, 5)), row("100000001", "C", "Ja", at(4)),
        row("100000002", "D", "Ja", at(1, 9)), row("100000002", "D", "Nei", at(3, 31)),
        row("100000003", None, "Nei", at(3)), row("100000003", None, None, at(3)),  # of one time, the null comes last
        row("100000004", "E", "Nei", None), row("10000000", "F", "Nei", at(1)),
        row("100000005", "G", "Nei", at(1, 31)), row("100000005", "G", "nei", at(6)), row("100000005", "G", "Ja", at(9)),
    ]
    return spark.createDataFrame(rows, PARTICIPANT_FEED_SCHEMA)


@pytest.fixture(scope="module")
def registry(spark):
    rows = [(f"10000000{i}", f"ORG {i}", "AS", *address, at(2)) for i, address in enumerate([HOME, HOME, AWAY, HOME, NOWHERE], 1)]
    return spark.createDataFrame([*rows, ("x00000001", "ODD", "AS", *HOME, at(2))], REGISTRY_UNITS_SCHEMA)


@pytest.fixture(scope="module")
def changes(spark):
    def event(change: int, number: str, kind: str, when: datetime, address: tuple = NOWHERE) -> tuple:
        return change, number, kind, when, at(12), None if kind == "delete" else f"NEW {change}", *address

    rows = [
        event(1, "100000001", "update", at(3), AWAY), event(2, "100000002", "delete", at(5)), event(3, "100000005", "update", at(2), HOME),
        event(4, "100000005", "update", at(4)), event(5, "100000006", "new", at(7), AWAY),
    ]
    return spark.createDataFrame([*rows, rows[0], rows[1]], REGISTRY_CHANGES_SCHEMA)


def test_the_directory_at_a_time_ignores_later_events(feed, registry, changes):
    def found(as_of: datetime) -> dict:
        return {r.identifier: (r.name, r.adresse, r.postnummer) for r in history.directory_as_of(feed, registry, changes, as_of).collect()}

    assert found(at(1, 20)) == {}  # the registry has no version yet
    assert found(at(2)) == {100000001: ("A", "Gate 1", 256), 100000005: ("G", "Gate 1", 256)}
    assert found(at(3, 31)) == {100000001: ("A", "Vei 2", 5003), 100000002: ("D", "Gate 1", 256), 100000005: ("G", "Gate 1", 256)}
    assert found(at(4)) == {100000002: ("D", "Gate 1", 256)}  # 1 gained the capability, 5 lost its address
    assert found(at(12)) == {}


def test_silent_participants_count_in_every_later_month(feed):
    got = [tuple(r) for r in history.adoption_by_month(feed).orderBy("month").collect()]
    assert got == [
        (date(2026, 1, 1), 3, 2, 0, 0),  # 1 and 5 lack it, 2 has it
        (date(2026, 3, 1), 4, 3, 0, 1),  # 2 lost it; 3 ends with no value
        (date(2026, 4, 1), 4, 2, 1, 0),
        (date(2026, 6, 1), 4, 1, 0, 0),  # 'nei' is neither
        (date(2026, 9, 1), 4, 1, 0, 0),
    ]


def _replies(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, requested string, fetched_at timestamp, status int, reason string, organisasjonsnummer string, "
                                       "navn string, adresse string, postnummer string, poststed string, landkode string, land string")


def test_one_source_fills_the_gaps_of_another(spark, registry, changes):
    def reply(doc: int, number: str, when: datetime, address: tuple) -> tuple:
        return doc, number, when, 200, None, number, f"REPLY {doc}", *address

    replies = _replies(spark, [
        reply(7, "100000001", at(3), HOME),  # as old as a change, which wins
        reply(8, "100000003", at(2), HOME), reply(9, "100000003", at(2), AWAY),  # beats the extract; the larger number wins
        reply(10, "100000004", at(9), (*HOME[:1], "SE-1", *HOME[2:])),  # of no use
        reply(11, "100000002", at(4), AWAY),  # before the organisation was deleted
    ])
    got = {r.identifier: (r.navn, r.adresse, r.source) for r in observations.latest_usable(registry, changes, replies).collect()}
    assert got == {
        100000001: ("NEW 1", "Vei 2", "change"), 100000003: ("REPLY 9", "Vei 2", "reply"), 100000004: ("ORG 4", "Gate 1", "extract"),
        100000005: ("NEW 3", "Gate 1", "change"), 100000006: ("NEW 5", "Vei 2", "change"),
    }


def test_each_reason_to_look_up_again(spark, changes):
    candidates = spark.createDataFrame([(100000000 + i, "x") for i in range(1, 8)], "identifier long, name string")

    def reply(doc: int, asked: str, when: datetime, status: int | None, reason: str | None, told: str | None) -> tuple:
        return doc, asked, when, status, reason, told, *(None,) * 6

    replies = _replies(spark, [
        reply(1, "100000001", at(2), 200, None, "100000001"),  # changed in March
        reply(2, "100000002", at(6), 404, "not_ok", None), reply(3, "100000002", at(7), 500, "not_ok", None),  # still holds
        reply(4, "100000003", at(2), 503, "not_ok", None), reply(5, "100000003", at(3), None, "no_reply", None),
        reply(6, "100000004", at(2), 200, None, "100000001"),  # told of another organisation
        reply(7, "100000005", at(4), 200, None, "100000005"),  # as old as the last change
        reply(8, " 100000006", at(2), 404, "not_ok", None),
    ])
    got = {tuple(r)[:3] for r in observations.pending_lookups(candidates, replies, changes).collect()}
    assert got == {
        (100000001, "changed", 1), (100000003, "failed", 2), (100000004, "failed", 1), (100000006, "never", 0), (100000007, "never", 0)}


def test_everyone_is_in_one_letter(spark, registry):
    people = [(100000004, " \t"), (100000002, "B & Co "), (100000001, None), (100000003, "C"), (100000005, "no address"), (100000009, "unknown")]
    got = mailing.letters(spark.createDataFrame(people, "identifier long, name string"), registry).collect()
    assert {(r.adresse, r.postnummer): (r.organisations, r.identifiers, r.recipients) for r in got} == {
        ("Gate 1", "0256"): (3, [100000001, 100000002, 100000004], ["ORG 1", "B & Co ", "ORG 4"]), ("Vei 2", "5003"): (1, [100000003], ["C"])}
