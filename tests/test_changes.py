"""Change-log upserts, late events and histories on hand-built events."""

from __future__ import annotations

import datetime as dt
import random

from kartotek.operators import changes as CH
from kartotek.sources.tables import REGISTRY_CHANGES_SCHEMA, REGISTRY_UNITS_SCHEMA

D = dt.datetime


def units(spark, rows):
    return spark.createDataFrame(
        [(k, n, "AS", a, "0150", "OSLO", "NO", "Norge", t) for k, n, a, t in rows], REGISTRY_UNITS_SCHEMA
    )


def events(spark, rows):
    return spark.createDataFrame(
        [(cid, k, typ, t, pub, None if typ == "delete" else n, None if typ == "delete" else a,
          None if typ == "delete" else "0150", None if typ == "delete" else "OSLO",
          None if typ == "delete" else "NO", None if typ == "delete" else "Norge")
         for cid, k, typ, t, pub, n, a in rows],
        REGISTRY_CHANGES_SCHEMA,
    )


# Organisations and events below are made up for the tests.
def test_latest_version_wins_with_tie_breaks(spark):
    reg = units(spark, [("800000001", "A", "Gate 1", D(2026, 1, 1)), ("800000002", "B", "Gate 2", D(2026, 1, 1)),
                        ("800000003", "C", "Gate 3", D(2026, 3, 1)), ("800000004", "D", "Gate 4", D(2026, 1, 1))])
    ev = events(spark, [
        (10, "800000001", "update", D(2026, 1, 1), D(2026, 1, 2), "A2", "Ny gate 1"),   # equal date: event wins
        (11, "800000002", "update", D(2026, 2, 1), D(2026, 2, 2), "B2", "Ny gate 2"),
        (12, "800000002", "update", D(2026, 2, 1), D(2026, 2, 2), "B3", "Ny gate 3"),   # larger id wins
        (13, "800000003", "update", D(2026, 2, 1), D(2026, 2, 2), "C2", "Ny gate 4"),   # older than extract
        (14, "800000004", "delete", D(2026, 2, 1), D(2026, 2, 2), None, None),
        (15, "800000005", "new", D(2026, 2, 1), D(2026, 2, 2), "E", "Ny gate 5"),
        (15, "800000005", "new", D(2026, 2, 1), D(2026, 2, 2), "E", "Ny gate 5"),       # redelivery
    ])
    got = {r.organisasjonsnummer: r for r in CH.apply_changes(reg, CH.distinct_events(ev)).collect()}
    assert got["800000001"].navn == "A2" and got["800000001"].organisasjonsform == "AS"
    assert got["800000002"].navn == "B3"
    assert got["800000003"].navn == "C" and got["800000003"].oppdatert == D(2026, 3, 1)
    assert "800000004" not in got
    assert got["800000005"].organisasjonsform is None and got["800000005"].oppdatert == D(2026, 2, 1)


def test_delete_applied_before_an_older_update_still_wins(spark):
    reg = units(spark, [("800000001", "A", "Gate 1", D(2026, 1, 1))])
    first = CH.distinct_events(events(spark, [(2, "800000001", "delete", D(2026, 3, 1), D(2026, 3, 1), None, None)]))
    later = CH.distinct_events(events(spark, [(1, "800000001", "update", D(2026, 2, 1), D(2026, 3, 2), "A2", "G")]))
    assert CH.apply_changes(reg, first.unionByName(later)).count() == 0


def brute_late(rows, days=7):
    late = set()
    for cid, _, _, changed, pub, _, _ in rows:
        prior = [c for _, _, _, c, p, _, _ in rows if p < pub]
        if prior and changed < max(prior) - dt.timedelta(days=days):
            late.add(cid)
    return late


def test_late_events_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for cid in range(300):
        pub = D(2026, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 24 * 60))
        changed = pub - dt.timedelta(hours=rnd.choice([0, 1, 5, 24 * 3, 24 * 8, 24 * 20]))
        rows.append((cid, f"8000000{cid % 50:02d}", "update", changed, pub, "X", "Gate 1"))
    ev = CH.distinct_events(events(spark, rows).repartition(5))
    got = {r.change_id for r in CH.late_events(ev).collect()}
    assert got == brute_late(rows)
    assert CH.on_time_events(ev).count() + len(got) == 300


def test_address_history_orders_versions(spark):
    reg = units(spark, [("800000001", "A", "Gate 1", D(2026, 1, 1))])
    ev = events(spark, [
        (5, "800000001", "update", D(2026, 1, 1), D(2026, 1, 2), "A", "Gate 2"),
        (3, "800000001", "update", D(2026, 2, 1), D(2026, 2, 2), "A", "Gate 3"),
        (4, "800000001", "delete", D(2026, 2, 1), D(2026, 2, 2), None, None),
    ])
    hist = sorted(CH.address_history(reg, CH.distinct_events(ev)).collect(), key=lambda r: r.version)
    assert [(r.change_type, r.change_id, r.adresse) for r in hist] == [
        ("extract", None, "Gate 1"), ("update", 5, "Gate 2"), ("update", 3, "Gate 3"), ("delete", 4, None)]
    assert hist[0].valid_to == D(2026, 1, 1) and hist[-1].valid_to is None


def test_capability_history_versions_on_flag_change(spark):
    from kartotek.sources.tables import PARTICIPANT_FEED_SCHEMA

    rows = [("100000001", "A", f, None, None, D(2026, 1, d), D(2026, 1, d)) for d, f in
            [(1, "Ja"), (2, "Ja"), (3, "Nei"), (4, None), (5, None), (6, "nei")]]
    rows.append((" 100000001", "A", "Ja", None, None, D(2026, 1, 2), D(2026, 1, 9)))   # same event again
    rows.append(("100000001", "A", "Ja", None, None, None, D(2026, 1, 9)))              # no event time
    feed = spark.createDataFrame(rows, PARTICIPANT_FEED_SCHEMA)
    hist = sorted(CH.capability_history(feed).collect(), key=lambda r: r.version)
    assert [(r.flag, r.valid_from.day) for r in hist] == [("Ja", 1), ("Nei", 3), (None, 4), ("nei", 6)]
