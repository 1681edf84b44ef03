"""Every query that has SQL stating its result beside it matches DuckDB on the same tables.

A query function ``name`` in a plan or streaming module is paired with the
module constant ``NAME_SQL``.  Both run over the smallest scale and over the
table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same, duck

MODULES = [
    "kartotek.plans.participants",
    "kartotek.plans.registry",
    "kartotek.plans.directory",
    "kartotek.plans.documents",
    "kartotek.plans.search",
    "kartotek.plans.changes",
    "kartotek.plans.estimates",
    "kartotek.plans.groups",
    "kartotek.plans.history",
    "kartotek.plans.lookups",
    "kartotek.streaming.feed",
    "kartotek.streaming.registry",
    "kartotek.streaming.replies",
    "kartotek.streaming.searches",
    "kartotek.streaming.directory",
]


def pairs() -> list[tuple[str, str]]:
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, fn, None)):
                    out.append((mod_name, fn))
    return out


PAIRS = pairs()


def test_pairs_found():
    assert len(PAIRS) >= 60


@pytest.fixture(scope="module")
def cons(small_dir, odd_dir):
    return {"small": (small_dir, duck(small_dir)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("mod_name,fn", PAIRS, ids=[f for _, f in PAIRS])
def test_query_matches_sql(spark, cons, which, mod_name, fn):
    data_dir, con = cons[which]
    mod = importlib.import_module(mod_name)
    df = getattr(mod, fn)(spark, data_dir)
    assert_same(df, con, getattr(mod, fn.upper() + "_SQL"))
