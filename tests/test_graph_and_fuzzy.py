"""Connected components, fuzzy address clusters and name matching against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from kartotek.operators.fuzzy import address_clusters
from kartotek.operators.graph import _star_links, connected_components


def union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups.values():
        first = members[0]
        for m in members[1:]:
            a, b = find(first), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comps.values() for n in c}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for node in range(400):
        for _ in range(rnd.choice([0, 1, 1, 2])):
            rows.append((node, f"g{rnd.randrange(300)}"))
        if rnd.random() < 0.1:
            rows.append((node, None))
    rows += [(n, "hot") for n in range(0, 400, 3)]   # one group holding a third of the nodes
    nodes = sorted({n for n, _ in rows})
    groups = {}
    for n, g in rows:
        if g is not None:
            groups.setdefault(g, []).append(n)
    want = union_find(nodes, groups)
    df = spark.createDataFrame(rows, "node BIGINT, group STRING")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_long_chain_converges(spark):
    rows = [(i, f"c{i}") for i in range(200)] + [(i + 1, f"c{i}") for i in range(200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "node BIGINT, group STRING")).collect()}
    assert set(got.values()) == {0} and len(got) == 201


def test_size_estimates_stay_small_over_many_rounds(spark):
    rows = [(i, f"c{i}") for i in range(200)] + [(i + 1, f"c{i}") for i in range(200)]
    found = connected_components(spark.createDataFrame(rows, "node BIGINT, group STRING"))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 500


def test_links_grow_with_members_and_not_with_single_groups(spark):
    rows = [(i, f"own{i}") for i in range(50)] + [(i, "shared") for i in range(20)] + [(3, None)]
    links = _star_links(spark.createDataFrame(rows, "v BIGINT, g STRING")).collect()
    assert sorted((r.a, r.b) for r in links) == [(0, i) for i in range(1, 20)]


def one_deletion_match(a, b):
    if a == b:
        return True
    va = {a} | {a[:i] + a[i + 1:] for i in range(len(a))}
    vb = {b} | {b[:i] + b[i + 1:] for i in range(len(b))}
    return bool(va & vb - {""})


# Addresses below are made up for the tests.
ADDRESSES = [
    (1, "Storgata 10", 150), (2, "Storgaten 10B", 150), (3, "Storgt. 10", 150), (4, "c/o ACME AS Storgata 10", 150),
    (5, "Storgata 11", 150), (6, "Storgata 10", 151), (7, "Stor gata 10", 150), (8, "Storgatta 10", 150),
    (19, "Storgatte 10", 150),
    (9, "Heimveien 4", 1300), (10, "Heimvegen 4", 1300), (11, "Heimvn. 4", 1300), (12, "Hiemveien 4", 1300),
    (13, "Postboks 12", 1300), (14, "Postboks 12", 1300), (15, "Bo 1", 1300), (16, "Bø 1", 1300),
    (17, "Sol allé 3, Nordby 3, Sørby 3", 200), (18, "Sol alle 3", 200),
    (20, "Pb. 12", 1300), (21, "Boks 12", 1300),
    (30, "Bygg A, Storgata 10", 150), (31, "Bygg A, Storgt. 10", 150), (32, "Bygg A, Lillegata 10", 150),
    (33, "c/o KARI NES STORGATA 5B", 160), (34, "c/o OLA VIK LILLEGATA 5B", 160), (35, "A 7", 160), (36, "B 7", 160),
    (37, "Sol alle 3, Nordby 3, Sørby 3", 200),
]


def test_address_normalisation(spark):
    df = spark.createDataFrame([(i, a, p, "X") for i, a, p in ADDRESSES], "identifier BIGINT, adresse STRING, postnummer INT, poststed STRING")
    got = {r.identifier: r for r in address_clusters(df).collect()}
    assert got[1].street_key == got[3].street_key == got[4].street_key == got[7].street_key == "storgate"
    assert got[2].street_key == "storgate" and got[2].house_numbers == "10"
    assert got[9].street_key == got[10].street_key == got[11].street_key == "heimvei"
    assert got[18].street_key == "solalle" and got[17].street_key == got[37].street_key == "solallenordbysørby"
    assert got[13].street_key == got[20].street_key == got[21].street_key == "postboks"
    # brute force: same postal code and house number, street keys within one deletion each
    rows = list(got.values())
    groups = {}
    for a, b in itertools.combinations(rows, 2):
        if a.postnummer == b.postnummer and a.house_numbers == b.house_numbers \
                and one_deletion_match(a.street_key, b.street_key):
            groups[(a.identifier, b.identifier)] = [a.identifier, b.identifier]
    want = union_find([r.identifier for r in rows], groups)
    assert {r.identifier: r.cluster_id for r in rows} == want
    # "storgatta" is two edits from "storgate" but one from "storgatte", which links both.
    assert got[8].cluster_id == 1 and got[12].cluster_id == 9 and got[5].cluster_id == 5 and got[6].cluster_id == 6
    # The same rule holds for short names, and every part of an address counts.
    assert got[15].cluster_id == got[16].cluster_id == 15
    assert [got[i].cluster_id for i in (30, 31, 32, 33, 34, 35, 36)] == [30, 30, 32, 33, 34, 35, 36]


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_a_whole_group_becomes_one_node_in_the_first_round(spark):
    from kartotek.operators.graph import _new_names

    links = spark.createDataFrame([(1, b) for b in range(2, 300)], "a BIGINT, b BIGINT")
    assert {x.name for x in _new_names(links, 0).collect()} == {1}
