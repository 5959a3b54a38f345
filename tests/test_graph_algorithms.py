"""Graph jobs against brute-force answers on a small generated graph.

The graph (made up for the test) has communities, a hub listed by most
users, one-way links, repeated and self ids, an empty list, a malformed
line and a later delivery that replaces an earlier list.
"""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from kinship.operators import graph as measures
from kinship.plans import graph
from tests.conftest import LINE_SCHEMA, PAIR_SCHEMA, write_tables


def make_lists(seed=7, n=120):
    rnd = random.Random(seed)
    lists = {}
    for u in range(n):
        comm = u // 12
        pool = [v for v in range(comm * 12, comm * 12 + 12) if v != u]
        friends = rnd.sample(pool, rnd.randint(2, 8))
        if rnd.random() < 0.6:
            friends.append(0)          # the hub
        if rnd.random() < 0.1:
            friends.append(rnd.randrange(n))
        if rnd.random() < 0.05:
            friends.append(u)          # own id
        if rnd.random() < 0.05:
            friends.append(friends[0])  # repeat
        lists[str(u)] = [str(f) for f in friends]
    lists["0"] = [str(v) for v in range(1, n, 2)]
    lists["200"] = []
    lists["201"] = ["202"]
    lists["202"] = ["203"]
    lists["203"] = ["201"]
    lists["300"] = ["301"]
    lists["400"] = ["1", "2", "3", "4", "5", "6"]
    lists["401"] = ["1", "2", "3", "4", "5", "7"]
    lists["402"] = ["1", "2", "3", "8", "9", "10"]
    return lists


LISTS = make_lists()


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    t0 = dt.datetime(2024, 1, 1)
    rows, i = [], 0
    for u, fs in LISTS.items():
        rows.append((i, "batch-1", i + 1, t0, f"{u}\t" + ",".join(fs)))
        i += 1
    # Stale earlier version of user 5 in an older file, and a malformed line.
    rows.append((i, "batch-0", 1, t0 - dt.timedelta(days=1), "5\t1,2,3,4,6,7"))
    rows.append((i + 1, "batch-1", i + 1, t0, "7\t1\textra"))
    pairs = [(k, a, b, t0) for k, (a, b) in enumerate(
        [("1", "5"), ("5", "1"), ("201", "203"), ("203", "201"), ("200", "1"), ("1", "1"),
         ("300", "1"), ("1", "300"), ("13", "90")])]
    folder = str(tmp_path_factory.mktemp("graph"))
    return write_tables(spark, folder, friend_lists=(rows, LINE_SCHEMA),
                        pair_requests=(pairs, PAIR_SCHEMA))


def edges():
    return {(u, f) for u, fs in LISTS.items() for f in fs if f != u}


def nbrs():
    out = defaultdict(set)
    for u, f in edges():
        out[u].add(f)
    return out


def links():
    out = defaultdict(set)
    for u, f in edges():
        out[u].add(f)
        out[f].add(u)
    return out


def test_recommendations(spark, base):
    adj = nbrs()
    want = {}
    for u, fs in adj.items():
        counts = defaultdict(int)
        for x in fs:
            for c in adj.get(x, ()):
                if c != u and c not in fs:
                    counts[c] += 1
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for rank, (c, m) in enumerate(best, 1):
            want[(u, rank)] = (c, m)
    got = {(r["user_id"], r["rank"]): (r["candidate"], r["n_mutual"])
           for r in graph.friend_recommendations(spark, base).collect()}
    assert got == want


def test_mutual_counts_with_shared_copies_of_lists(spark, monkeypatch):
    """Popular users, whose lists are copied, count as others do; so do friends without a list."""
    monkeypatch.setattr(measures, "SHARE", 7)
    lists = {"hub": [f"u{i}" for i in range(60)], "empty": []}
    lists |= {f"u{i}": ["hub", "gone", "empty", *(f"u{(i + k) % 60}" for k in (1, 2, 5))] for i in range(60)}
    found = {(r.user_id, r.friend_id): r.n_mutual for r in measures.mutual_counts(
        spark.createDataFrame(list(lists.items()), "user_id string, nbrs array<string>")).collect()}
    assert found == {(u, f): len({*friends} & {*lists.get(f, [])}) for u, friends in lists.items() for f in friends}


@pytest.mark.parametrize("job", ["triangle_counts", "clustering_coefficient"])
def test_triangles_carry_numbers_instead_of_ids(spark, base, job):
    from kinship.plans import graph

    plan = getattr(graph, job)(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" in plan and "friend_id" not in plan
