"""Friend graph: degrees, components and PageRank against direct computations."""

import numpy as np
import pytest

from civitas.operators.graph import _numbered
from civitas.plans.users import friend_components, friend_degree, friend_influence_rank
from civitas.sources import tables
from tests.oracle import data_dir

USER_DDL = "user_id string, friends array<string>"
# Made-up users: a chain, a repeated record, self-references, unknown ids, 'None', a NULL list.
USERS = [
    ("e", ["d"]), ("d", ["c", "c", None]), ("c", ["b"]), ("b", ["a", "b"]), ("a", []),
    ("a", []), ("x", ["None", "ghost"]), ("y", None), ("z", ["x"]), ("w", ["z", "x"]),
]


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USERS, USER_DDL)


def test_friend_degree(users):
    got = {r.user_id: (r.friends_listed, r.known_friends, r.mutual_friends) for r in friend_degree(users).collect()}
    assert got == {"e": (1, 1, 0), "d": (1, 1, 0), "c": (1, 1, 0), "b": (1, 1, 0), "a": (0, 0, 0),
                   "x": (2, 0, 0), "y": (0, 0, 0), "z": (1, 1, 0), "w": (2, 2, 0)}


def test_mutual_friends(spark):
    df = spark.createDataFrame([("p", ["q", "r"]), ("q", ["p"]), ("r", ["p", "q"])], USER_DDL)
    got = {r.user_id: r.mutual_friends for r in friend_degree(df).collect()}
    assert got == {"p": 2, "q": 1, "r": 1}


def test_components_on_a_chain(users):
    got = {r.user_id: (r.component_id, r.component_size) for r in friend_components(users).collect()}
    assert got == {"a": ("a", 5), "b": ("a", 5), "c": ("a", 5), "d": ("a", 5), "e": ("a", 5),
                   "w": ("w", 3), "x": ("w", 3), "z": ("w", 3), "y": ("y", 1)}


def _edges(rows):
    ids = {u for u, _ in rows}
    return ids, {(u, f) for u, fs in rows for f in (fs or []) if f is not None and f != u and f in ids}


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def _pagerank(ids, edges):
    ids = sorted(ids)
    idx = {x: i for i, x in enumerate(ids)}
    n = len(ids)
    out = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
    s = np.full(n, 1.0 / n)
    while True:
        nxt = np.full(n, 0.15 / n) + 0.85 * sum(s[idx[x]] for x in ids if x not in out) / n
        for a, bs in out.items():
            for b in bs:
                nxt[idx[b]] += 0.85 * s[idx[a]] / len(bs)
        change = np.abs(nxt - s).sum()
        s = nxt
        if change < 1e-10:
            return {x: s[idx[x]] for x in ids}


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_components_and_pagerank_match_direct_computation(spark, data):
    records = tables.read_table(spark, data_dir(data), tables.REVIEWER_RECORDS)
    rows = [(r.user_id, r.friends) for r in records.select("user_id", "friends").collect()]
    ids, edges = _edges(rows)
    roots = _union_find(ids, edges)
    got = {r.user_id: r.component_id for r in friend_components(records).collect()}
    assert got == roots
    scores = {r.user_id: r.score for r in friend_influence_rank(records).collect()}
    expected = _pagerank(ids, edges)
    assert scores.keys() == expected.keys()
    assert max(abs(scores[k] - expected[k]) for k in ids) < 1e-9
    assert sum(scores.values()) == pytest.approx(1.0)


def test_pagerank_small_graph(users):
    scores = {r.user_id: r.score for r in friend_influence_rank(users).collect()}
    ids, edges = _edges(USERS)
    expected = _pagerank(ids, edges)
    assert max(abs(scores[k] - expected[k]) for k in ids) < 1e-9


def test_iterations_use_numbers_for_ids(spark):
    vertices = spark.createDataFrame([("a",), ("b",), ("c",), ("b",)], "id string")
    ids, edges = _numbered(vertices, spark.createDataFrame([("a", "b"), ("c", "a")], "src string, dst string"))
    names = {r.n: r.id for r in ids.collect()}
    assert dict(edges.dtypes) == {"src": "bigint", "dst": "bigint"} and sorted(names.values()) == ["a", "b", "c"]
    assert sorted((names[r.src], names[r.dst]) for r in edges.collect()) == [("a", "b"), ("c", "a")]
