"""Friend-graph operators against brute-force answers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuelens.operators import graph
from venuelens.plans import users


def _random_graph(n: int, edges: int, seed: int):
    rng = random.Random(seed)
    ids = [f"u{i:03d}" for i in range(n)]
    links = {(rng.choice(ids), rng.choice(ids)) for _ in range(edges)}
    return ids, sorted((a, b) for a, b in links if a != b)


def _components(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: min(members) for members in groups.values() for i in members}


def _pagerank(ids, links, damping=0.85):
    index = {v: k for k, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for a, _ in links:
        out[index[a]] += 1
    score = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, (1 - damping) / n) + damping * score[out == 0].sum() / n
        for a, b in links:
            nxt[index[b]] += damping * score[index[a]] / out[index[a]]
        score = nxt
    return dict(zip(ids, score))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    ids, links = _random_graph(60, 45, seed)
    vertices = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame(links, "src string, dst string")
    got = {r.id: r.component for r in graph.connected_components(vertices, edges).collect()}
    assert got == _components(ids, links)


def test_pagerank_matches_power_iteration(spark):
    ids, links = _random_graph(40, 90, 3)
    vertices = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame(links, "src string, dst string")
    got = {r.id: r.score for r in graph.pagerank(vertices, edges).collect()}
    expected = _pagerank(ids, links)
    assert sum(got.values()) == pytest.approx(1.0)
    for v in ids:
        assert got[v] == pytest.approx(expected[v], rel=1e-4)


def test_friend_queries_on_delivered_users(spark, data_dirs):
    data_dir = data_dirs["sf0.001"]
    components = users.friend_components(spark, data_dir)
    ranks = users.friend_influence_rank(spark, data_dir)
    distinct_users = users.reviewer_dedup(spark, data_dir).count()
    assert components.count() == distinct_users == ranks.count()
    assert sum(r.score for r in ranks.collect()) == pytest.approx(1.0)


@pytest.mark.parametrize("method", [graph.connected_components,
                                    graph.connected_components_by_labels])
def test_long_chain_and_isolated_vertices(spark, method):
    ids = [f"v{i:03d}" for i in range(120)]
    order = ids[:]
    random.Random(4).shuffle(order)
    links = [(order[i], order[i + 1]) for i in range(59)]  # one path through 60 vertices
    links += [(ids[100], ids[101]), (ids[101], ids[100]), (ids[102], ids[102])]
    vertices = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame(links, "src string, dst string")
    got = {r.id: r.component for r in method(vertices, edges, max_iterations=200).collect()}
    assert got == _components(ids, [(a, b) for a, b in links if a != b])


@pytest.mark.parametrize("seed", [5, 6])
def test_label_propagation_matches_union_find(spark, seed):
    ids, links = _random_graph(50, 40, seed)
    vertices = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame(links, "src string, dst string")
    got = {r.id: r.component for r in
           graph.connected_components_by_labels(vertices, edges).collect()}
    assert got == _components(ids, links)


def test_links_of_a_hub_are_spread(spark):
    """A star's links are joined in parts, so no task holds all links of its centre."""
    links = spark.createDataFrame([("a", f"v{i}") for i in range(2000)], "src string, dst string")
    smallest = spark.createDataFrame([("a", "a")], "src string, _m string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = graph._with_smallest(links, smallest)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 2000 and max(sizes) < 1000
    labels = graph.connected_components(links.select(F.col("dst").alias("id")), links)
    assert {r["component"] for r in labels.collect()} == {"a"}
