"""Exact clusters and codes of vectors, against plain versions.  All vectors are made up."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from venuelens.llm.vector_clusters import (cluster_vectors, clustered_vectors, dot_products, from_planes, to_planes)
from venuelens.llm.vector_codes import compress_vectors, restore_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, planes int, code int"


def made_up_vectors(rows: int, size: int = 64) -> list[tuple]:
    rng = np.random.default_rng(4)
    vectors = rng.normal(scale=0.2, size=(rows, size)).astype(np.float32)
    vectors[20:20 + rows // 3] = vectors[3]  # a large group of copies
    vectors[5] *= 900
    odd = [None, [], [1.0] * 3, [1.0] * (size - 1) + [None], [float("nan")] * size, [float("-inf")] + [1.0] * (size - 1)]
    table = [(i * 3, [float(x) for x in v], None if i % 7 == 0 else i % 4, "", 1, 1) for i, v in enumerate(vectors)]
    return table + table[:2] + [(90_000 + i, v, 1, "", 1, 1) for i, v in enumerate(odd)]


def whole(rows: list[tuple], size: int = 64) -> tuple[np.ndarray, np.ndarray]:
    kept = [r for r in rows if r[1] and len(r[1]) == size and None not in r[1] and np.isfinite(r[1]).all()]
    values = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 256).astype(np.int64)
    return np.array([r[0] for r in kept]), values.reshape(-1, size)


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    away = ((x[:, None] - centres[None]) ** 2).sum(-1)
    return away.argmin(1), away.min(1)


def averaged(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    entry, _ = nearest(x, centres)
    return np.array([x[entry == i].sum(0) // (entry == i).sum() if (entry == i).any() else old
                     for i, old in enumerate(centres)])


def test_planes_keep_numbers_and_products():
    x = np.random.default_rng(0).integers(-300, 300, (50, 64))
    planes = to_planes(x, 10)
    assert (from_planes(planes) == x).all()
    assert (dot_products(planes, planes[:7]) == x @ x[:7].T).all()


def test_clusters_match_plain_averaging(spark):
    rows = made_up_vectors(900)
    found, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=12, rounds=4)
    ids, x = whole(rows)
    drawn = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centres = x[drawn[:12]]
    for _ in range(4):
        centres = averaged(x, centres)
    assert (centroids == centres).all()
    assert sorted(map(tuple, found.collect())) == sorted(
        (int(i), int(c), int(d)) for i, c, d in zip(ids, *nearest(x, centres)))


@pytest.mark.parametrize("parts, entries, rounds", [(16, 64, 2), (4, 300, 4), (8, 1, 1)])
def test_codes_match_plain_averaging(spark, parts, entries, rounds):
    rows = made_up_vectors(900)
    found, codebooks = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts, entries, rounds)
    ids, x = whole(rows)
    order = np.argsort(ids, kind="stable")
    codes, errors = [], 0
    for p, part in enumerate(np.split(x, parts, axis=1)):
        book = part[order[:entries]]
        for _ in range(rounds):
            book = averaged(part, book)
        assert (codebooks[p] == book).all()
        code, error = nearest(part, book)
        codes.append(code)
        errors = errors + error
    codes = np.stack(codes, 1).astype("u1" if entries <= 256 else "<u2")
    expected = sorted((int(i), c.tobytes(), int(e)) for i, c, e in zip(ids, codes, errors))
    assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in found.collect()) == expected

    if parts == 16:
        restored = {r["vec_id"]: np.array(r["embedding"]) for r in restore_vectors(found, codebooks).collect()}
        for i, error in ((int(ids[40]), errors[40]), (int(ids[60]), errors[60])):
            own = x[list(ids).index(i)]
            assert ((np.floor(restored[i] * 256) - own) ** 2).sum() == error


def test_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(2, [0.5] * 64, None), (None, [0.5] * 64, 1), (1, [0.5] * 64, 1)],
                                  "vec_id long, embedding array<double>, label int")
    found, centroids = cluster_vectors(table)
    assert len(centroids) == 3 and {(r["cluster"], r["distance"]) for r in found.collect()} == {(0, 0)}
    codes, codebooks = compress_vectors(table)
    assert codebooks.shape == (16, 3, 4) and {(bytes(r["code"]), r["error"]) for r in codes.collect()} == {(bytes(16), 0)}
    for nothing in (table.where("false"), table.selectExpr("vec_id", "label", "cast(null as array<double>) embedding")):
        assert cluster_vectors(nothing)[0].collect() == []
        assert compress_vectors(nothing)[0].collect() == []


def test_numbers_too_large_for_exact_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [1e30] * 64, 1)], "vec_id long, embedding array<double>, label int")
    for work in (cluster_vectors, compress_vectors):
        with pytest.raises(ValueError, match="too large"):
            work(table)


def test_delivered_vectors_get_their_sums_and_digests(spark, data_dirs):
    for name in ("sf0.001", "odd"):
        delivered = spark.read.parquet(os.path.join(data_dirs[name], "embeddings.parquet"))
        ids, x = whole([(r["vec_id"], r["embedding"], r["label"]) for r in delivered.collect()])
        labels = {r["vec_id"]: r["label"] for r in delivered.collect()}
        rows = clustered_vectors(spark, data_dirs[name]).collect()
        assert sorted(r["vec_id"] for r in rows) == sorted(ids)
        assert {r["inertia"] for r in rows} == {sum(r["distance"] for r in rows)}
        own = rows[0]["cluster"]
        assert rows[0]["cluster_inertia"] == sum(r["distance"] for r in rows if r["cluster"] == own)
        assert len({(r["cluster"], r["centroid_sha256"]) for r in rows}) == len({r["cluster"] for r in rows})

        rows = vector_codes(spark, data_dirs[name]).collect()
        assert sorted(r["vec_id"] for r in rows) == sorted(ids)
        by_label: dict = {}
        for r in rows:
            by_label[labels[r["vec_id"]]] = by_label.get(labels[r["vec_id"]], 0) + r["error"]
        assert all(r["label_error"] == by_label[labels[r["vec_id"]]] for r in rows)
        order, books = np.argsort(ids), []
        for part in np.split(x, 16, axis=1):
            books.append(averaged(part, averaged(part, part[order[:64]])))
        digest = hashlib.sha256(",".join(map(str, np.stack(books).ravel())).encode()).hexdigest()
        assert {r["codebooks_sha256"] for r in rows} == {digest}
        first = x[list(ids).index(rows[0]["vec_id"])]
        expected = [nearest(part[None], book)[0][0] for part, book in zip(np.split(first, 16), books)]
        assert rows[0]["code"] == bytes(int(e) for e in expected).hex()
