"""Vector operators against brute force."""

import numpy as np
import pytest

from jobmart.llm import product_search, vector_duplicates
from jobmart.llm.vectors import usable

SCHEMA = "vec_id long, embedding array<float>, label int, id string, part string"


@pytest.mark.parametrize("small", [False, True])
def test_top_products_equal_brute_force(spark, monkeypatch, small):
    if small:  # many buckets and blocks, and pruning by coordinates wherever it applies
        for name, value in (("ITEMS", 90), ("QUERIES", 16), ("BUCKET", 20), ("BY_COORDINATE", 0.05)):
            monkeypatch.setattr(product_search, name, value)
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(400, 6)) * rng.choice([1, 5, 60], (400, 1))).astype(int)
    vectors[50:90] = vectors[50]  # many ties
    vectors[7] = 0
    items = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())] + [(900, [1, 2])], "id long, vector array<long>")
    rows = product_search.top_products(items.where("id % 10 = 0 or id in (7, 900)"), items, 15).orderBy("query_id", "rank").collect()
    for query in [7, *range(0, 400, 10)]:
        scores = vectors @ vectors[query]
        best = sorted((-scores[k], k) for k in range(400) if k != query)[:15]
        assert [(r.rank, r.item_id, r.score) for r in rows if r.query_id == query] == [(n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert not [r for r in rows if r.query_id == 900]  # nothing else has its size


@pytest.mark.parametrize("by_coordinate", [0.6, -2.0])
def test_top_products_beyond_the_digits_of_a_double(spark, monkeypatch, by_coordinate):
    monkeypatch.setattr(product_search, "BY_COORDINATE", by_coordinate)
    monkeypatch.setattr(product_search, "BUCKET", 7)
    big = (1 << 31) - 1
    vectors = [[big - k % 5, big - k // 5] for k in range(40)]
    items = spark.createDataFrame(list(enumerate(vectors)) + [(3, [big, big])], "id long, vector array<long>")  # one id twice
    rows = product_search.top_products(items.where("id = 0"), items, 12).orderBy("rank").collect()
    scores = sorted((-sum(a * b for a, b in zip(vectors[0], v)), k) for k, v in [*enumerate(vectors), (3, [big, big])] if k)
    assert [(r.score, r.item_id) for r in rows] == [(-s, k) for s, k in scores[:12]]


@pytest.mark.parametrize("small", [False, True])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, small):
    if small:  # several levels of intervals
        for name, value in (("INTERVAL", 20), ("FANOUT", 3), ("LEAF", 4)):
            monkeypatch.setattr(vector_duplicates, name, value)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 8))
    vectors = centres[rng.integers(0, 30, 260)] + rng.normal(size=(260, 8)) * 0.22
    vectors[20:60] = vectors[20]
    vectors = vectors.astype(np.float32)
    labels = [int(x) for x in rng.integers(0, 2, 260)]
    labels[20:60] = [1] * 40
    rows = [(k, v, label, "x", "y") for k, (v, label) in enumerate(zip(vectors.tolist(), labels))]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7, vectors[20].tolist()[:7]]
    rows += [(500 + k, v, 1, "x", "y") for k, v in enumerate(odd)] + [(600, vectors[20].tolist(), None, "x", "y")]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    group = np.arange(260)
    while (group != (new := np.array([group[row].min() for row in linked]))).any():
        group = new
    expected = {k: (int(linked[k].sum()) - 1, int(group[k]), bool(group[k] == k)) for k in range(260)}
    assert got == expected | {k: (0, k, True) for k in [*range(500, 507), 600]}


def test_empty_tables_and_unusable_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_duplicates.similar_vectors(none).count() == 0
    items = none.where(usable("embedding")).selectExpr("vec_id as id", "cast(embedding as array<long>) as vector")
    assert product_search.top_products(items, items).count() == 0
