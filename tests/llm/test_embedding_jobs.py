"""Hard negatives and whitening against brute force, on small tables that hold odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmart.llm import hard_negatives, queries, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, id string, row string, at int"


def mined(ids, labels, vectors, anchors, positives=5, negatives=10):
    """All hard negatives by comparing every anchor with every row."""
    out = []
    for a in anchors:
        scores = [int(s) for s in vectors.astype(object) @ vectors[a].astype(object)]
        order = sorted((k for k in range(len(ids)) if ids[k] != ids[a]), key=lambda k: (-scores[k], ids[k]))
        for p in [k for k in order if labels[k] == labels[a]][:positives]:
            window = [k for k in order if labels[k] != labels[a] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            out += [(ids[a], ids[p], rank, ids[k], scores[p], scores[k]) for rank, k in enumerate(window[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("small,scale", [(False, 1), (True, 1), (True, 1 << 22)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, small, scale):
    if small:  # many blocks, rounds and groups of dimensions
        for name, value in (("ITEMS", 30), ("ANCHORS", 7), ("BATCH", 3), ("DIMENSIONS", 2), ("GROWTH", 4)):
            monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 7)) * 20 + rng.normal(size=(5, 7))[rng.integers(0, 5, 300)] * 30).astype(np.int64) * scale
    vectors[100:190] = vectors[100]  # a third of all rows are copies
    vectors[5] = 0
    if scale > 1:
        vectors += rng.integers(0, 9, vectors.shape)  # scores that a double can't hold
    labels = rng.integers(0, 3, 300)
    labels[20] = 9  # no other row of its label
    rows = spark.createDataFrame([(k, int(label), v) for k, (label, v) in enumerate(zip(labels, vectors.tolist()))], "id long, label long, vector array<long>")
    got = hard_negatives.hard_negatives(rows.unionByName(rows.limit(0)), F.col("id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == mined(range(300), labels, vectors, range(0, 300, 5))


def test_hard_negatives_with_repeated_ids_other_sizes_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 1, [9, 1]), (1, 2, [8, 1]), (2, 1, [10, 0]), (3, 2, [8, 0]), (3, 2, [8, 0]), (4, 2, [8, 0, 0])],
                                 "id long, label long, vector array<long>")
    got = hard_negatives.hard_negatives(rows, F.col("id") == 1).collect()
    # The first row meets 2 as its positive and both rows with id 3; the second has both as positives and 2 above them.
    assert sorted(map(tuple, got)) == [(1, 2, 1, 3, 90, 72), (1, 2, 2, 3, 90, 72)]
    assert hard_negatives.hard_negatives(rows.limit(0), F.col("id") == 1).count() == 0


def stored_vectors(spark, path, vectors):
    labels = [k % 10 for k in range(len(vectors))]
    rows = [(k, [float(x) for x in v], label, "x", "y", 1) for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows += [(1000 + k, v, 1, "x", "y", 1) for k, v in enumerate(odd)] + [(1100, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/embeddings.parquet")


def test_jobs_over_stored_embeddings(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(420, 12)) * np.linspace(3, 0.5, 12)).astype(np.float32)
    stored_vectors(spark, tmp_path, vectors)
    grid = np.floor(vectors.astype(float) * 256).astype(np.int64)
    labels = [(k % 10 + 1) % 10 if k % 7 == 0 else k % 10 for k in range(420)]
    assert sorted(map(tuple, queries.negatives(spark, str(tmp_path)).collect())) == mined(range(420), labels, grid, range(0, 420, 100))

    rows = queries.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").toPandas()
    grid = np.floor(vectors.astype(float) * 64).astype(np.int64)
    centred = grid - grid.mean(0)
    values, turn = np.linalg.eigh(centred.T @ centred / 420)
    expected = centred @ turn[:, ::-1] / np.sqrt(values[::-1])
    got = rows.whitened.to_numpy().reshape(420, 12)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(got.T @ got / 420, np.eye(12), atol=1e-9) and rows.identity_error.max() < 1e-9
    assert np.allclose(rows.explained[:12], values[::-1] / values.sum())
    assert (rows.deviation.to_numpy()[::12] == ((420 * grid - grid.sum(0)) ** 2).sum(1)).all()


def test_filter_finds_leading_components_without_the_whole_space():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    values = np.concatenate([[900.0, 300.0], np.linspace(60, 20, 198)])
    covariance, widths = turn * values @ turn.T, []

    def times(block):
        widths.append(block.shape[1])
        return covariance @ block
    components, found = whitening.leading_components(times, 200, 10)
    assert max(widths) == 10 + whitening.EXTRA
    assert np.allclose(found, values[:10], rtol=1e-12) and np.allclose(np.abs(components.T @ turn[:, :10]), np.eye(10), atol=1e-9)


def test_whitening_of_flat_equal_and_missing_vectors(spark):
    vectors = [[1.0, 2.0, 5.0], [3.0, 6.0, 5.0], [5.0, 10.0, 5.0], [7.0, 7.0], None]
    rows = spark.createDataFrame([(v, "a", "b") for v in vectors], "vector array<double>, whitened string, at string")
    model = whitening.fit_whitening(rows)
    assert len(model.variances) == 1  # all of them lie on one line
    got = [r.whitened for r in whitening.whiten(rows, model).orderBy(F.col("vector")[0]).collect()]
    assert got[0] is None and got[4] is None and np.allclose(np.abs(got[1:4]).ravel(), [1.5 ** 0.5, 0, 1.5 ** 0.5])
    assert whitening.fit_whitening(rows.where("vector is null")) is None
    assert whitening.fit_whitening(rows.limit(1).union(rows.limit(1))) is None
