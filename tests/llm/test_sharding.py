"""Shuffled shards: permutation, laws of the shards, and reproducibility."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmart.llm import queries, sharding


@pytest.mark.parametrize("n", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_and_its_inverse(n):
    places = sharding.shuffled_places(np.arange(n), n, 5)
    assert sorted(places) == list(range(n))
    assert (sharding.row_numbers(places, n, 5) == np.arange(n)).all()
    if n >= 1000:
        assert (places != sharding.shuffled_places(np.arange(n), n, 6)).mean() > 0.9
        assert abs(np.corrcoef(np.arange(n), places)[0, 1]) < 0.1
        assert (np.concatenate([sharding.rows_of(k, n, 7, 5) for k in range(7)]) != np.arange(n)).mean() > 0.9


def documents(spark):
    rows = [(k, f"text {k % 40}" if k % 3 else "same") for k in range(500)] + [(None, None), (None, ""), (7, "text é"), (7, "text é")]
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], "doc_id long, text string, shard string, number string, _at string")


def test_every_document_gets_a_slot(spark, tmp_path, monkeypatch):
    documents(spark).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(sharding, "RANGE", 60)
    rows = queries.document_shards(spark, str(tmp_path)).collect()
    texts = {(r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in documents(spark).collect()}
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == texts and len(rows) == 504
    slots = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(16)}
    assert all(s == list(range(len(s))) and len(s) in (31, 32) for s in slots.values())
    for r in rows:
        assert sharding.rows_of(r.shard, 504, 16, 13)[r.slot] == r.number


def test_shards_do_not_depend_on_partitions_and_are_written_in_order(spark, tmp_path, monkeypatch):
    order = [F.col("doc_id"), F.col("text")]
    key = lambda rows: sorted(((r.doc_id or -1, r.text or "", r.shard, r.slot) for r in rows))
    first = sharding.shuffled_shards(documents(spark).drop("_at"), order, 3, 1)
    monkeypatch.setattr(sharding, "RANGE", 40)
    again = sharding.shuffled_shards(documents(spark).drop("_at").repartition(9, "text"), order, 3, 1)
    assert key(first.collect()) == key(again.collect())
    sharding.write_shards(first, f"{tmp_path}/shards")
    for k in range(3):
        slots = [r.slot for r in spark.read.parquet(f"{tmp_path}/shards/shard={k}").collect()]
        assert slots == sorted(slots) and len(slots) == 168
    assert sharding.shuffled_shards(documents(spark).limit(0), order).count() == 0
