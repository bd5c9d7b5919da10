"""The stages from raw documents to packed sequences, on small tables with repeated, missing and odd ids."""

import os
import random

import pytest

import corpus_pipeline

WORDS = {"en": "the and of to in is that for with on as are this be from", "pt": "que não uma para com os mais por como dos ao ele das seu sua"}


def text(rng, lang, good):
    words = [rng.choice(WORDS[lang].split()) + rng.choice(["", "", "ing" if lang == "en" else "ção"]) for _ in range(60)]
    sentence = " ".join(words).capitalize() + "."
    return sentence if good else "$$$ !!! CLICK 1234 >>> " * 20 + sentence[:40]


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(1)
    rows = [(k, text(rng, "pt" if k % 3 else "en", k % 5 > 0), "pt" if k % 3 else "en") for k in range(200)]
    labels = [(k, int(k % 5 > 0), 0) for k in range(200)]
    good, bad = text(rng, "en", True), text(rng, "en", False)
    rows += [(None, good, "en"), (None, good, "en"), (None, bad, None), (1000, good + " more", "en"), (1001, "123 456", None), (1001, text(rng, "en", True), "en"),
             (1002, None, None), (1003, "", None)]
    spark.createDataFrame([(*r, "made up", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), good, bad


def test_stages_judge_each_row_by_itself(spark, folder):
    path, good, bad = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = corpus_pipeline.known_language(spark, docs, path)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 1001").count() == 1 and kept.where("doc_id > 1001").count() == 0 and kept.where("doc_id is null").count() == 3
    kept = corpus_pipeline.good_quality(spark, docs, path)
    left = [r.text for r in kept.where("doc_id is null").collect()]
    assert left == [good, good] and kept.columns == docs.columns
    assert {r.doc_id for r in kept.where("doc_id < 200").collect()} == {k for k in range(200) if k % 5}
    kept = corpus_pipeline.one_of_each(spark, docs, path)
    assert len([r for r in kept.collect() if (r.text or "").startswith(good)]) == 1  # of two rows without id and one with


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabulary files")
def test_pipeline_packs_what_the_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder[0]).collect()
    assert 150 < len({p.doc_id for p in pieces}) < 170
    for sequence in {p.sequence_id for p in pieces}:
        there = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert all(a + n == b for (a, n), (b, _) in zip(there, there[1:])) and there[0][0] == 0 and sum(n for _, n in there) <= 1024
