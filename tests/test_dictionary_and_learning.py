"""Catch-up, dictionary changes, new terms, next skills and the classifier backtest, against plain versions."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from jobmart.plans import models
from jobmart.plans.common import table
from tests.test_candidates_reviews import level


def best_skills(profiles, postings, k):
    """Every profile against every posting."""
    rows = set()
    for perfil_id, skills, own in profiles:
        mine, gains, opened = {s for s in skills or [] if s}, Counter(), 0
        for wanted, other in postings:
            wanted = {s for s in wanted or [] if s}
            if wanted and (not level(own) or not level(other) or level(own) == level(other)):
                lacking = wanted - mine
                opened += not lacking
                if len(lacking) == 1:
                    gains[min(lacking)] += 1
        rows |= {(perfil_id, s, n, opened) for s, n in sorted(gains.items(), key=lambda g: (-g[1], g[0]))[:k]}
    return rows


def test_backtest_learns_from_earlier_reviews_only(spark):
    """One title word decides each label among many words that don't."""
    rng, cut = random.Random(3), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    noise = lambda n: " ".join(f"word{rng.randrange(600)}" for _ in range(n))
    rows = []
    for n in range(400):
        label, early = n % 4, n < 240
        when = cut + dt.timedelta(days=-3 if early else 3)
        rows.append((f"v{n}", f"{noise(3)} sign{label} {noise(2)}", noise(120), label, 1, when, dt.datetime(2025, 12, 1)))
    rows += [("v0", "again", "x", 1, 1, cut, dt.datetime(2025, 12, 1)), ("new", "t", "x", None, 1, cut, dt.datetime(2025, 12, 1)), ("unseen", None, None, 1, None, cut, None)]
    versions = spark.createDataFrame(rows, "vaga_id string, titulo string, descricao_limpa string, nivel_revisado tinyint, nivel tinyint, "
                                           "reviewed_at timestamp, data_processamento timestamp_ntz")
    got = {r.rotulo: r for r in models.backtest(versions, "nivel_revisado", "nivel", cut).collect()}
    assert {k: (r.avaliadas, r.acertos_regra) for k, r in got.items()} == {str(k): (40, 40 * (k == 1)) for k in range(4)}
    assert sum(r.acertos_modelo for r in got.values()) >= 0.9 * 160
    untrained = models.backtest(versions.where(F.col("reviewed_at") >= cut), "nivel_revisado", "nivel", cut).collect()
    assert len(untrained) == 4 and {r.acertos_modelo for r in untrained} == {None}


def test_backtest_over_stored_reviews(spark, sf001):
    found = defaultdict(int)
    for r in models.classifier_backtest(spark, sf001).collect():
        assert 0 <= r.acertos_modelo <= r.avaliadas and 0 <= r.acertos_regra <= r.avaliadas
        found[r.alvo] += r.avaliadas
    assert set(found) == {"nivel", "area"} and min(found.values()) > 0
