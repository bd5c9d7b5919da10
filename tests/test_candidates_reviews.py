"""Profile matching and reviewed versions against brute force."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobmart.operators import reviews
from jobmart.schemas import POSTING_REVIEWS_DDL


def level(value):
    return float(value) if value is not None and str(value) in "12345" else 0


def assert_best(rows, profiles, postings, k):
    """Each profile has k rows, none worse than its k-th best, all with exact values."""
    got = defaultdict(dict)
    for r in rows:
        assert r.vaga_id not in got[r.perfil_id]
        got[r.perfil_id][r.vaga_id] = (r.skills_comuns, r.pontuacao)
    for perfil_id, skills, own in profiles:
        mine = {s for s in skills or [] if s}
        fits = {v: (len(mine & set(s)), len(mine & set(s)) / len(mine | {x for x in s if x})) for v, s, other in postings
                if s and mine & {x for x in s if x} and (not level(own) or not level(other) or level(own) == level(other))}
        best = sorted((score for _, score in fits.values()), reverse=True)[:k]
        found = got.pop(perfil_id, {})
        assert all(fits[v] == pytest.approx(value) for v, value in found.items())
        assert sorted((score for _, score in found.values()), reverse=True) == pytest.approx(best)
    assert not got


def test_reviewed_versions_with_late_rows_and_a_hot_posting(spark):
    start = dt.datetime(2026, 1, 1)
    rng = random.Random(1)
    rows = []
    for n in range(600):
        posting = "hot" if n % 3 else f"v{n % 20}"
        processed = start + dt.timedelta(minutes=rng.randint(0, 900))
        ingested = processed - dt.timedelta(minutes=rng.choice([0, 5, 400]))
        rows.append((posting, f"title {n}", f"text {n}", n % 6, "qa", processed, ingested))
    rows += rows[:50]
    silver = spark.createDataFrame(rows, "vaga_id string, titulo string, descricao_limpa string, nivel int, area_principal string, "
                                         "data_processamento timestamp_ntz, _horario_ingestao timestamp_ntz")
    utc = dt.timezone.utc
    asked = [(n, rng.choice(["hot", f"v{n % 25}"]), (start + dt.timedelta(minutes=rng.randint(-30, 1000))).replace(tzinfo=utc), "r", n % 5, None)
             for n in range(150)] + [(900, "hot", rows[1][5].replace(tzinfo=utc), "r", None, None)]
    got = {r.review_id: r for r in reviews.reviewed_versions(spark.createDataFrame(asked, POSTING_REVIEWS_DDL), silver).collect()}
    assert len(got) == 151
    for review_id, posting, at, _, label, _ in asked:
        seen = [r for r in rows if r[0] == posting and r[5] <= at.replace(tzinfo=None)]
        r = got[review_id]
        assert r.nivel_revisado == label
        if not seen:
            assert (r.titulo, r.descricao_limpa, r.data_processamento) == (None, None, None)
            continue
        newest = max((x[6], x[5]) for x in seen)
        assert (r.titulo, r.descricao_limpa, r.nivel, r.area_principal, r.data_processamento) in {
            (x[1], x[2], x[3], x[4], x[5]) for x in seen if (x[6], x[5]) == newest}
