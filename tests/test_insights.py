"""Market cube, skill bundles and phrase search against exact counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from jobmart.operators import bundles, cube


def test_skill_bundles_equal_counting_all_subsets(spark):
    rng = random.Random(3)
    postings = [[f"s{min(int(rng.expovariate(0.4)), 9)}" for _ in range(rng.randint(0, 8))] for _ in range(200)] + [["a", "b", "c", "d", "", None]] * 30 + [None]
    dim = spark.createDataFrame([(p,) for p in postings], "skills_tech array<string>")
    sets = [sorted({s for s in p or [] if s}) for p in postings]
    for share, least in ((0.001, 2), (0.05, 12)):
        counts = Counter(c for s in sets for n in range(1, len(s) + 1) for c in combinations(s, n))
        expected = {}
        for items, n in counts.items():
            if len(items) >= 3 and n >= least and not any(set(items) < set(o) and m == n for o, m in counts.items() if len(o) == len(items) + 1):
                chance = 1
                for s in items:
                    chance *= counts[(s,)] / len(postings)
                expected[items] = (n, pytest.approx(n / len(postings) / chance))
        rows = bundles.skill_bundles(dim, share).collect()
        assert {tuple(r.skills): (r.vagas, r.lift) for r in rows} == expected and len(rows) == len(expected)
    assert bundles.skill_bundles(dim.limit(0)).count() == 0
