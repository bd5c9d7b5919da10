import datetime as dt

import pytest
from pyspark.sql import functions as F
from jobmart.functions.text import dictionary_pattern
from jobmart.operators import enrich
from jobmart.sources.tables import read_table
from tests import brute

BRONZE_USED = [
    "id", "companyId", "name", "description", "careerPageName", "careerPageLogo", "careerPageUrl",
    "publishedDate", "applicationDeadline", "city", "state", "jobUrl", "workplaceType",
    "disabilities", "_horario_ingestao", "_partition_date",
]


def _expected(row, tax_rows):
    tech = [r["term"] for r in tax_rows if r["kind"] == "tech"]
    soft = [r["term"] for r in tax_rows if r["kind"] == "soft"]
    levels = {}
    area_terms, area_rank = {}, {}
    for r in tax_rows:
        if r["kind"] == "level" and r["group_rank"] is not None:
            levels.setdefault(r["group_rank"], []).append(r["term"])
        if r["kind"] == "area" and r["group_name"] is not None:
            area_terms.setdefault(r["group_name"], []).append(r["term"])
            if r["group_rank"] is not None:
                area_rank[r["group_name"]] = min(area_rank.get(r["group_name"], 1 << 30), r["group_rank"])
    areas = {(area_rank.get(n, 1 << 30), n): terms for n, terms in area_terms.items()}
    t = brute.search_text(row["name"], row["description"])
    st = sorted(set(brute.matches(t, tech)))
    ss = sorted(set(brute.matches(t, soft)))
    nivel = max([rank for rank, terms in levels.items() if brute.matches(t, terms)], default=0)
    title = (row["name"] or "").lower()
    desc = (row["description"] or "").lower()
    ordered = sorted(areas)
    scores = [3 * len(brute.matches(title, areas[a])) + len(brute.matches(desc, areas[a])) for a in ordered]
    names = [a[1] for a in ordered]
    top = max(scores) if scores else 0
    area = names[scores.index(top)] if top > 0 else "geral"
    if not st and area not in ("design", "produto", "qa", "seguranca"):
        area = "geral"
    multi = [n for n, s in zip(names, scores) if s > 0] or ["geral"]
    return {
        "texto_busca": t, "skills_tech": st, "skills_soft": ss, "nivel": nivel,
        "area_scores": scores, "area_principal": area, "areas": multi,
        "descricao_limpa": brute.clean_description(row["description"]),
    }


def test_dates_match_brute_force(spark, odd, sf001):
    for folder in (sf001, odd):
        bronze = read_table(spark, folder, "bronze_postings")
        rows = enrich.with_dates(bronze).select(
            "publishedDate", "applicationDeadline", "data_publicacao", "ano_publicacao",
            "mes_publicacao", "data_expiracao").collect()
        for r in rows:
            inst = brute.iso_instant(r["publishedDate"])
            got = r["data_publicacao"].replace(tzinfo=None) if r["data_publicacao"] else None
            if got is not None:
                got = got - (r["data_publicacao"].utcoffset() or dt.timedelta(0))
            assert got == inst, r
            assert r["ano_publicacao"] == (inst.year if inst else 2025)
            assert r["mes_publicacao"] == (inst.month if inst else 1)
            dl = r["applicationDeadline"]
            exp_dl = dt.date.fromisoformat(dl[:10]) if brute.iso_instant(dl) else None
            assert r["data_expiracao"] == exp_dl, r


# The rows below are made up for the test: one posting in the shape of the API.
def _one_posting(spark, name, description, **extra):
    row = {c: None for c in BRONZE_USED}
    row.update({"id": "k7", "name": name, "description": description,
                "publishedDate": "2026-03-09T08:15Z", "workplaceType": "hybrid",
                "_horario_ingestao": dt.datetime(2026, 3, 10), "_partition_date": dt.date(2026, 3, 10)})
    row.update(extra)
    schema = ("id STRING, companyId BIGINT, name STRING, description STRING, careerPageName STRING, "
              "careerPageLogo STRING, careerPageUrl STRING, publishedDate STRING, "
              "applicationDeadline STRING, city STRING, state STRING, jobUrl STRING, "
              "workplaceType STRING, disabilities BOOLEAN, _horario_ingestao TIMESTAMP_NTZ, "
              "_partition_date DATE")
    return spark.createDataFrame([tuple(row[c] for c in BRONZE_USED)], schema)


def test_raw_text_boundaries_for_symbols(spark):
    pattern = dictionary_pattern([".net"])
    df = spark.createDataFrame([("asp.net",), (" .net",), ("x.net y",)], "t STRING")
    counts = [r[0] for r in df.select(F.regexp_count("t", F.lit(pattern))).collect()]
    assert counts == [1, 0, 1]


def test_entities_removed_tags_kept(spark):
    df = spark.createDataFrame([("<p>a&nbsp;b</p>",), (None,), ("  x \n\t y  ",)], "description STRING")
    got = [r[0] for r in enrich.with_clean_description(df).select("descricao_limpa").collect()]
    assert got == ["<p>a b</p>", "", "x y"]
