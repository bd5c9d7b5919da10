import datetime as dt
import re

from jobmart.operators import marts, reports
from jobmart.plans import gold
from jobmart.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString(), df._jdf.queryExecution().executedPlan().toString()


def test_keyword_screen_matches_brute_force(spark, sf001):
    dim = marts.current_postings(read_table(spark, sf001, "silver_postings"))
    filters = read_table(spark, sf001, "report_filters")
    got = {(r[0], r[1]) for r in reports.keyword_screen(dim, filters).collect()}
    expected = set()
    for f in filters.collect():
        inc = [t.lower() for t in (f["incluir"] or [])]
        exc = [t.lower() for t in (f["excluir"] or [])]
        for p in dim.select("vaga_id", "titulo", "descricao_limpa").collect():
            desc = (p["descricao_limpa"] or "").lower()
            ok = not inc or any(t in desc for t in inc)
            if p["titulo"] is not None and any(t in p["titulo"].lower() for t in exc):
                ok = False
            if ok:
                expected.add((f["filter_id"], p["vaga_id"]))
    assert got == expected


def test_gold_refresh_reports_rows(spark, sf001):
    got = {r["mart"]: r["rows_written"] for r in gold.gold_refresh(spark, sf001).collect()}
    silver = read_table(spark, sf001, "silver_postings")
    assert got["dim_vagas"] == silver.select("vaga_id").distinct().count()
    assert got["agg_market_trends"] == marts.market_trends(silver).count()
