"""Gold jobs: the dimension, skill and trend marts, and their derived views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobmart.operators import enrich, marts
from jobmart.operators.dedup import BRONZE_RECENCY, latest_per_key
from jobmart.plans.common import REFERENCE_DAY, table, taxonomy
from jobmart.session import new_run_dir
from jobmart.sources import sinks


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "silver_postings")


def dim_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting dimension, written as a mart and read back."""
    out = new_run_dir(spark, "dim")
    dim = marts.dim_postings(_silver(spark, data_dir))
    return sinks.write_mart(dim, f"{out}/dim_vagas", ["ano_publicacao", "mes_publicacao"])


def skills_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored silver row and skill, tagged tech or soft."""
    return marts.skills_long(_silver(spark, data_dir))


def skills_monitor(spark: SparkSession, data_dir: str, reference_day: dt.date = REFERENCE_DAY) -> DataFrame:
    """Skill mention counts by area, level, kind and skill, written as a mart."""
    out = new_run_dir(spark, "skills")
    mart = marts.skills_monitor(_silver(spark, data_dir), reference_day)
    return sinks.write_mart(mart, f"{out}/agg_skills_monitor", ["data_referencia"])


def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly postings and hiring companies, written as a mart."""
    out = new_run_dir(spark, "trends")
    mart = marts.market_trends(_silver(spark, data_dir))
    return sinks.write_mart(mart, f"{out}/agg_market_trends", ["ano", "mes"])


def build_gold(silver: DataFrame, gold_dir: str, reference_day: dt.date) -> DataFrame:
    """Replace the three marts under ``gold_dir``; report rows written per mart."""
    spark = silver.sparkSession
    silver = silver.persist()
    specs = [
        ("dim_vagas", marts.dim_postings(silver), ["ano_publicacao", "mes_publicacao"]),
        ("agg_skills_monitor", marts.skills_monitor(silver, reference_day), ["data_referencia"]),
        ("agg_market_trends", marts.market_trends(silver), ["ano", "mes"]),
    ]
    counts = []
    for name, df, partition_cols in specs:
        obs = Observation(name)
        sinks.overwrite_partitioned(df.observe(obs, F.count(F.lit(1)).alias("rows")),
                                    f"{gold_dir}/{name}", partition_cols)
        counts.append((name, int(obs.get.get("rows", 0) or 0)))
    silver.unpersist()
    return spark.createDataFrame(counts, "mart STRING, rows_written BIGINT")


def gold_refresh(spark: SparkSession, data_dir: str, reference_day: dt.date = REFERENCE_DAY) -> DataFrame:
    """Rebuild dim_vagas, agg_skills_monitor and agg_market_trends from silver."""
    return build_gold(_silver(spark, data_dir), new_run_dir(spark, "gold"), reference_day)


def sorted_skills_monitor(spark: SparkSession, data_dir: str,
                          reference_day: dt.date = REFERENCE_DAY) -> DataFrame:
    """The skills mart numbered in display order."""
    return marts.sorted_skills_monitor(marts.skills_monitor(_silver(spark, data_dir), reference_day))


def sorted_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trends mart numbered in display order."""
    return marts.sorted_market_trends(marts.market_trends(_silver(spark, data_dir)))


def approx_companies_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market trends with sketch-estimated distinct hiring companies."""
    return marts.approx_market_trends(_silver(spark, data_dir))


def approx_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most mentioned technical skills over all stored silver rows."""
    return marts.top_skills_overall(_silver(spark, data_dir))


def skill_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current postings per area that name each skill."""
    return marts.skill_penetration(marts.dim_postings(_silver(spark, data_dir)))


def skill_demand_by_area_level(spark: SparkSession, data_dir: str,
                               reference_day: dt.date = REFERENCE_DAY) -> DataFrame:
    """From raw bronze: postings naming each skill by primary area and level.

    Bronze is reduced to the current row per posting before any regex work,
    so re-ingested copies are classified once.
    """
    tax = taxonomy(spark, data_dir)
    bronze = table(spark, data_dir, "bronze_postings").select(
        "id", "name", "description", "_horario_ingestao", "_offset")
    current = latest_per_key(bronze, "id", BRONZE_RECENCY)
    df = enrich.with_search_text(current)
    df = enrich.with_skills(df, tax)
    df = enrich.with_seniority(df, tax)
    df = enrich.with_area_scores(df, tax)
    df = enrich.with_areas(df, tax)
    postings = df.select(F.col("id").alias("vaga_id"), "area_principal", "nivel", "skills_tech", "skills_soft")
    return marts.skills_monitor(postings, reference_day)


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical skills that current postings name together."""
    return marts.skill_pairs(marts.dim_postings(table(spark, data_dir, "silver_postings")))


def seniority_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviewed postings whose classified level the reviewer confirms."""
    dim = marts.dim_postings(table(spark, data_dir, "silver_postings"))
    return marts.seniority_review_agreement(dim, table(spark, data_dir, "posting_reviews"))


def company_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly postings of the 50 largest hiring companies."""
    return marts.company_monthly_trend(marts.dim_postings(table(spark, data_dir, "silver_postings")))


# Reference SQL (DuckDB dialect, over the input tables as views) stating what
# the queries above return; the tests compare each query with it.
CURRENT_SILVER_SQL = """
SELECT * FROM silver_postings
QUALIFY row_number() OVER (PARTITION BY vaga_id ORDER BY _horario_ingestao DESC, data_processamento DESC) = 1
"""

DIM_POSTINGS_SQL = f"""
SELECT vaga_id, titulo, descricao_limpa, empresa, localizacao, modalidade, nivel, area_principal,
       is_tech, data_expiracao, data_publicacao, ano_publicacao, mes_publicacao, url,
       skills_tech, skills_soft
FROM ({CURRENT_SILVER_SQL})
"""

SKILLS_LONG_SQL = """
SELECT vaga_id, area_principal, nivel, skill, 'tech' AS tipo
FROM silver_postings, unnest(skills_tech) AS t(skill) WHERE skill IS NOT NULL
UNION ALL
SELECT vaga_id, area_principal, nivel, skill, 'soft' AS tipo
FROM silver_postings, unnest(skills_soft) AS t(skill) WHERE skill IS NOT NULL
"""

SKILLS_MONITOR_SQL = f"""
SELECT area_principal, nivel, tipo, skill, count(*) AS total_vagas, DATE '2026-01-31' AS data_referencia
FROM ({SKILLS_LONG_SQL}) GROUP BY ALL
"""

MARKET_TRENDS_SQL = """
SELECT ano_publicacao AS ano, mes_publicacao AS mes, area_principal, nivel, modalidade,
       count(*) AS novas_vagas,
       count(DISTINCT empresa) + max(CASE WHEN empresa IS NULL THEN 1 ELSE 0 END) AS empresas_contratando
FROM silver_postings GROUP BY ALL
"""

SORTED_SKILLS_MONITOR_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY area_principal DESC NULLS LAST, total_vagas DESC,
       nivel ASC NULLS LAST, tipo ASC NULLS LAST, skill ASC NULLS LAST) AS INTEGER) AS position
FROM ({SKILLS_MONITOR_SQL})
"""

SORTED_MARKET_TRENDS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY ano DESC NULLS LAST, mes DESC NULLS LAST,
       novas_vagas DESC, area_principal ASC NULLS LAST, nivel ASC NULLS LAST,
       modalidade ASC NULLS LAST) AS INTEGER) AS position
FROM ({MARKET_TRENDS_SQL})
"""

SKILL_PENETRATION_SQL = f"""
WITH dim AS ({DIM_POSTINGS_SQL}),
sizes AS (SELECT area_principal, count(*) AS area_vagas FROM dim GROUP BY ALL),
named AS (
  SELECT DISTINCT vaga_id, area_principal, 'tech' AS tipo, skill FROM dim, unnest(skills_tech) AS t(skill)
  WHERE skill IS NOT NULL
  UNION ALL
  SELECT DISTINCT vaga_id, area_principal, 'soft' AS tipo, skill FROM dim, unnest(skills_soft) AS t(skill)
  WHERE skill IS NOT NULL)
SELECT n.area_principal, n.tipo, n.skill, count(*) AS vagas, s.area_vagas,
       count(*) / s.area_vagas * 100 AS share
FROM named n JOIN sizes s ON n.area_principal IS NOT DISTINCT FROM s.area_principal
GROUP BY n.area_principal, n.tipo, n.skill, s.area_vagas
"""

SKILL_PAIRS_SQL = f"""
WITH dim AS ({DIM_POSTINGS_SQL}),
named AS (SELECT DISTINCT vaga_id, skill FROM dim, unnest(skills_tech) AS t(skill) WHERE skill <> ''),
alone AS (SELECT skill, count(*) AS n FROM named GROUP BY skill)
SELECT a.skill, b.skill AS skill_associada, count(*) AS vagas, count(*) / min(x.n) AS confianca,
       count(*) * (SELECT count(*) FROM dim) / (min(x.n) * min(y.n)) AS lift
FROM named a JOIN named b ON a.vaga_id IS NOT DISTINCT FROM b.vaga_id AND a.skill <> b.skill
JOIN alone x ON x.skill = a.skill JOIN alone y ON y.skill = b.skill
GROUP BY a.skill, b.skill
"""

SENIORITY_REVIEW_AGREEMENT_SQL = f"""
WITH label AS (
  SELECT * FROM posting_reviews WHERE nivel_revisado IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vaga_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT area_principal, CAST(year(timezone('UTC', reviewed_at)) AS INTEGER) AS ano,
       CAST(month(timezone('UTC', reviewed_at)) AS TINYINT) AS mes, count(*) AS revisadas,
       count(*) FILTER (nivel = nivel_revisado) AS concordantes,
       count(*) FILTER (nivel = nivel_revisado) / count(*) * 100 AS pct_concordancia
FROM ({DIM_POSTINGS_SQL}) JOIN label USING (vaga_id) GROUP BY ALL
"""

COMPANY_MONTHLY_TREND_SQL = f"""
WITH dated AS (
  SELECT empresa, date_trunc('month', timezone('UTC', data_publicacao)) AS m
  FROM ({DIM_POSTINGS_SQL}) WHERE data_publicacao IS NOT NULL),
largest AS (SELECT empresa FROM dated GROUP BY empresa ORDER BY count(*) DESC, empresa ASC NULLS LAST LIMIT 50),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM dated),
filled AS (
  SELECT l.empresa, months.m, count(d.m) AS vagas
  FROM largest l CROSS JOIN months LEFT JOIN dated d ON d.empresa IS NOT DISTINCT FROM l.empresa AND d.m = months.m
  GROUP BY l.empresa, months.m),
changed AS (SELECT *, lag(vagas) OVER (PARTITION BY empresa ORDER BY m) AS b FROM filled)
SELECT empresa, CAST(year(m) AS INTEGER) AS ano, CAST(month(m) AS TINYINT) AS mes, vagas, vagas - b AS variacao,
       CASE WHEN b > 0 THEN (vagas - b) / b * 100 END AS variacao_pct
FROM changed
"""
