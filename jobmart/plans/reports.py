"""Dashboard report jobs: each saved selection applied to the current postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import marts, reports, search
from jobmart.plans.common import table
from jobmart.session import new_run_dir
from jobmart.sources import sinks


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.current_postings(table(spark, data_dir, "silver_postings"))


def _filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "report_filters")


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filtered_with_selection(_current(spark, data_dir), _filters(spark, data_dir))


def _searched(spark: SparkSession, data_dir: str) -> DataFrame:
    filters = _filters(spark, data_dir)
    postings = _current(spark, data_dir)
    filtered = reports.facet_filter(postings, filters)
    return search.search_columns(filtered, filters)


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings passing each saved selection's facets."""
    return reports.facet_filter(_current(spark, data_dir), _filters(spark, data_dir))


def search_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered postings that also match each selection's saved regex search."""
    return _searched(spark, data_dir).select("filter_id", "vaga_id")


def keyword_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings passing each selection's include/exclude keyword screen."""
    return reports.keyword_screen(_current(spark, data_dir), _filters(spark, data_dir))


def month_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings published in each selection's month, in any year."""
    dim = marts.dim_postings(table(spark, data_dir, "silver_postings"))
    return reports.month_slice(dim, _filters(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts per saved selection."""
    return reports.kpi_summary(_filtered(spark, data_dir), _filters(spark, data_dir))


def distinct_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct technical and soft skills per saved selection."""
    return reports.distinct_skills(_filtered(spark, data_dir), _filters(spark, data_dir))


def work_mode_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-mode counts and remote share per saved selection."""
    return reports.work_mode_kpis(_filtered(spark, data_dir), _filters(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve headline numbers per saved selection."""
    return reports.dashboard_overview(_filtered(spark, data_dir), _filters(spark, data_dir))


def seniority_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seniority_distribution(_filtered(spark, data_dir))


def work_mode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.work_mode_distribution(_filtered(spark, data_dir))


def daily_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_postings(_filtered(spark, data_dir))


def company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_counts(_filtered(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_skills(_filtered(spark, data_dir))


def top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_areas(_filtered(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_companies(_filtered(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 500 searched, filtered postings per selection, with the match total."""
    return reports.preview_rows(_searched(spark, data_dir))


def filtered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every searched, filtered posting, written as one CSV folder per selection."""
    rows = reports.export_rows(_searched(spark, data_dir))
    out = new_run_dir(spark, "export")
    sinks.write_csv(rows, f"{out}/csv", ["filter_id"])
    selections = [f"filter_id={r.filter_id}" for r in _filters(spark, data_dir).select("filter_id").distinct().collect()]
    sinks.add_empty_csv(spark, f"{out}/csv", selections, rows.columns[1:])
    return rows


def expiring_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings of each selection whose deadline is within 30 days of its report day."""
    return reports.expiring_postings(_filtered(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null profile of every column of the posting dimension."""
    return reports.column_profile(marts.dim_postings(table(spark, data_dir, "silver_postings")))


def layer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count, size, latest change and existence per lake layer."""
    return reports.layer_stats(table(spark, data_dir, "layer_files"))


# Reference SQL (DuckDB dialect, over the input tables as views) for the
# reports; every one starts from the same filtered-postings definition.
FILTERED_POSTINGS_SQL = """
WITH cur AS (
  SELECT * FROM silver_postings
  QUALIFY row_number() OVER (PARTITION BY vaga_id ORDER BY _horario_ingestao DESC, data_processamento DESC) = 1),
f AS (
  SELECT filter_id, as_of,
    CASE WHEN area IS NULL OR area = '' OR area = 'Todas' THEN NULL ELSE lower(area) END AS f_area,
    list_filter(list_transform(senioridade, lambda l: CASE l WHEN 'Estágio' THEN 1 WHEN 'Júnior' THEN 2
      WHEN 'Pleno' THEN 3 WHEN 'Sênior' THEN 4 WHEN 'Lead' THEN 5 WHEN 'Não identificado' THEN 0 END),
      lambda c: c IS NOT NULL) AS f_codes,
    list_transform(modelo, lambda m: lower(m)) AS f_modes,
    data_inicio, data_fim, empresas
  FROM report_filters),
filtered AS (
  SELECT f.filter_id, f.as_of AS f_as_of, cur.*
  FROM cur JOIN f ON
    (f.f_area IS NULL OR cur.area_principal = f.f_area)
    AND (coalesce(len(f.f_codes), 0) = 0 OR coalesce(list_contains(f.f_codes, CAST(cur.nivel AS INTEGER)), false))
    AND (coalesce(len(f.f_modes), 0) = 0 OR coalesce(list_contains(f.f_modes, cur.modalidade), false))
    AND (f.data_inicio IS NULL OR f.data_fim IS NULL
         OR coalesce(CAST(timezone('UTC', cur.data_publicacao) AS DATE) BETWEEN f.data_inicio AND f.data_fim, false))
    AND (coalesce(len(f.empresas), 0) = 0 OR coalesce(list_contains(f.empresas, cur.empresa), false)))
"""

COMPANY_COUNTS_SQL = FILTERED_POSTINGS_SQL + """
SELECT filter_id, empresa, count(*) AS total_vagas FROM filtered GROUP BY ALL
"""

WORK_MODE_DISTRIBUTION_SQL = FILTERED_POSTINGS_SQL + """
SELECT filter_id, modalidade, count(*) AS vagas FROM filtered GROUP BY ALL
"""

DAILY_POSTINGS_SQL = FILTERED_POSTINGS_SQL + """
SELECT filter_id, CAST(timezone('UTC', data_publicacao) AS DATE) AS dia, count(*) AS vagas
FROM filtered WHERE data_publicacao IS NOT NULL GROUP BY ALL
"""

SENIORITY_DISTRIBUTION_SQL = FILTERED_POSTINGS_SQL + """
SELECT filter_id, nivel,
       CASE nivel WHEN 5 THEN 'Lead' WHEN 4 THEN 'Sênior' WHEN 3 THEN 'Pleno' WHEN 2 THEN 'Júnior'
                  WHEN 1 THEN 'Estágio' ELSE 'Não identificado' END AS nivel_label,
       count(*) AS vagas
FROM filtered GROUP BY ALL
"""

TOP_AREAS_SQL = FILTERED_POSTINGS_SQL + """
SELECT filter_id, position, area_principal, vagas FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY filter_id ORDER BY vagas DESC, area_principal ASC NULLS LAST)
              AS INTEGER) AS position
  FROM (SELECT filter_id, area_principal, count(*) AS vagas FROM filtered GROUP BY ALL)) WHERE position <= 10
"""

TOP_COMPANIES_SQL = FILTERED_POSTINGS_SQL + """
SELECT filter_id, position, empresa, total_vagas, position <= 15 AS top15 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY filter_id ORDER BY total_vagas DESC, empresa ASC NULLS LAST)
              AS INTEGER) AS position
  FROM (SELECT filter_id, empresa, count(*) AS total_vagas FROM filtered GROUP BY ALL)) WHERE position <= 50
"""

TOP_SKILLS_SQL = FILTERED_POSTINGS_SQL + """
SELECT filter_id, position, skill, vagas FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY filter_id ORDER BY vagas DESC, skill ASC) AS INTEGER) AS position
  FROM (SELECT filter_id, skill, count(*) AS vagas
        FROM filtered, unnest(skills_tech) AS t(skill) WHERE skill IS NOT NULL AND skill <> ''
        GROUP BY ALL)) WHERE position <= 15
"""

KPI_SUMMARY_SQL = FILTERED_POSTINGS_SQL + """
, agg AS (
  SELECT filter_id, count(*) AS total_vagas,
         count(DISTINCT empresa) + max(CASE WHEN empresa IS NULL THEN 1 ELSE 0 END) AS empresas,
         count(DISTINCT area_principal) + max(CASE WHEN area_principal IS NULL THEN 1 ELSE 0 END) AS areas_distintas,
         count(*) FILTER (WHERE CAST(timezone('UTC', data_publicacao) AS DATE) = f_as_of) AS vagas_hoje,
         count(*) FILTER (WHERE aceita_pcd) AS vagas_pcd,
         strftime(min(CAST(timezone('UTC', data_publicacao) AS DATE)), '%d/%m/%Y') AS data_min,
         strftime(max(CAST(timezone('UTC', data_publicacao) AS DATE)), '%d/%m/%Y') AS data_max
  FROM filtered GROUP BY filter_id)
SELECT r.filter_id, coalesce(total_vagas, 0) AS total_vagas, coalesce(agg.empresas, 0) AS empresas,
       coalesce(areas_distintas, 0) AS areas_distintas, coalesce(vagas_hoje, 0) AS vagas_hoje,
       coalesce(vagas_pcd, 0) AS vagas_pcd, coalesce(data_min, 'N/A') AS data_min,
       coalesce(data_max, 'N/A') AS data_max
FROM report_filters r LEFT JOIN agg USING (filter_id)
"""

DISTINCT_SKILLS_SQL = FILTERED_POSTINGS_SQL + """
, tech AS (SELECT filter_id, count(DISTINCT skill) AS n FROM filtered, unnest(skills_tech) AS t(skill)
           WHERE skill IS NOT NULL AND skill <> '' GROUP BY filter_id),
soft AS (SELECT filter_id, count(DISTINCT skill) AS n FROM filtered, unnest(skills_soft) AS t(skill)
         WHERE skill IS NOT NULL AND skill <> '' GROUP BY filter_id)
SELECT r.filter_id, coalesce(tech.n, 0) AS skills_tech_unicas, coalesce(soft.n, 0) AS skills_soft_unicas
FROM report_filters r LEFT JOIN tech USING (filter_id) LEFT JOIN soft USING (filter_id)
"""

WORK_MODE_KPIS_SQL = FILTERED_POSTINGS_SQL + """
, b AS (SELECT filter_id,
          CASE WHEN lower(modalidade) LIKE '%remoto%' THEN 'r'
               WHEN lower(modalidade) LIKE '%híbrido%' OR lower(modalidade) LIKE '%hibrido%' THEN 'h'
               WHEN lower(modalidade) LIKE '%presencial%' THEN 'p' END AS k FROM filtered),
agg AS (SELECT filter_id, count(*) FILTER (WHERE k = 'r') AS r, count(*) FILTER (WHERE k = 'h') AS h,
               count(*) FILTER (WHERE k = 'p') AS p, count(*) AS n FROM b GROUP BY filter_id)
SELECT f.filter_id, coalesce(r, 0) AS vagas_remotas, coalesce(h, 0) AS vagas_hibridas,
       coalesce(p, 0) AS vagas_presenciais,
       CAST(round(CAST(coalesce(r, 0) AS DECIMAL(38, 10)) / greatest(coalesce(n, 0), 1) * 100, 1) AS DOUBLE)
         AS pct_remoto
FROM report_filters f LEFT JOIN agg USING (filter_id)
"""

MONTH_SLICE_SQL = """
WITH dim AS (
  SELECT * FROM silver_postings
  QUALIFY row_number() OVER (PARTITION BY vaga_id ORDER BY _horario_ingestao DESC, data_processamento DESC) = 1)
SELECT f.filter_id, vaga_id, titulo, descricao_limpa, empresa, localizacao, modalidade, nivel, area_principal,
       is_tech, data_expiracao, data_publicacao, ano_publicacao, mes_publicacao, url, skills_tech, skills_soft
FROM dim JOIN report_filters f ON CAST(dim.mes_publicacao AS INTEGER) = f.mes
"""

LAYER_STATS_SQL = """
WITH layers(layer) AS (VALUES ('bronze'), ('silver'), ('gold')),
agg AS (SELECT layer, count(*) AS n, sum(size_bytes) AS b, max(modified_at) AS m FROM layer_files GROUP BY layer)
SELECT l.layer, coalesce(n, 0) AS file_count,
       CAST(round(CAST(coalesce(b, 0) AS DECIMAL(38, 6)) / 1048576, 2) AS DOUBLE) AS size_mb,
       m AS last_update, coalesce(n, 0) > 0 AS "exists"
FROM layers l LEFT JOIN agg USING (layer)
"""


EXPIRING_POSTINGS_SQL = FILTERED_POSTINGS_SQL + """
SELECT filter_id, vaga_id, titulo, empresa, area_principal, nivel, url, data_expiracao,
       CAST(data_expiracao - f_as_of AS INTEGER) AS dias_restantes
FROM filtered WHERE data_expiracao BETWEEN f_as_of AND f_as_of + 30
"""
