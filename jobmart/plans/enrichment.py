"""Silver enrichment jobs over the stored bronze table, one stage at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions import text
from jobmart.operators import enrich, marts
from jobmart.operators.labels import seniority_label
from jobmart.plans.common import PROCESSING_TIME, SOURCE_NAME, table, taxonomy

KEEP = ["id", "_horario_ingestao"]


def spread(scan: DataFrame) -> DataFrame:
    """Deal out the rows of a scan with fewer splits than cores, as small files are read by few tasks.

    Matching the dictionaries takes far longer than moving such a file. Larger scans stay as they are.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "bronze_postings")


def clean_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions with HTML entities blanked and whitespace collapsed."""
    df = table(spark, data_dir, "bronze_postings")
    return df.select(*KEEP, text.clean_description(F.col("description")).alias("descricao_limpa"))


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised search text of every bronze row."""
    df = table(spark, data_dir, "bronze_postings")
    return df.select(*KEEP, text.search_text(F.col("name"), F.col("description")).alias("texto_busca"))


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical and soft skills named in each bronze row."""
    tax = taxonomy(spark, data_dir)
    df = enrich.with_skills(enrich.with_search_text(_bronze(spark, data_dir)), tax)
    return df.select(*KEEP, "skills_tech", "skills_soft", "total_skills", "is_tech")


def classify_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seniority code of each bronze row from its search text."""
    tax = taxonomy(spark, data_dir)
    df = enrich.with_seniority(enrich.with_search_text(_bronze(spark, data_dir)), tax)
    return df.select(*KEEP, "nivel")


def score_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area scores of each bronze row, in area tie-break order."""
    tax = taxonomy(spark, data_dir)
    return enrich.with_area_scores(_bronze(spark, data_dir), tax).select(*KEEP, "area_scores")


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    tax = taxonomy(spark, data_dir)
    df = enrich.with_search_text(_bronze(spark, data_dir))
    df = enrich.with_skills(df, tax)
    df = enrich.with_area_scores(df, tax)
    return enrich.with_areas(df, tax)


def primary_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary area of each bronze row after the non-technical demotion."""
    return _classified(spark, data_dir).select(*KEEP, "area_principal")


def multilabel_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area each bronze row scores in, or [geral]."""
    tax = taxonomy(spark, data_dir)
    df = enrich.with_area_scores(_bronze(spark, data_dir), tax)
    return df.select(*KEEP, enrich.multilabel_expr(F.col("area_scores"), tax).alias("areas"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed publication instant, its year and month, and the deadline date."""
    df = enrich.with_dates(table(spark, data_dir, "bronze_postings"))
    return df.select(*KEEP, "data_publicacao", "ano_publicacao", "mes_publicacao", "data_expiracao")


def enrich_postings(spark: SparkSession, data_dir: str,
                    processed_at: dt.datetime = PROCESSING_TIME,
                    source_name: str = SOURCE_NAME) -> DataFrame:
    """All bronze rows turned into typed, classified silver rows."""
    tax = taxonomy(spark, data_dir)
    return enrich.enrich_postings(spread(_bronze(spark, data_dir)), tax, processed_at, source_name)


def label_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of each silver row's seniority code."""
    df = table(spark, data_dir, "silver_postings")
    return df.select("vaga_id", "nivel", seniority_label(F.col("nivel")).alias("nivel_label"))


def dictionary_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the dictionaries would change in the stored postings, to be read before they go live."""
    dim = marts.dim_postings(table(spark, data_dir, "silver_postings"))
    return enrich.dictionary_impact(dim, taxonomy(spark, data_dir))


# Reference SQL (DuckDB dialect) for the text stages that DuckDB's regex
# engine can state exactly.
SEARCH_TEXT_SQL = """
SELECT id, _horario_ingestao,
       coalesce(regexp_replace(lower(name || ' ' || description), '[^a-z0-9áéíóúç]+', ' ', 'g'), '')
         AS texto_busca
FROM bronze_postings
"""

CLEAN_DESCRIPTION_SQL = r"""
SELECT id, _horario_ingestao,
       trim(regexp_replace(
         regexp_replace(coalesce(description, ''), '&[\p{L}\p{Nd}_#]+;', ' ', 'g'),
         '[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
         ' ', 'g'), ' ') AS descricao_limpa
FROM bronze_postings
"""

LABEL_SENIORITY_SQL = """
SELECT vaga_id, nivel,
       CASE nivel WHEN 5 THEN 'Lead' WHEN 4 THEN 'Sênior' WHEN 3 THEN 'Pleno' WHEN 2 THEN 'Júnior'
                  WHEN 1 THEN 'Estágio' ELSE 'Não identificado' END AS nivel_label
FROM silver_postings
"""
