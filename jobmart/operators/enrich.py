"""Bronze -> silver enrichment: typed, cleaned and classified postings.

Every step is row-local (no shuffle) and built from JVM-side expressions, so
the whole chain runs inside one whole-stage-codegen stage and works unchanged
on batch and streaming DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions import dates, text
from jobmart.functions.taxonomy import GENERAL_AREA, NON_TECH_AREAS, Taxonomy
from jobmart.schemas import SILVER_DDL, column_names

# API work modes and their stored names; other values pass through unchanged.
WORK_MODES = {"remote": "remoto", "on-site": "presencial", "hybrid": "híbrido"}
# Score weights of a dictionary hit in the title and in the description.
TITLE_WEIGHT = 3
DESCRIPTION_WEIGHT = 1
# Publication year and month used when the publication date cannot be parsed.
FALLBACK_YEAR = 2025
FALLBACK_MONTH = 1

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def with_clean_description(df: DataFrame, source: str = "description") -> DataFrame:
    return df.withColumn("descricao_limpa", text.clean_description(F.col(source)))


def with_search_text(df: DataFrame, title: str = "name", description: str = "description") -> DataFrame:
    return df.withColumn("texto_busca", text.search_text(F.col(title), F.col(description)))


def with_skills(df: DataFrame, taxonomy: Taxonomy, text_col: str = "texto_busca") -> DataFrame:
    """skills_tech, skills_soft (sorted, distinct), total_skills and is_tech."""
    t = F.col(text_col)
    df = df.withColumns({
        "skills_tech": text.extract_terms(t, taxonomy.tech_pattern()),
        "skills_soft": text.extract_terms(t, taxonomy.soft_pattern()),
    })
    return df.withColumns({
        "total_skills": (F.size("skills_tech") + F.size("skills_soft")).cast("int"),
        "is_tech": F.size("skills_tech") > 2,
    })


def seniority_expr(t: Column, taxonomy: Taxonomy) -> Column:
    """Highest level rank with a dictionary hit in ``t``; 0 when none."""
    expr = None
    for rank, pattern in taxonomy.level_patterns():
        if pattern is None:
            continue
        cond = t.rlike(pattern)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    if expr is None:
        return F.lit(0).cast("tinyint")
    return expr.otherwise(F.lit(0)).cast("tinyint")


def with_seniority(df: DataFrame, taxonomy: Taxonomy, text_col: str = "texto_busca") -> DataFrame:
    return df.withColumn("nivel", seniority_expr(F.col(text_col), taxonomy))


def area_scores_expr(title: Column, description: Column, taxonomy: Taxonomy) -> Column:
    """Per-area scores in tie-break order: 3 x title hits + description hits.

    Scores run on the lower-cased raw text, tags and entities included.
    """
    title_l = F.lower(F.coalesce(title, F.lit("")))
    desc_l = F.lower(F.coalesce(description, F.lit("")))
    scores = [
        (text.count_terms(title_l, p) * TITLE_WEIGHT + text.count_terms(desc_l, p) * DESCRIPTION_WEIGHT)
        .cast("int")
        for _, p in taxonomy.area_patterns()
    ]
    if not scores:
        return F.array().cast("array<int>")
    return F.array(*scores)


def with_area_scores(df: DataFrame, taxonomy: Taxonomy, title: str = "name",
                     description: str = "description") -> DataFrame:
    return df.withColumn("area_scores", area_scores_expr(F.col(title), F.col(description), taxonomy))


def _area_labels(taxonomy: Taxonomy) -> Column:
    names = taxonomy.area_names
    if not names:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(n) for n in names])


def top_area_expr(scores: Column, taxonomy: Taxonomy) -> Column:
    """Area with the highest score, the first in order winning ties; geral at 0."""
    best = F.array_max(scores)
    winner = F.element_at(_area_labels(taxonomy), F.array_position(scores, best).cast("int"))
    return F.when(best > 0, winner).otherwise(F.lit(GENERAL_AREA))


def demote_area_expr(area: Column, skills_tech: Column) -> Column:
    """Postings without technical skills fall back to geral, except non-tech areas."""
    demote = (F.size(skills_tech) == 0) & ~area.isin(*NON_TECH_AREAS)
    return F.when(demote, F.lit(GENERAL_AREA)).otherwise(area)


def multilabel_expr(scores: Column, taxonomy: Taxonomy) -> Column:
    """Every area scoring above zero in order, or [geral].

    Written without lambdas (a null per non-scoring area, then removed) so
    it stays inside whole-stage codegen.
    """
    names = taxonomy.area_names
    if not names:
        return F.array(F.lit(GENERAL_AREA))
    slots = [F.when(F.element_at(scores, i + 1) > 0, F.lit(n)) for i, n in enumerate(names)]
    hits = F.array_except(F.array(*slots), F.array(F.lit(None).cast("string")))
    return F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(GENERAL_AREA)))


def with_areas(df: DataFrame, taxonomy: Taxonomy, scores_col: str = "area_scores") -> DataFrame:
    """area_principal (after demotion) and the multi-label areas list."""
    scores = F.col(scores_col)
    df = df.withColumn("_top_area", top_area_expr(scores, taxonomy))
    return df.withColumns({
        "area_principal": demote_area_expr(F.col("_top_area"), F.col("skills_tech")),
        "areas": multilabel_expr(scores, taxonomy),
    }).drop("_top_area")


def with_dates(df: DataFrame, published: str = "publishedDate",
               deadline: str = "applicationDeadline") -> DataFrame:
    """data_publicacao, its UTC year and month (with fallbacks) and data_expiracao."""
    df = df.withColumn("data_publicacao", dates.iso_instant(F.col(published)))
    return df.withColumns({
        "ano_publicacao": F.coalesce(F.year("data_publicacao"), F.lit(FALLBACK_YEAR)).cast("int"),
        "mes_publicacao": F.coalesce(F.month("data_publicacao"), F.lit(FALLBACK_MONTH)).cast("tinyint"),
        "data_expiracao": dates.iso_calendar_date(F.col(deadline)),
    })


def work_mode_expr(mode: Column) -> Column:
    expr = None
    for api, stored in WORK_MODES.items():
        expr = F.when(mode == api, F.lit(stored)) if expr is None else expr.when(mode == api, F.lit(stored))
    return expr.otherwise(mode)


def location_expr(city: Column, state: Column) -> Column:
    """"city, state"; null when either part is null."""
    return F.concat(city, F.lit(", "), state)


def company_id_expr(company_id: Column) -> Column:
    """The company id as INT when it fits 32 bits, else null."""
    fits = company_id.between(INT32_MIN, INT32_MAX)
    return F.when(fits, company_id.cast("int"))


SILVER_COLUMNS = column_names(SILVER_DDL)


def enrich_postings(bronze: DataFrame, taxonomy: Taxonomy,
                    processed_at: dt.datetime | Column,
                    source_name: str | Column = "boardapi") -> DataFrame:
    """Bronze rows -> silver rows; one output row per input row.

    Needs only: id, companyId, name, description, careerPageName,
    careerPageLogo, careerPageUrl, publishedDate, applicationDeadline, city,
    state, jobUrl, workplaceType, disabilities, _horario_ingestao and
    _partition_date.
    """
    processed = processed_at if isinstance(processed_at, Column) else F.lit(processed_at).cast("timestamp_ntz")
    source = source_name if isinstance(source_name, Column) else F.lit(source_name)
    df = bronze.select(
        "id", "companyId", "name", "description", "careerPageName", "careerPageLogo",
        "careerPageUrl", "publishedDate", "applicationDeadline", "city", "state", "jobUrl",
        "workplaceType", "disabilities", "_horario_ingestao", "_partition_date",
    )
    df = with_search_text(df)
    df = with_skills(df, taxonomy)
    df = with_seniority(df, taxonomy)
    df = with_area_scores(df, taxonomy)
    df = with_areas(df, taxonomy)
    df = with_dates(df)
    return df.select(
        F.col("id").alias("vaga_id"),
        company_id_expr(F.col("companyId")).alias("company_id"),
        F.col("name").alias("titulo"),
        F.col("careerPageName").alias("empresa"),
        F.col("careerPageLogo").alias("empresa_logo"),
        F.col("careerPageUrl").alias("empresa_url"),
        text.clean_description(F.col("description")).alias("descricao_limpa"),
        location_expr(F.col("city"), F.col("state")).alias("localizacao"),
        work_mode_expr(F.col("workplaceType")).alias("modalidade"),
        "nivel", "area_principal", "skills_tech", "skills_soft", "total_skills", "is_tech",
        "areas",
        F.col("jobUrl").alias("url"),
        "data_publicacao", "data_expiracao",
        F.col("disabilities").alias("aceita_pcd"),
        processed.alias("data_processamento"),
        source.alias("fonte"),
        "ano_publicacao", "mes_publicacao", "_horario_ingestao", "_partition_date",
    )


def dictionary_impact(postings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Postings whose level, area or skills would change under ``taxonomy``, with what is stored and what is new.

    ``postings`` has one row per posting with its stored title, cleaned description and classification. Skills are
    compared as sets of both kinds together. Returns no row for postings that stay as they are.
    """
    def skills(*lists: str) -> Column:
        both = F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in lists])
        return F.array_sort(F.array_distinct(F.filter(both, lambda s: s.isNotNull())))

    stored = postings.select("vaga_id", F.col("titulo").alias("name"), F.col("descricao_limpa").alias("description"), F.col("nivel").alias("_nivel"),
                             F.col("area_principal").alias("_area"), skills("skills_tech", "skills_soft").alias("_skills"))
    new = with_seniority(with_skills(with_search_text(stored), taxonomy), taxonomy)
    new = with_areas(with_area_scores(new, taxonomy), taxonomy).withColumn("skills", skills("skills_tech", "skills_soft"))
    rows = new.select("vaga_id", F.col("_nivel").alias("nivel"), F.col("nivel").alias("nivel_novo"), F.col("_area").alias("area_principal"),
                      F.col("area_principal").alias("area_nova"), F.array_except("skills", "_skills").alias("skills_novas"),
                      F.array_except("_skills", "skills").alias("skills_perdidas"))
    same = F.col("nivel").eqNullSafe(F.col("nivel_novo")) & F.col("area_principal").eqNullSafe(F.col("area_nova"))
    return rows.where(~same | (F.size("skills_novas") > 0) | (F.size("skills_perdidas") > 0))
