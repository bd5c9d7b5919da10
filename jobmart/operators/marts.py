"""Gold marts: the posting dimension, skill demand and monthly market trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.dedup import SILVER_RECENCY, latest_per_key, number_rows
from jobmart.schemas import DIM_DDL, column_names

DIM_COLUMNS = column_names(DIM_DDL)
TREND_KEYS = ["ano", "mes", "area_principal", "nivel", "modalidade"]
SKILL_KEYS = ["area_principal", "nivel", "tipo", "skill"]


def current_postings(silver: DataFrame) -> DataFrame:
    """One silver row per posting: latest ingestion, then latest processing."""
    return latest_per_key(silver, "vaga_id", SILVER_RECENCY)


def dim_postings(silver: DataFrame) -> DataFrame:
    """The posting dimension: current row per posting, 16 display columns."""
    return current_postings(silver).select(*DIM_COLUMNS)


def skills_long(silver: DataFrame) -> DataFrame:
    """One row per posting row and non-null skill element, tagged tech or soft.

    Both lists are reshaped in one pass (a single ``inline`` of tagged
    structs), so silver is scanned once.
    """
    def tagged(col: str, kind: str):
        arr = F.coalesce(F.col(col), F.array().cast("array<string>"))
        return F.transform(arr, lambda s: F.struct(s.alias("skill"), F.lit(kind).alias("tipo")))

    return (
        silver.select("vaga_id", "area_principal", "nivel",
                      F.inline(F.concat(tagged("skills_tech", "tech"), tagged("skills_soft", "soft"))))
        .where(F.col("skill").isNotNull())
        .select("vaga_id", "area_principal", "nivel", "skill", "tipo")
    )


def skills_monitor(silver: DataFrame, reference_day: dt.date) -> DataFrame:
    """Skill mentions by area, level, kind and skill; every stored row counts."""
    return (
        skills_long(silver)
        .groupBy(*SKILL_KEYS)
        .agg(F.count(F.lit(1)).alias("total_vagas"))
        .withColumn("data_referencia", F.lit(reference_day).cast("date"))
    )


def _trend_keys(silver: DataFrame) -> DataFrame:
    return silver.select(
        F.col("ano_publicacao").alias("ano"), F.col("mes_publicacao").alias("mes"),
        "area_principal", "nivel", "modalidade", "empresa",
    )


def market_trends(silver: DataFrame) -> DataFrame:
    """Rows and distinct companies (null counted as one) per month, area, level, mode."""
    return _trend_keys(silver).groupBy(*TREND_KEYS).agg(
        F.count(F.lit(1)).alias("novas_vagas"),
        F.count_distinct(F.struct("empresa")).alias("empresas_contratando"),
    )


def approx_market_trends(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """market_trends with the distinct-company count estimated by HLL sketches.

    Sketches merge map-side, so no (group, company) pairs are shuffled. The
    sketch keeps exact coupons for small sets, so small counts stay exact.
    """
    company = F.coalesce(F.concat(F.lit("="), "empresa"), F.lit("null"))  # sketches skip nulls and empty text
    return _trend_keys(silver).groupBy(*TREND_KEYS).agg(
        F.count(F.lit(1)).alias("novas_vagas"),
        F.hll_sketch_estimate(F.hll_sketch_agg(company, lg_k)).alias("empresas_contratando"),
    )


def top_skills_overall(silver: DataFrame, k: int = 15) -> DataFrame:
    """The k most mentioned technical skills across all stored rows.

    The skill vocabulary is bounded by the dictionary, so the partial
    (map-side) aggregation emits at most one row per skill per task and the
    counts are exact at the cost of a sketch.
    """
    counts = (
        skills_long(silver).where(F.col("tipo") == "tech")
        .groupBy("skill").agg(F.count(F.lit(1)).alias("est_count"))
    )
    # One row per dictionary skill; those with less than a hundredth of all mentions aren't frequent.
    total = counts.agg(F.sum("est_count").alias("total"))
    frequent = counts.join(F.broadcast(total), F.col("est_count") * 100 >= F.col("total")).drop("total")
    return frequent.orderBy(F.col("est_count").desc(), F.col("skill").asc()).limit(k)


def sorted_skills_monitor(mart: DataFrame) -> DataFrame:
    """Skills mart in display order with its position."""
    order = [
        F.col("area_principal").desc_nulls_last(), F.col("total_vagas").desc_nulls_last(),
        F.col("nivel").asc_nulls_last(), F.col("tipo").asc_nulls_last(), F.col("skill").asc_nulls_last(),
    ]
    return number_rows(mart, order)


def sorted_market_trends(mart: DataFrame) -> DataFrame:
    """Trends mart in display order with its position."""
    order = [
        F.col("ano").desc_nulls_last(), F.col("mes").desc_nulls_last(),
        F.col("novas_vagas").desc_nulls_last(), F.col("area_principal").asc_nulls_last(),
        F.col("nivel").asc_nulls_last(), F.col("modalidade").asc_nulls_last(),
    ]
    return number_rows(mart, order)


def skill_penetration(dim: DataFrame) -> DataFrame:
    """Share of each area's postings naming each skill (repeats within a list count once)."""
    area_sizes = dim.groupBy("area_principal").agg(F.count(F.lit(1)).alias("area_vagas"))
    per_posting = skills_long(dim).dropDuplicates(["vaga_id", "tipo", "skill"])
    named = per_posting.groupBy("area_principal", "tipo", "skill").agg(F.count(F.lit(1)).alias("vagas"))
    joined = named.join(area_sizes, named["area_principal"].eqNullSafe(area_sizes["area_principal"]))
    return joined.select(
        named["area_principal"], "tipo", "skill", "vagas", "area_vagas",
        (F.col("vagas") / F.col("area_vagas") * 100).alias("share"),
    )


def skill_pairs(dim: DataFrame) -> DataFrame:
    """How often two technical skills are asked for together, against either alone.

    A posting's list is short, so its pairs are made within the row and counted
    before the shuffle. ``lift`` is above 1 where two skills meet more often than by chance.
    """
    named = F.array_distinct(F.filter("skills_tech", lambda s: s.isNotNull() & (s != "")))
    skills = dim.select(named.alias("named")).select("named", F.explode("named").alias("skill"))
    postings = skills.groupBy("skill").agg(F.count(F.lit(1)).alias("skill_vagas"))
    pairs = (skills.select("skill", F.explode(F.array_remove("named", F.col("skill"))).alias("skill_associada"))
             .groupBy("skill", "skill_associada").agg(F.count(F.lit(1)).alias("vagas")))
    other = postings.select(F.col("skill").alias("skill_associada"), F.col("skill_vagas").alias("outras_vagas"))
    total = dim.agg(F.count(F.lit(1))).scalar()
    return pairs.join(postings, "skill").join(other, "skill_associada").select(
        "skill", "skill_associada", "vagas", (F.col("vagas") / F.col("skill_vagas")).alias("confianca"),
        (F.col("vagas").cast("double") * total / (F.col("skill_vagas").cast("double") * F.col("outras_vagas"))).alias("lift"))


def seniority_review_agreement(dim: DataFrame, reviews: DataFrame) -> DataFrame:
    """How often the classified level equals the latest reviewed one, by area and month of the review."""
    latest = F.max(F.struct("reviewed_at", "review_id", "nivel_revisado"))
    labels = reviews.where(F.col("nivel_revisado").isNotNull()).groupBy("vaga_id").agg(latest.alias("label"))
    reviewed = dim.select("vaga_id", "area_principal", "nivel").join(labels, "vaga_id")
    counts = reviewed.groupBy(
        "area_principal", F.year("label.reviewed_at").alias("ano"), F.month("label.reviewed_at").cast("tinyint").alias("mes"),
    ).agg(F.count(F.lit(1)).alias("revisadas"), F.count_if(F.col("nivel") == F.col("label.nivel_revisado")).alias("concordantes"))
    return counts.withColumn("pct_concordancia", F.col("concordantes") / F.col("revisadas") * 100)


def company_monthly_trend(dim: DataFrame, k: int = 50) -> DataFrame:
    """Postings a month of the ``k`` companies with the most, and the change from the month before.

    Every company gets all months between the first and the last publication of any.
    """
    counts = (dim.where(F.col("data_publicacao").isNotNull())
              .groupBy("empresa", F.trunc("data_publicacao", "MM").alias("month")).agg(F.count(F.lit(1)).alias("vagas")))
    largest = (counts.groupBy("empresa").agg(F.sum("vagas").alias("total"))
               .orderBy(F.desc("total"), F.asc_nulls_last("empresa")).limit(k))
    span = largest.select("empresa", counts.agg(F.min("month")).scalar().alias("first"), counts.agg(F.max("month")).scalar().alias("last"))
    months = span.select("empresa", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    there = counts.select(F.col("empresa").alias("company"), F.col("month").alias("published"), "vagas")
    filled = months.join(there, F.col("empresa").eqNullSafe(F.col("company")) & (F.col("month") == F.col("published")), "left")
    filled = filled.select("empresa", "month", F.coalesce("vagas", F.lit(0)).cast("bigint").alias("vagas"))
    before = F.lag("vagas").over(Window.partitionBy("empresa").orderBy("month"))
    change = filled.withColumn("before", before).withColumn("variacao", F.col("vagas") - F.col("before"))
    return change.select(
        "empresa", F.year("month").alias("ano"), F.month("month").cast("tinyint").alias("mes"), "vagas", "variacao",
        F.when(F.col("before") > 0, F.col("variacao") / F.col("before") * 100).alias("variacao_pct"))


def posting_lifetime(current: DataFrame, day: dt.date) -> DataFrame:
    """How many postings of each area are still open after so many days, by the Kaplan-Meier estimate.

    A posting closed if its deadline lies before ``day``. All others count as open until they were last known
    to be: until ``day``, or until their ingestion if they have no deadline. They are at risk until then and
    never count as closed. One row for each area and number of days after which one of its postings closed.
    """
    closed = F.coalesce(F.col("data_expiracao") < F.lit(day), F.lit(False))
    known = F.when(F.col("data_expiracao").isNull(), F.least(F.to_date("_horario_ingestao"), F.lit(day))).otherwise(F.lit(day))
    days = F.date_diff(F.when(closed, F.col("data_expiracao")).otherwise(known), F.to_date("data_publicacao"))
    ends = (current.select("area_principal", days.alias("dias"), closed.alias("closed")).where("dias >= 0")
            .groupBy("area_principal", "dias").agg(F.count(F.lit(1)).alias("ended"), F.count_if("closed").alias("encerradas")))
    area = Window.partitionBy("area_principal")  # at most a row a day
    at_risk = ends.withColumn("em_risco", F.sum("ended").over(area.orderBy(F.desc("dias")))).where("encerradas > 0")
    still_open = F.product(1 - F.col("encerradas") / F.col("em_risco")).over(area.orderBy("dias"))
    return at_risk.select("area_principal", "dias", "em_risco", "encerradas", (100 * still_open).alias("pct_abertas"))
