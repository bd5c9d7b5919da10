"""Dashboard reports over saved selections (report filters).

Saved selections are a small configuration table. Each report joins the
current postings with the broadcast selections on the selection's
predicates, then aggregates per selection with map-side partial aggregation,
so a selection that matches most postings never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.ingest import join_in_broadcasts
from jobmart.operators.labels import label_code, seniority_label
from jobmart.schemas import DIM_DDL, column_names

ALL_AREAS = "Todas"
NOT_AVAILABLE = "N/A"
DIM_COLUMNS = column_names(DIM_DDL)
FILTER_PREFIX = "f_"


def normalise_filters(filters: DataFrame) -> DataFrame:
    """One row per selection with each facet resolved, or null when it does not apply."""
    codes = F.filter(F.transform(F.col("senioridade"), lambda s: label_code(s)), lambda c: c.isNotNull())
    modes = F.transform(F.col("modelo"), lambda m: F.lower(m))
    both_dates = F.col("data_inicio").isNotNull() & F.col("data_fim").isNotNull()
    return filters.select(
        "filter_id",
        F.when(F.col("area").isNull() | (F.col("area") == "") | (F.col("area") == ALL_AREAS), None)
        .otherwise(F.lower("area")).alias("f_area"),
        F.when(F.size(codes) > 0, codes).alias("f_codes"),
        F.when(F.size(modes) > 0, modes).alias("f_modes"),
        F.when(both_dates, F.col("data_inicio")).alias("f_start"),
        F.when(both_dates, F.col("data_fim")).alias("f_end"),
        F.when(F.size("empresas") > 0, F.col("empresas")).alias("f_companies"),
        F.col("busca").alias("f_busca"), F.col("busca_colunas").alias("f_busca_colunas"),
        F.col("incluir").alias("f_incluir"), F.col("excluir").alias("f_excluir"),
        F.col("mes").alias("f_mes"), F.col("as_of").alias("f_as_of"),
    )


def facet_predicate(columns: list[str]) -> Column:
    """AND of the facets that apply; a null facet lets every posting through, as does one whose column is absent."""
    pub_day = F.to_date("data_publicacao")
    facets = {
        "area_principal": ("f_area", F.col("area_principal") == F.col("f_area")),
        "nivel": ("f_codes", F.array_contains("f_codes", F.col("nivel").cast("int"))),
        "modalidade": ("f_modes", F.array_contains("f_modes", F.col("modalidade"))),
        "data_publicacao": ("f_start", pub_day.between(F.col("f_start"), F.col("f_end"))),
        "empresa": ("f_companies", F.array_contains("f_companies", F.col("empresa"))),
    }
    applied = [F.col(choice).isNull() | F.coalesce(passes, F.lit(False))
               for column, (choice, passes) in facets.items() if column in columns]
    return reduce(Column.__and__, applied, F.lit(True))


def filtered_with_selection(postings: DataFrame, filters: DataFrame) -> DataFrame:
    """Postings joined to every selection they pass, with the selection's f_ columns."""
    return join_in_broadcasts(postings, normalise_filters(filters), "filter_id", facet_predicate(postings.columns))


def facet_filter(postings: DataFrame, filters: DataFrame) -> DataFrame:
    """filter_id plus every column of each posting passing the selection."""
    return filtered_with_selection(postings, filters).select("filter_id", *postings.columns)


def _per_filter(filters: DataFrame, agg: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Every selection gets a row; selections without postings get the defaults."""
    joined = filters.select("filter_id").join(agg, "filter_id", "left")
    return joined.select("filter_id", *[F.coalesce(F.col(c), d).alias(c) for c, d in defaults.items()])


def kpi_summary(filtered: DataFrame, filters: DataFrame) -> DataFrame:
    """Headline counts and the publication date range per selection."""
    return _headline(filtered.groupBy("filter_id").agg(*_kpi_counts()), filters)


def _kpi_counts() -> list[Column]:
    day = F.to_date("data_publicacao")
    return [
        F.count(F.lit(1)).alias("total_vagas"),
        F.count_distinct(F.struct("empresa")).alias("empresas"),
        F.count_distinct(F.struct("area_principal")).alias("areas_distintas"),
        F.count_if(day == F.col("f_as_of")).alias("vagas_hoje"),
        F.count_if(F.col("aceita_pcd")).alias("vagas_pcd"),
        F.date_format(F.min(day), "dd/MM/yyyy").alias("data_min"),
        F.date_format(F.max(day), "dd/MM/yyyy").alias("data_max"),
    ]


def _headline(agg: DataFrame, filters: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return _per_filter(filters, agg, {
        "total_vagas": zero, "empresas": zero, "areas_distintas": zero, "vagas_hoje": zero,
        "vagas_pcd": zero, "data_min": F.lit(NOT_AVAILABLE), "data_max": F.lit(NOT_AVAILABLE),
    })


def _skills_of(filtered: DataFrame) -> DataFrame:
    """(filter_id, tipo, skill) for every non-null, non-empty list element."""
    def tagged(col: str, kind: str):
        arr = F.coalesce(F.col(col), F.array().cast("array<string>"))
        return F.transform(arr, lambda s: F.struct(s.alias("skill"), F.lit(kind).alias("tipo")))
    exploded = filtered.select("filter_id", F.inline(F.concat(tagged("skills_tech", "tech"),
                                                             tagged("skills_soft", "soft"))))
    return exploded.where(F.col("skill").isNotNull() & (F.col("skill") != ""))


def distinct_skills(filtered: DataFrame, filters: DataFrame) -> DataFrame:
    """Distinct technical and soft skills named per selection."""
    distinct_pairs = _skills_of(filtered).distinct()
    agg = distinct_pairs.groupBy("filter_id").agg(
        F.count_if(F.col("tipo") == "tech").alias("skills_tech_unicas"),
        F.count_if(F.col("tipo") == "soft").alias("skills_soft_unicas"),
    )
    zero = F.lit(0).cast("bigint")
    return _per_filter(filters, agg, {"skills_tech_unicas": zero, "skills_soft_unicas": zero})


def work_mode_bucket(mode: Column) -> Column:
    """remoto, then híbrido/hibrido, then presencial, by substring; else null."""
    m = F.lower(mode)
    return (F.when(m.contains("remoto"), "remoto")
            .when(m.contains("híbrido") | m.contains("hibrido"), "hibrido")
            .when(m.contains("presencial"), "presencial"))


def percent(part: Column, whole: Column) -> Column:
    """A share in per cent, rounded half up to one decimal. Decimals keep exact halves."""
    return F.round(part.cast("decimal(20,0)") * 100 / whole.cast("decimal(20,0)"), 1).cast("double")


def work_mode_kpis(filtered: DataFrame, filters: DataFrame) -> DataFrame:
    """Postings per work-mode bucket and the remote share, per selection."""
    return _work_modes(filtered.groupBy("filter_id").agg(*_work_mode_counts()), filters)


def _work_mode_counts() -> list[Column]:
    bucket = work_mode_bucket(F.col("modalidade"))
    return [
        F.count_if(bucket == "remoto").alias("vagas_remotas"),
        F.count_if(bucket == "hibrido").alias("vagas_hibridas"),
        F.count_if(bucket == "presencial").alias("vagas_presenciais"),
        F.count(F.lit(1)).alias("_total"),
    ]


def _work_modes(agg: DataFrame, filters: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    out = _per_filter(filters, agg, {
        "vagas_remotas": zero, "vagas_hibridas": zero, "vagas_presenciais": zero, "_total": zero})
    share = percent(F.col("vagas_remotas"), F.greatest(F.col("_total"), F.lit(1)))
    return out.select("filter_id", "vagas_remotas", "vagas_hibridas", "vagas_presenciais",
                      share.alias("pct_remoto"))


def dashboard_overview(filtered: DataFrame, filters: DataFrame) -> DataFrame:
    """All headline numbers of each selection in one row, from one pass for postings and one for skills."""
    counts = filtered.groupBy("filter_id").agg(*_kpi_counts(), *_work_mode_counts())
    skills = distinct_skills(filtered, filters)
    return _headline(counts, filters).join(skills, "filter_id").join(_work_modes(counts, filters), "filter_id")


def seniority_distribution(filtered: DataFrame) -> DataFrame:
    counts = filtered.groupBy("filter_id", "nivel").agg(F.count(F.lit(1)).alias("vagas"))
    return counts.select("filter_id", "nivel", seniority_label(F.col("nivel")).alias("nivel_label"), "vagas")


def work_mode_distribution(filtered: DataFrame) -> DataFrame:
    return filtered.groupBy("filter_id", "modalidade").agg(F.count(F.lit(1)).alias("vagas"))


def daily_postings(filtered: DataFrame) -> DataFrame:
    dated = filtered.where(F.col("data_publicacao").isNotNull())
    return dated.groupBy("filter_id", F.to_date("data_publicacao").alias("dia")).agg(
        F.count(F.lit(1)).alias("vagas"))


def company_counts(filtered: DataFrame) -> DataFrame:
    return filtered.groupBy("filter_id", "empresa").agg(F.count(F.lit(1)).alias("total_vagas"))


def _top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Per-selection top k; planned as a per-key limit (WindowGroupLimit)."""
    w = Window.partitionBy("filter_id").orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def top_skills(filtered: DataFrame, k: int = 15) -> DataFrame:
    tech = _skills_of(filtered).where(F.col("tipo") == "tech")
    counts = tech.groupBy("filter_id", "skill").agg(F.count(F.lit(1)).alias("vagas"))
    ranked = _top(counts, [F.col("vagas").desc(), F.col("skill").asc()], k)
    return ranked.select("filter_id", "position", "skill", "vagas")


def top_areas(filtered: DataFrame, k: int = 10) -> DataFrame:
    counts = filtered.groupBy("filter_id", "area_principal").agg(F.count(F.lit(1)).alias("vagas"))
    ranked = _top(counts, [F.col("vagas").desc(), F.col("area_principal").asc_nulls_last()], k)
    return ranked.select("filter_id", "position", "area_principal", "vagas")


def top_companies(filtered: DataFrame, k: int = 50, compact: int = 15) -> DataFrame:
    ranked = _top(company_counts(filtered),
                  [F.col("total_vagas").desc(), F.col("empresa").asc_nulls_last()], k)
    return ranked.select("filter_id", "position", "empresa", "total_vagas",
                         (F.col("position") <= compact).alias("top15"))


def preview_rows(searched: DataFrame, k: int = 500) -> DataFrame:
    """First k matches per selection by newest publication, with the match total."""
    totals = searched.groupBy("filter_id").agg(F.count(F.lit(1)).alias("total_matches"))
    ranked = _top(searched, [F.col("data_publicacao").desc_nulls_last(), F.col("vaga_id").asc()], k)
    out = ranked.join(totals, "filter_id")
    return out.select(
        "filter_id", "position", "vaga_id", "titulo", "empresa", "modalidade",
        seniority_label(F.col("nivel")).alias("nivel_label"), "area_principal", "data_publicacao",
        "total_matches",
    )


def export_rows(searched: DataFrame) -> DataFrame:
    """filter_id and the dimension columns, skill lists flattened with ', '."""
    cols = []
    for c in DIM_COLUMNS:
        if c in ("skills_tech", "skills_soft"):
            cols.append(F.array_join(F.col(c), ", ").alias(c))
        else:
            cols.append(F.col(c))
    return searched.select("filter_id", *cols)


def expiring_postings(filtered: DataFrame, days: int = 30) -> DataFrame:
    """Filtered postings that stop taking applications within ``days`` days of the selection's report day."""
    left = F.date_diff("data_expiracao", "f_as_of")
    return filtered.withColumn("dias_restantes", left).where(F.col("dias_restantes").between(0, days)).select(
        "filter_id", "vaga_id", "titulo", "empresa", "area_principal", "nivel", "url", "data_expiracao", "dias_restantes")


def month_slice(dim: DataFrame, filters: DataFrame) -> DataFrame:
    """Current postings published in each selection's month (any year)."""
    months = filters.where(F.col("mes").isNotNull()).select("filter_id", "mes")
    joined = dim.join(months, F.col("mes_publicacao").cast("int") == F.col("mes"))
    return joined.select("filter_id", *dim.columns)


def case_folded(text: Column) -> Column:
    """Text without differences of case. Unlike lower case, upper case makes ``ß`` equal ``SS`` and both small sigmas one."""
    return F.upper(text)


def keyword_predicate(include: Column, exclude: Column) -> Column:
    """Description names an include term and the title none of the exclude terms.

    Terms are case-folded plain substrings; null terms don't count. An empty include list passes every
    description; a null title excludes nothing.
    """
    desc = case_folded(F.coalesce(F.col("descricao_limpa"), F.lit("")))
    title = case_folded(F.coalesce(F.col("titulo"), F.lit("")))
    inc, exc = (F.array_compact(F.coalesce(terms, F.array().cast("array<string>"))) for terms in (include, exclude))
    has_include = (F.size(inc) == 0) | F.exists(inc, lambda t: desc.contains(case_folded(t)))
    has_exclude = F.col("titulo").isNotNull() & F.exists(exc, lambda t: title.contains(case_folded(t)))
    return has_include & ~has_exclude


def keyword_screen(postings: DataFrame, filters: DataFrame) -> DataFrame:
    joined = join_in_broadcasts(postings, filters.select("filter_id", "incluir", "excluir"), "filter_id",
                                keyword_predicate(F.col("incluir"), F.col("excluir")))
    return joined.select("filter_id", "vaga_id")


def column_profile(dim: DataFrame, ddl: str = DIM_DDL) -> DataFrame:
    """Type, null count and null share of each column, in one aggregation pass."""
    from jobmart.schemas import column_types
    types = column_types(ddl)
    agg = dim.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in types])
    stacked = agg.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(c).alias("nulls"))
        for c, t in types.items()])))
    pct = F.when(F.col("_rows") > 0, percent(F.col("nulls"), F.col("_rows"))).otherwise(F.lit(0.0))
    return stacked.select("column_name", "data_type", "nulls", pct.cast("double").alias("pct_nulls"),
                          F.col("_rows").alias("total_rows"))


LAYERS = ("bronze", "silver", "gold")


def layer_stats(files: DataFrame, layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """File count, size in MB, latest change and existence of each layer."""
    agg = files.groupBy("layer").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("size_bytes").alias("_bytes"),
        F.max("modified_at").alias("last_update"),
    )
    spark = files.sparkSession
    names = spark.createDataFrame([(x,) for x in layers], "layer STRING")
    joined = names.join(agg, "layer", "left")
    return joined.select(
        "layer",
        F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint").alias("file_count"),
        F.round(F.coalesce(F.col("_bytes"), F.lit(0)).cast("decimal(38,0)") / F.lit(1048576), 2)
        .cast("double").alias("size_mb"),
        "last_update",
        (F.coalesce(F.col("file_count"), F.lit(0)) > 0).alias("exists"),
    )
