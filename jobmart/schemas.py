"""Declared schemas of every stored layer. Reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 fields of one posting record as the careers API returns it.
SOURCE_FIELDS_DDL = (
    "id STRING, companyId BIGINT, name STRING, description STRING, careerPageId BIGINT, "
    "careerPageName STRING, careerPageLogo STRING, careerPageUrl STRING, type STRING, "
    "publishedDate STRING, applicationDeadline STRING, isRemoteWork BOOLEAN, city STRING, "
    "state STRING, country STRING, jobUrl STRING, badges ARRAY<STRING>, workplaceType STRING, "
    "disabilities BOOLEAN"
)
LINEAGE_DDL = (
    "_horario_ingestao TIMESTAMP_NTZ, _source STRING, _offset BIGINT, _modo STRING, "
    "_partition_date DATE"
)
BRONZE_DDL = f"{SOURCE_FIELDS_DDL}, {LINEAGE_DDL}"

FEED_PAGES_DDL = (
    "page_id BIGINT, source STRING, run_id BIGINT, modo STRING, page_offset BIGINT, "
    "fetched_at TIMESTAMP, http_status INT, body STRING"
)
FEED_RECORD_DDL = (
    "page_id BIGINT, source STRING, run_id BIGINT, modo STRING, page_offset BIGINT, "
    f"position INT, {SOURCE_FIELDS_DDL}"
)

SILVER_DDL = (
    "vaga_id STRING, company_id INT, titulo STRING, empresa STRING, empresa_logo STRING, "
    "empresa_url STRING, descricao_limpa STRING, localizacao STRING, modalidade STRING, "
    "nivel TINYINT, area_principal STRING, skills_tech ARRAY<STRING>, skills_soft ARRAY<STRING>, "
    "total_skills INT, is_tech BOOLEAN, areas ARRAY<STRING>, url STRING, "
    "data_publicacao TIMESTAMP, data_expiracao DATE, aceita_pcd BOOLEAN, "
    "data_processamento TIMESTAMP_NTZ, fonte STRING, ano_publicacao INT, mes_publicacao TINYINT, "
    "_horario_ingestao TIMESTAMP_NTZ, _partition_date DATE"
)

DIM_DDL = (
    "vaga_id STRING, titulo STRING, descricao_limpa STRING, empresa STRING, localizacao STRING, "
    "modalidade STRING, nivel TINYINT, area_principal STRING, is_tech BOOLEAN, "
    "data_expiracao DATE, data_publicacao TIMESTAMP, ano_publicacao INT, mes_publicacao TINYINT, "
    "url STRING, skills_tech ARRAY<STRING>, skills_soft ARRAY<STRING>"
)
SKILLS_MONITOR_DDL = (
    "area_principal STRING, nivel TINYINT, tipo STRING, skill STRING, total_vagas BIGINT, "
    "data_referencia DATE"
)
MARKET_TRENDS_DDL = (
    "ano INT, mes TINYINT, area_principal STRING, nivel TINYINT, modalidade STRING, "
    "novas_vagas BIGINT, empresas_contratando BIGINT"
)
SERVING_DDL = (
    "vaga_id STRING, titulo STRING, descricao_limpa STRING, empresa STRING, localizacao STRING, "
    "modalidade STRING, nivel STRING, area_principal STRING, skills_tech STRING, "
    "skills_soft STRING, is_tech BOOLEAN, data_publicacao TIMESTAMP_NTZ, data_expiracao DATE, "
    "url STRING"
)
WATERMARK_DDL = "source STRING, high_water TIMESTAMP, rows_loaded BIGINT, mode STRING"

TAXONOMY_DDL = "term_id BIGINT, kind STRING, group_name STRING, group_rank INT, term STRING"
SOURCE_MARKS_DDL = (
    "source STRING, ultima_data_publicacao STRING, total_vagas BIGINT, "
    "metadata STRUCT<modo: STRING, delta_path: STRING, particao: STRING>"
)
REPORT_FILTERS_DDL = (
    "filter_id BIGINT, area STRING, senioridade ARRAY<STRING>, modelo ARRAY<STRING>, "
    "data_inicio DATE, data_fim DATE, empresas ARRAY<STRING>, busca STRING, "
    "busca_colunas ARRAY<STRING>, incluir ARRAY<STRING>, excluir ARRAY<STRING>, mes INT, "
    "as_of DATE"
)
STOP_WORDS_DDL = "stop_id BIGINT, lang STRING, word STRING"
LAYER_FILES_DDL = (
    "path STRING, layer STRING, table_name STRING, kind STRING, size_bytes BIGINT, "
    "modified_at TIMESTAMP_NTZ"
)
POSTING_REVIEWS_DDL = (
    "review_id BIGINT, vaga_id STRING, reviewed_at TIMESTAMP, reviewer STRING, "
    "nivel_revisado TINYINT, area_revisada STRING"
)

TABLE_DDL = {
    "feed_pages": FEED_PAGES_DDL,
    "bronze_postings": BRONZE_DDL,
    "silver_postings": SILVER_DDL,
    "serving_postings": SERVING_DDL,
    "taxonomy_terms": TAXONOMY_DDL,
    "source_marks": SOURCE_MARKS_DDL,
    "report_filters": REPORT_FILTERS_DDL,
    "stop_words": STOP_WORDS_DDL,
    "layer_files": LAYER_FILES_DDL,
    "posting_reviews": POSTING_REVIEWS_DDL,
}


def struct(ddl: str) -> T.StructType:
    """Parse a column list written as DDL into a StructType."""
    return T.StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL column list (no session needed)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ", 1)[0])
            start = i + 1
    return names


def column_types(ddl: str) -> dict[str, str]:
    """Top-level column name -> SQL type text of a DDL column list."""
    out, depth, start = {}, 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            name, typ = ddl[start:i].strip().split(" ", 1)
            out[name] = typ.strip()
            start = i + 1
    return out
