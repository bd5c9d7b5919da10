"""Silver, serving, report and search jobs by value, against SQL over the same tables or a plain scan."""

import csv
import datetime as dt
import glob
import re
from collections import defaultdict

import pytest

from jobmart.plans import  reports, serving
from jobmart.session import shared_root

SHOWN = ["vaga_id", "titulo", "empresa", "localizacao", "url", "_horario_ingestao", "data_processamento"]
BRONZE = "id, name, careerPageName, city || ', ' || state, jobUrl, _horario_ingestao"
NEWEST = "ORDER BY _horario_ingestao DESC, _offset DESC NULLS LAST) = 1"
DAY = f"""SELECT {BRONZE}, _partition_date + INTERVAL 23 HOURS FROM bronze_postings WHERE _partition_date = DATE '2026-01-15'
          QUALIFY row_number() OVER (PARTITION BY id {NEWEST}"""
CURRENT = """(SELECT * FROM silver_postings
  QUALIFY row_number() OVER (PARTITION BY vaga_id ORDER BY _horario_ingestao DESC, data_processamento DESC) = 1)"""
SERVING = f"""SELECT vaga_id, titulo, descricao_limpa, empresa, localizacao, modalidade, CAST(nivel AS VARCHAR) AS nivel, area_principal,
  array_to_string(skills_tech, ', ') AS skills_tech, array_to_string(skills_soft, ', ') AS skills_soft, is_tech,
  timezone('UTC', data_publicacao) AS data_publicacao, data_expiracao, url FROM {CURRENT}"""
STORED = f"SELECT {', '.join(SHOWN)} FROM silver_postings"


def searched(spark, folder):
    """Postings by selection after its facets and its search, by Python's regular expressions."""
    filters = {r.filter_id: r for r in spark.read.parquet(f"{folder}/report_filters.parquet").collect()}
    rows = defaultdict(list)
    for r in reports.facet_filter(spark, folder).collect():
        chosen = filters[r.filter_id]
        texts = [r[c] for c in chosen.busca_colunas or [] if c in r and (r[c] is None or isinstance(r[c], str)) and not c.startswith("skills")]
        try:
            if not chosen.busca or not texts or any(t is not None and re.search(chosen.busca, t, re.I) for t in texts):
                rows[r.filter_id].append(r)
        except re.error:
            pass
    return rows


def test_search_preview_and_export_hold_the_same_postings(spark, sf001):
    expected = searched(spark, sf001)
    keys = {(f, r.vaga_id) for f, rows in expected.items() for r in rows}
    assert {tuple(r) for r in reports.search_columns(spark, sf001).collect()} == keys and keys
    preview = defaultdict(list)
    for r in reports.preview_rows(spark, sf001).orderBy("filter_id", "position").collect():
        preview[r.filter_id].append((r.vaga_id, r.titulo, r.total_matches))
    for f, rows in expected.items():
        newest = sorted(rows, key=lambda r: (-(r.data_publicacao.timestamp() if r.data_publicacao else -1e12), r.vaga_id))
        assert preview.pop(f) == [(r.vaga_id, r.titulo, len(rows)) for r in newest[:500]]
    assert not preview
    before = set(glob.glob(f"{shared_root(spark)}/jobmart-export-*"))
    reports.filtered_export(spark, sf001)
    [folder] = set(glob.glob(f"{shared_root(spark)}/jobmart-export-*")) - before
    exported = set()
    for path in glob.glob(f"{folder}/csv/filter_id=*/*.csv"):
        with open(path, newline="") as file:
            exported |= {(int(re.search(r"filter_id=(\d+)", path)[1]), row["vaga_id"]) for row in csv.DictReader(file, escapechar="\\")}
    assert exported == keys
