"""Jobs over the labels that reviewers give to postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import reviews
from jobmart.plans.common import table


def reviewed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with the posting as it stood when reviewed, to train classifiers on the text that was seen."""
    return reviews.reviewed_versions(table(spark, data_dir, "posting_reviews"), table(spark, data_dir, "silver_postings"))


# Reference SQL (DuckDB dialect): every review compared with every earlier row of its posting.
REVIEWED_VERSIONS_SQL = """
SELECT r.review_id, r.vaga_id, r.reviewed_at, r.nivel_revisado, r.area_revisada,
       s.titulo, s.descricao_limpa, s.nivel, s.area_principal, s.data_processamento
FROM posting_reviews r LEFT JOIN silver_postings s
  ON s.vaga_id = r.vaga_id AND s.data_processamento <= r.reviewed_at AT TIME ZONE 'UTC'
QUALIFY row_number() OVER (PARTITION BY r.review_id ORDER BY s._horario_ingestao DESC NULLS LAST, s.data_processamento DESC NULLS LAST) = 1
"""
