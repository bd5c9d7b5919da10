"""Serving layout, keyed upsert and additive schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.schemas import SERVING_DDL, column_names

SERVING_COLUMNS = column_names(SERVING_DDL)
REQUIRED = ("titulo", "descricao_limpa")


def serving_projection(dim: DataFrame, *more: str) -> DataFrame:
    """The 14 serving columns and ``more``: lists joined with ', ', level as text, UTC wall clock."""
    return dim.select(
        "vaga_id", "titulo", "descricao_limpa", "empresa", "localizacao", "modalidade",
        F.col("nivel").cast("string").alias("nivel"), "area_principal",
        F.array_join("skills_tech", ", ").alias("skills_tech"),
        F.array_join("skills_soft", ", ").alias("skills_soft"),
        "is_tech",
        F.col("data_publicacao").cast("timestamp_ntz").alias("data_publicacao"),
        "data_expiracao", "url", *more,
    )


def split_rejected(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows missing a required column are rejected."""
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    return batch.where(ok), batch.where(~ok)


def upsert(target: DataFrame, batch: DataFrame, key: str = "vaga_id") -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    Batch rows replace old rows entirely (nulls included); nothing is
    deleted. Columns only one side has are added, null on the other side, and
    columns the target already has keep the target's types.
    """
    kept = target.join(batch.select(key).distinct(), key, "left_anti")
    merged = kept.unionByName(batch, allowMissingColumns=True)
    target_types = {f.name: f.dataType for f in target.schema.fields}
    batch_types = {f.name: f.dataType for f in batch.schema.fields}
    ordered = list(target.columns) + [c for c in batch.columns if c not in target_types]
    return merged.select(*[F.col(c).cast(target_types.get(c, batch_types.get(c))).alias(c) for c in ordered])
