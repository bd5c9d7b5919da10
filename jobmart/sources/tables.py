"""Reading the lake's tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.schemas import TABLE_DDL
from jobmart.sources import files


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of a named table under ``base_dir``: ``name.parquet`` or ``name/``."""
    single = f"{base_dir.rstrip('/')}/{name}.parquet"
    folder = f"{base_dir.rstrip('/')}/{name}"
    return folder if files.exists(spark, folder) and not files.exists(spark, single) else single


def read_table(spark: SparkSession, base_dir: str, name: str, ddl: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared schema (never inferred)."""
    schema = ddl or TABLE_DDL[name]
    return spark.read.schema(schema).format(fmt).load(table_path(spark, base_dir, name))


def read_layer(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored layer; an absent location gives an empty typed frame."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).format(fmt).load(path)
