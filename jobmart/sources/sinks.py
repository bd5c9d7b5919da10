"""Layer writes: partitioned overwrite and append, versioned keyed tables, CSV.

Plain Parquet has no transaction log, so a table that is rewritten from its
own contents (an upsert) is written to a new version folder and only then
made current; a reader never sees a half-written version and a job never
writes to the location it is reading.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from jobmart.schemas import struct
from jobmart.session import new_run_dir
from jobmart.sources import files
from jobmart.sources.tables import read_layer

VERSION_DIR = re.compile(r"^v(\d{8})$")
COMMIT_MARKER = "_COMMITTED"
# Bounds the number of files per written partition folder at scale.
MAX_RECORDS_PER_FILE = 5_000_000


def _split_writes(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Gather each partition value's rows in few tasks; Spark splits values that many rows share."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def overwrite_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``, partitioned by ``partition_cols``.

    Rows are gathered by the partition columns first, so that there are few, large files.
    """
    (_split_writes(df, partition_cols).write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*partition_cols).save(path))


def append_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    (_split_writes(df, partition_cols).write.mode("append").format(fmt)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*partition_cols).save(path))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions that ``df`` has rows of and leave all others; a rerun gives the same table."""
    (_split_writes(df, partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_cols).parquet(path))


def read_back(spark: SparkSession, path: str, df_schema, fmt: str = "parquet") -> DataFrame:
    """Read a written table with the schema it was written with (column order kept)."""
    return spark.read.schema(df_schema).format(fmt).load(path).select(*[f.name for f in df_schema.fields])


def write_mart(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """Overwrite a mart and return what was stored, read back with its types."""
    schema = df.schema
    overwrite_partitioned(df, path, partition_cols)
    return read_back(df.sparkSession, path, schema)


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Steps that need it twice share one computation, and a lost executor costs a reread only.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return read_back(df.sparkSession, path, df.schema)


# --- versioned tables -------------------------------------------------------

def committed_versions(spark: SparkSession, path: str) -> list[int]:
    found = (VERSION_DIR.match(name) for name in files.names(spark, path))
    return [int(m.group(1)) for m in found if m and files.exists(spark, f"{path}/{m.group(0)}/{COMMIT_MARKER}")]


def current_version_path(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return f"{path}/v{versions[-1]:08d}" if versions else None


def read_versioned(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The committed current version of a versioned table; empty when absent."""
    current = current_version_path(spark, path)
    if current is None:
        return spark.createDataFrame([], ddl)
    return read_layer(spark, current, ddl)


def commit_version(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path`` and commit it."""
    spark = df.sparkSession
    versions = committed_versions(spark, path)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{path}/v{nxt:08d}"
    overwrite_partitioned(df, target, partition_cols or [])
    files.create(spark, f"{target}/{COMMIT_MARKER}")
    return target


def write_csv(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """CSV with a header row; one folder per value of ``partition_cols``."""
    (_split_writes(df, partition_cols or []).write.mode("overwrite").option("header", True)
     .partitionBy(*(partition_cols or [])).csv(path))


def add_empty_csv(spark: SparkSession, path: str, folders: list[str], columns: list[str]) -> None:
    """Give each of ``folders`` that a partitioned CSV write left out a file with just the header row."""
    for folder in sorted(set(folders) - set(files.names(spark, path))):
        files.create(spark, f"{path}/{folder}/part-00000.csv", ",".join(columns) + "\n")


def ddl_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


__all__ = [
    "staged", "overwrite_partitioned", "append_partitioned", "replace_partitions", "write_mart", "read_back", "read_versioned",
    "commit_version", "current_version_path", "write_csv", "add_empty_csv", "struct", "ddl_of",
]
