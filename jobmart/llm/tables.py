"""Reading inputs and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.session import new_run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``data_dir``; any store that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def send_few_rows(spark: SparkSession) -> None:
    """Send at most 1,000 rows at a time to Python; with the usual 10,000 whole texts, each task would hold hundreds of megabytes."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= 1000:
        spark.conf.set(setting, "1000")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Several later steps then share one computation, lineage stays short, and a
    lost executor costs only a reread. Spark also sees the table's real size
    when it plans joins.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
