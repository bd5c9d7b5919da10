"""Shared defaults and table loading for the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from jobmart.functions.taxonomy import Taxonomy, load_taxonomy
from jobmart.session import use_utc
from jobmart.sources.tables import read_table

# Default run parameters of the jobs (all overridable).
PROCESSING_TIME = dt.datetime(2026, 2, 1, 6, 0, 0)
LOAD_TIME = dt.datetime(2026, 2, 1, 6, 0, 0)
REFERENCE_DAY = dt.date(2026, 1, 31)
SNAPSHOT_DAY = dt.date(2026, 1, 15)
PREVIOUS_DAY = dt.date(2026, 1, 14)
BACKFILL_START = dt.date(2025, 11, 1)
BACKFILL_END = dt.date(2026, 1, 31)
SOURCE_NAME = "boardapi"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    return load_taxonomy(table(spark, data_dir, "taxonomy_terms"))
