"""Serving jobs: project current postings and upsert them into the keyed table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators import marts, search, serving
from jobmart.plans.common import SNAPSHOT_DAY, table
from jobmart.schemas import SERVING_DDL
from jobmart.session import new_run_dir, use_utc
from jobmart.sources import buckets, files, sinks
from jobmart.sources.tables import read_layer, table_path

log = logging.getLogger(__name__)


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_postings(table(spark, data_dir, "silver_postings"))


def _target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table before a sync; empty when it doesn't exist yet."""
    use_utc(spark)
    return read_layer(spark, table_path(spark, data_dir, "serving_postings"), SERVING_DDL)


def serving_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings in the 14-column serving layout."""
    return serving.serving_projection(_dim(spark, data_dir))


def sync_table(target: DataFrame, batch: DataFrame, out_path: str) -> tuple[DataFrame, int]:
    """Upsert ``batch`` into ``target`` and commit the result as a new version at ``out_path``.

    Returns the committed table (read back) and the number of rejected batch rows.
    ``out_path`` is never the location ``target`` was read from.
    """
    spark = batch.sparkSession
    accepted, rejected = serving.split_rejected(batch)
    n_rejected = rejected.count()
    if n_rejected:
        log.warning("rejected %d batch rows with a null title or description", n_rejected)
    merged = serving.upsert(target, accepted)
    version = sinks.commit_version(merged, out_path)
    return sinks.read_back(spark, version, merged.schema), n_rejected


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table after upserting the current postings by vaga_id."""
    out = new_run_dir(spark, "serving")
    result, _ = sync_table(_target(spark, data_dir),
                           serving_projection(spark, data_dir), f"{out}/vagas")
    return result


def serving_day_upsert(spark: SparkSession, data_dir: str, day: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """The serving table after one ingestion day: only buckets with postings of that day are rewritten."""
    path = f"{new_run_dir(spark, 'serving-buckets')}/vagas"
    upsert_day(_target(spark, data_dir), path)
    silver = table(spark, data_dir, "silver_postings").where(F.col("_partition_date") == F.lit(day))
    upsert_day(serving.serving_projection(marts.dim_postings(silver)), path)
    return read_layer(spark, path, SERVING_DDL).select(*serving.SERVING_COLUMNS)


def upsert_day(batch: DataFrame, path: str) -> list[int]:
    """Upsert ``batch`` into the bucketed serving table at ``path``; rows without title or description are rejected."""
    accepted, _ = serving.split_rejected(batch)
    return buckets.merge_into_buckets(accepted, path, "vaga_id", serving.upsert)


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch carrying publication year and month as two new columns."""
    batch = serving.serving_projection(_dim(spark, data_dir), "ano_publicacao", "mes_publicacao")
    out = new_run_dir(spark, "serving-evolve")
    result, _ = sync_table(_target(spark, data_dir), batch, f"{out}/vagas")
    return result


def serving_sync(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish current postings to the keyed serving table and rebuild its term index.

    The target folder must be reachable; the run fails otherwise.
    """
    root = target_dir or new_run_dir(spark, "serving-sync")
    if target_dir and not files.exists(spark, root):
        raise FileNotFoundError(f"serving target is unreachable: {root}")
    dim = _dim(spark, data_dir).persist()
    result, rejected = sync_table(_target(spark, data_dir),
                                  serving.serving_projection(dim), f"{root}/vagas")
    index = search.text_index(dim, table(spark, data_dir, "stop_words"))
    sinks.overwrite_partitioned(index, f"{root}/vagas_terms", [])
    log.info("serving sync: %d rows synced, %d rejected", dim.count() - rejected, rejected)
    dim.unpersist()
    return result.select(*serving.SERVING_COLUMNS)

