"""Feed validation, incremental marks, the stale-run stop and lineage stamping."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.dates import iso_instant
from jobmart.operators.dedup import latest_per_key
from jobmart.schemas import BRONZE_DDL, column_names
from jobmart.sources.feed import page_records

BRONZE_COLUMNS = column_names(BRONZE_DDL)
# A run stops at this many consecutive stale records.
STALE_RUN_LIMIT = 10
# Rows of a side table that are broadcast at once.
BROADCAST_ROWS = 100_000


def join_in_broadcasts(rows: DataFrame, side: DataFrame, key: str, condition: Column) -> DataFrame:
    """Inner join on a condition that isn't an equality, with a side table of any size.

    The side is broadcast in parts of about ``BROADCAST_ROWS`` rows, dealt by ``key``.
    """
    parts = max(1, math.ceil(side.count() / BROADCAST_ROWS))
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    return reduce(DataFrame.unionAll, [rows.join(F.broadcast(side.where(part == n)), condition) for n in range(parts)])


def validate_published(records: DataFrame) -> DataFrame:
    """Keep records whose publishedDate is valid ISO-8601; add published_at."""
    return records.withColumn("published_at", iso_instant(F.col("publishedDate"))).where(
        F.col("published_at").isNotNull())


def marks_table(source_marks: DataFrame) -> DataFrame:
    """source -> mark instant (null when absent or unparseable)."""
    return source_marks.select("source", iso_instant(F.col("ultima_data_publicacao")).alias("_mark"))


def with_marks(valid: DataFrame, source_marks: DataFrame) -> DataFrame:
    return valid.join(marks_table(source_marks), "source", "left")


def _keep_incremental(modo: Column, mark: Column, published: Column) -> Column:
    return (modo == "full") | mark.isNull() | (published > mark)


def incremental_filter(valid: DataFrame, source_marks: DataFrame) -> DataFrame:
    """Valid records newer than their source's mark, or all where no mark applies."""
    cols = valid.columns
    joined = with_marks(valid, source_marks)
    return joined.where(_keep_incremental(F.col("modo"), F.col("_mark"), F.col("published_at"))).select(*cols)


# Per page, fold the valid records in feed order. The accumulator tracks the
# stale records before the page's first fresh record (positions), whether a
# fresh record was seen, the consecutive stale count since the last fresh
# record and the first position where that count reaches the limit.
_PAGE_FOLD = f"""
aggregate(
  recs,
  named_struct('lead', cast(array() as array<int>), 'fresh', false, 'run', 0, 'cut', cast(null as int)),
  (acc, r) -> CASE
    WHEN NOT r.stale THEN named_struct('lead', acc.lead, 'fresh', true, 'run', 0, 'cut', acc.cut)
    WHEN NOT acc.fresh THEN named_struct('lead', concat(acc.lead, array(r.position)), 'fresh', false,
                                         'run', acc.run + 1, 'cut', acc.cut)
    ELSE named_struct('lead', acc.lead, 'fresh', true, 'run', acc.run + 1,
                      'cut', coalesce(acc.cut, CASE WHEN acc.run + 1 = {STALE_RUN_LIMIT} THEN r.position END))
  END
)
"""


def stale_run_cutoff(records: DataFrame, kept: DataFrame, source_marks: DataFrame,
                     limit: int = STALE_RUN_LIMIT) -> DataFrame:
    """Drop everything a run returned from its ``limit``-th consecutive stale record on.

    ``records`` are all parsed feed records (read_feed_pages), ``kept`` the
    records that passed incremental_filter. Feed order within a run is
    page_offset, page_id, position. Each page (at most one API page of
    records) is folded on its own into a small summary; the count carried
    into a page is then a running sum over page summaries, so no task ever
    holds a whole run's records.
    """
    if limit != STALE_RUN_LIMIT:
        raise ValueError("the stale-run limit is fixed at %d" % STALE_RUN_LIMIT)
    valid = with_marks(validate_published(records), source_marks)
    cut_runs = valid.where((F.col("modo") != "full") & F.col("_mark").isNotNull())
    flagged = cut_runs.select(
        "run_id", "page_offset", "page_id", "position",
        (F.col("published_at") <= F.col("_mark")).alias("stale"),
    )
    pages = flagged.groupBy("run_id", "page_offset", "page_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "stale"))).alias("recs"))
    pages = pages.select("run_id", "page_offset", "page_id", F.expr(_PAGE_FOLD).alias("s"))
    # Consecutive stale count entering each page: if an earlier page had a
    # fresh record, the trailing run of the last such page plus all stale
    # records of the pages after it; otherwise every earlier stale record.
    w = Window.partitionBy("run_id").orderBy("page_offset", "page_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.withColumns({
        "_fresh": F.col("s.fresh"),
        "_run": F.col("s.run"),
        "_page_no": F.row_number().over(w),
    })
    pages = pages.withColumns({
        "_last_fresh": F.max(F.when(F.col("_fresh"), F.col("_page_no"))).over(before),
        "_stale_seen": F.coalesce(F.sum(F.when(~F.col("_fresh"), F.col("_run"))).over(before), F.lit(0)),
    })
    # stale records on fresh-less pages after the last fresh page
    pages = pages.withColumn(
        "_since_fresh",
        F.coalesce(F.sum(F.when(~F.col("_fresh"), F.col("_run"))).over(
            Window.partitionBy("run_id", F.coalesce("_last_fresh", F.lit(0))).orderBy("_page_no")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    carry = F.when(F.col("_last_fresh").isNull(), F.col("_stale_seen")).otherwise(
        F.col("_trailing_of_last_fresh") + F.col("_since_fresh"))
    trailing = pages.select("run_id", F.col("_page_no").alias("_last_fresh"),
                            F.col("_run").alias("_trailing_of_last_fresh"))
    pages = pages.join(trailing, ["run_id", "_last_fresh"], "left").withColumn("_carry", carry)
    need = F.lit(limit) - F.col("_carry")
    lead_cut = F.when((need >= 1) & (F.size("s.lead") >= need), F.element_at("s.lead", need.cast("int")))
    page_cut = F.when(F.col("_carry") < limit, F.coalesce(lead_cut, F.col("s.cut")))
    cuts = pages.where(page_cut.isNotNull()).groupBy("run_id").agg(
        F.min(F.struct("page_offset", "page_id", page_cut.alias("position"))).alias("_cut"))
    cols = kept.columns
    order_key = F.struct("page_offset", "page_id", "position")
    joined = kept.join(cuts, "run_id", "left")
    return joined.where(F.col("_cut").isNull() | (order_key < F.col("_cut"))).select(*cols)


def stamp_lineage(records: DataFrame, loaded_at: dt.datetime | Column,
                  mode: str | Column | None = None) -> DataFrame:
    """Bronze rows: the 19 source fields plus the five lineage columns.

    ``mode`` None keeps each page's own run mode.
    """
    ts = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp_ntz")
    if mode is None:
        modo = F.col("modo")
    else:
        modo = mode if isinstance(mode, Column) else F.lit(mode)
    return records.select(
        *[c for c in BRONZE_COLUMNS[:19]],
        ts.alias("_horario_ingestao"),
        F.col("source").alias("_source"),
        F.col("page_offset").alias("_offset"),
        modo.alias("_modo"),
        F.to_date(ts).alias("_partition_date"),
    )


def new_marks(kept: DataFrame, source_marks: DataFrame, mode: str = "incremental") -> DataFrame:
    """Each source's mark after a load: newest kept publication, else the old state."""
    loaded = kept.groupBy("source").agg(
        F.max("published_at").alias("_hw"), F.count(F.lit(1)).alias("_n"))
    old = source_marks.select(
        "source",
        iso_instant(F.col("ultima_data_publicacao")).alias("_old_hw"),
        F.col("total_vagas").alias("_old_n"),
        F.col("metadata.modo").alias("_old_mode"),
    )
    both = loaded.join(old, "source", "full")
    has_new = F.col("_n").isNotNull()
    return both.select(
        "source",
        F.when(has_new, F.col("_hw")).otherwise(F.col("_old_hw")).alias("high_water"),
        F.when(has_new, F.col("_n")).otherwise(F.col("_old_n")).cast("bigint").alias("rows_loaded"),
        F.when(has_new, F.lit(mode)).otherwise(F.col("_old_mode")).alias("mode"),
    )


def marks_as_source_rows(marks: DataFrame) -> DataFrame:
    """Watermark rows in the layout of source_marks, for the next incremental load."""
    return marks.select(
        "source",
        F.date_format(F.col("high_water"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("ultima_data_publicacao"),
        F.col("rows_loaded").alias("total_vagas"),
        F.struct(F.col("mode").alias("modo"), F.lit(None).cast("string").alias("delta_path"),
                 F.lit(None).cast("string").alias("particao")).alias("metadata"),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Feed records without a valid publication date, each with the reason in ``motivo``."""
    missing = F.coalesce(F.col("publishedDate") == "", F.lit(True))
    return (records.where(iso_instant(F.col("publishedDate")).isNull())
            .withColumn("motivo", F.when(missing, "sem_data").otherwise("data_invalida")))


def load_audit(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Pages and records of each collection run, and how many of them are of no use."""
    run = ["source", "run_id"]
    received = pages.groupBy(*run).agg(
        F.count(F.lit(1)).alias("paginas"), F.count_if(page_records(F.col("body")).isNull()).alias("paginas_sem_dados"))
    valid = iso_instant(F.col("publishedDate")).isNotNull()
    missing = F.coalesce(F.col("publishedDate") == "", F.lit(True))
    found = records.groupBy(*run).agg(
        F.count(F.lit(1)).alias("registros"), F.count_if(missing).alias("sem_data"),
        F.count_if(~missing & ~valid).alias("data_invalida"), F.count_distinct(F.when(valid, F.col("id"))).alias("vagas"))
    counts = ["registros", "sem_data", "data_invalida", "vagas"]
    return received.join(found, run, "left").select(
        *run, "paginas", "paginas_sem_dados", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def posting_history(bronze: DataFrame) -> DataFrame:
    """One row per version of a posting's content, with the period in which it held.

    Of the rows that a load stored for a posting only the last counts. What is left of
    one posting is a row a load, however often it was stored.
    """
    fields = BRONZE_COLUMNS[:19]
    loads = latest_per_key(bronze.select(*fields, "_horario_ingestao", "_offset"), ["id", "_horario_ingestao"], ["_offset"])
    posting = Window.partitionBy("id")
    in_time = posting.orderBy("_horario_ingestao")
    content = F.struct(*fields)
    seen = loads.withColumns({
        "_same": content.eqNullSafe(F.lag(content).over(in_time)), "_before": F.lag("_horario_ingestao").over(in_time),
        "_last": F.max("_horario_ingestao").over(posting)})
    versions = seen.where(~F.col("_same"))
    return versions.select(
        "id", F.row_number().over(in_time).alias("versao"), F.col("_horario_ingestao").alias("valido_de"),
        F.lead("_horario_ingestao").over(in_time).alias("valido_ate"),
        F.coalesce(F.lead("_before").over(in_time), "_last").alias("visto_em"), *fields[1:])
