"""Latest-row-per-key selection and global row numbering without a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Orders that choose the current row of a posting.
BRONZE_RECENCY = ("_horario_ingestao", "_offset")
SILVER_RECENCY = ("_horario_ingestao", "data_processamento")


def latest_per_key(df: DataFrame, keys: str | Sequence[str], newest_first: Sequence[str],
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest ``newest_first`` values win.

    Planned as a per-key top-1 (row_number = 1), which Spark executes with a
    partial WindowGroupLimit before the shuffle, so a key with a huge number
    of copies is reduced map-side instead of in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order: list[Column] = [F.col(c).desc_nulls_last() for c in newest_first]
    order += [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order`` (which must be total).

    Rows are range-partitioned and sorted, each partition numbers its rows,
    and per-partition offsets (one row per partition) are added back through
    a broadcast join. No step gathers all rows into one task. The sorted frame
    is checkpointed so the numbering is fixed before offsets are computed.
    """
    spark = df.sparkSession
    parts = max(int(spark.sparkContext.defaultParallelism), 1)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    tagged = tagged.checkpoint(eager=True)
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    pos = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    return numbered.withColumn(name, pos).drop("_part", "_row", "_first", "_offset", "_n")
