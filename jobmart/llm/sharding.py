"""Shuffled shards by a keyed permutation of global row numbers.

Rows are numbered in a fixed order. A Feistel network over two digits permutes the numbers:
each round adds a keyed hash of one digit to the other, which can be undone. The digits can
name a few numbers more than there are rows, so a number that falls outside is permuted again
until it falls inside (cycle walking). Place p is slot ``p // shards`` of shard ``p % shards``:
any row's place can be computed from its number, and any place's row by the inverse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.tables import stored

#: Rows that are sorted and numbered by one task.
RANGE = 1_000_000
ROUNDS = 6
BITS = 33  # Spark's row ids hold the row within its partition in the lower 33 bits


def _hash(x: np.ndarray, key: int) -> np.ndarray:
    x = (x.astype(np.uint64) + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _keys(seed: int) -> list[int]:
    return [int(x) for x in np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS)]


def _permute(numbers: np.ndarray, n: int, seed: int, back: bool) -> np.ndarray:
    """Permute numbers from 0 to n - 1, or undo that."""
    base = math.isqrt(max(n - 1, 0)) + 1
    out = np.array(numbers, np.int64)
    walking = np.arange(len(out))
    while len(walking):
        high, low = np.divmod(out[walking], base)
        for step, key in list(enumerate(_keys(seed)))[::-1 if back else 1]:
            changed, by = (high, low) if step % 2 else (low, high)
            shift = (_hash(by, key) % np.uint64(base)).astype(np.int64)
            changed[:] = (changed - shift if back else changed + shift) % base
        out[walking] = high * base + low
        walking = walking[out[walking] >= n]
    return out


def shuffled_places(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The place of each of ``n`` row numbers in the shuffled order."""
    return _permute(numbers, n, seed, False)


def row_numbers(places: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The row number at each place: the inverse of ``shuffled_places``."""
    return _permute(places, n, seed, True)


def rows_of(shard: int, n: int, shards: int, seed: int) -> np.ndarray:
    """The row numbers that one shard holds, by slot."""
    return row_numbers(np.arange(shard, n, shards), n, seed)


def _numbered(rows: DataFrame, order: list[Column]) -> tuple[DataFrame, int]:
    """Number all rows from 0 in a column ``_number``, and count them, without gathering them in one task."""
    parts = max(1, math.ceil(rows.count() / RANGE))
    placed = stored(rows.repartitionByRange(parts, *order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    sizes = placed.groupBy(F.shiftright("_at", BITS).alias("_range")).agg(F.count("*").alias("_rows"))
    sizes = stored(sizes, "ranges")  # one row for each task above
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    number = F.col("_before") + F.col("_at").bitwiseAND((1 << BITS) - 1)
    placed = placed.withColumn("_range", F.shiftright("_at", BITS)).join(sizes.select("_range", before.alias("_before")), "_range")
    return placed.withColumn("_number", number).drop("_range", "_before", "_at"), sizes.agg(F.sum("_rows")).first()[0] or 0


def shuffled_shards(rows: DataFrame, order: list[Column], shards: int = 16, seed: int = 13) -> DataFrame:
    """Deal all rows, shuffled, into ``shards`` shards whose counts differ by one at most.

    ``order`` numbers the rows before they are shuffled. If it tells all rows apart that differ at all, the
    same rows and ``seed`` always give the same shards, however Spark has partitioned the rows; rows that it
    can't tell apart may swap their places. Nulls are fine in any column. Returns the columns of ``rows``
    with ``number`` (of the row in that order, from 0), ``shard`` and ``slot`` (its place there, from 0 without
    gaps); input columns of those names are replaced.
    """
    numbered, n = _numbered(rows.drop("number", "shard", "slot"), order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["_number"].to_numpy()
            place = shuffled_places(number, n, seed)
            batch = batch.drop_columns(["_number"])
            for name, values in (("number", number), ("shard", (place % shards).astype(np.int32)), ("slot", place // shards)):
                batch = batch.append_column(name, pa.array(values))
            yield batch

    kept = numbered.drop("_number")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields] + ["number long", "shard int", "slot long"])
    return numbered.select(*kept.columns, "_number").mapInArrow(run, schema)


def write_shards(sharded: DataFrame, path: str, files: int = 1) -> None:
    """Write each shard to a folder ``shard=<number>`` of ``files`` Parquet files, in the order of their slots."""
    shards = (sharded.agg(F.max("shard")).first()[0] or 0) + 1
    (sharded.repartitionByRange(shards * files, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
