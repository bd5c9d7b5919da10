"""Exact top-k search by inner product over length buckets.

Items are grouped by length, longest first. Against one bucket, a query's k-th best
score so far, divided by both lengths, is a threshold on the cosine. Above 1 the bucket
is skipped. A high threshold rules out items by their largest coordinates, a low one by
length alone. What remains is verified by its full product.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.tables import stored
from jobmart.llm.vectors import in_ranges, matrix

ITEMS = 8192
QUERIES = 4096
#: Items of one length bucket.
BUCKET = 1024
#: From this cosine threshold on, coordinates rule out more items than length does.
BY_COORDINATE = 0.6
COORDINATES = 3
EXACT = float(1 << 53)
#: Stands for pairs that don't count.
NONE = np.iinfo(np.int64).min


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows, in floating point where that is exact, which is faster."""
    if not len(b) or float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _coordinate_candidates(query: np.ndarray, items: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Pairs of unit vectors that may have a cosine of ``least``, by each query's largest coordinates.

    If two vectors are at most an angle apart, so are their angles to every axis.
    """
    angle = np.arccos(np.clip(least, -1, 1)) + 1e-7
    possible = np.ones((len(query), len(items)), bool)
    largest = np.argsort(-np.abs(query), 1)[:, :COORDINATES]
    for axis in largest.T:
        own = np.arccos(np.clip(query[np.arange(len(query)), axis], -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + angle)), np.cos(np.maximum(0, own - angle))
        there = items[:, axis].T
        possible &= (there >= low[:, None] - 1e-12) & (there <= high[:, None] + 1e-12)
    return possible


def best_products(query_ids: np.ndarray, queries: np.ndarray, item_ids: np.ndarray, items: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, row of the item and score of each query's k best items, ties to smaller ids."""
    length, size = np.linalg.norm(queries, axis=1), np.linalg.norm(items, axis=1)
    order = np.argsort(-size, kind="stable")
    least = np.full(len(queries), -np.inf)  # k items are known to reach this
    found = []
    for first in range(0, len(items), BUCKET):
        rows = order[first:first + BUCKET]
        longest = size[rows[0]]
        reach = length * longest
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach > 0, least / reach, np.where(least > 0, np.inf, -np.inf))
        near = (cosine >= BY_COORDINATE) & (cosine <= 1 + 1e-9)
        for active, by_coordinate in ((np.flatnonzero(cosine < BY_COORDINATE), False), (np.flatnonzero(near), True)):
            if not len(active):
                continue
            with np.errstate(divide="ignore", invalid="ignore"):
                shortest = np.nan_to_num(least[active] / length[active], nan=-np.inf, posinf=np.inf, neginf=-np.inf).min()
            there = rows[size[rows] >= shortest - 1e-6 * abs(shortest)] if np.isfinite(shortest) else rows
            scores = np.full((len(active), len(there)), NONE)
            if by_coordinate:
                unit = items[there] / np.maximum(size[there], 1e-300)[:, None]
                q, i = np.nonzero(_coordinate_candidates(queries[active] / length[active][:, None], unit, cosine[active]))
                for at in range(0, len(q), 1 << 16):
                    a, b = q[at:at + (1 << 16)], i[at:at + (1 << 16)]
                    scores[a, b] = (queries[active[a]] * items[there[b]]).sum(1)
            else:
                scores = _products(queries[active], items[there])
            scores[query_ids[active][:, None] == item_ids[there][None, :]] = NONE
            if len(there) >= k:
                reached = np.partition(scores, -k, 1)[:, -k]
                least[active] = np.maximum(least[active], np.where(reached > NONE, reached, -np.inf))
            q, i = np.nonzero((scores >= least[active][:, None]) & (scores > NONE))
            found.append((active[q], there[i], scores[q, i]))
    q, i, score = (np.concatenate(x) if found else np.zeros(0, int) for x in (zip(*found) if found else ((), (), ())))
    order = np.lexsort((item_ids[i], -score, q))
    q, i, score = q[order], i[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], i[rank < k], score[rank < k]


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        if not len(queries) or not len(items):
            return pa.table({x: pa.array([], pa.int64()) for x in ("query_id", "item_id", "score")})
        ids, others = queries["id"].to_numpy(), items["id"].to_numpy()
        q, i, score = best_products(ids, matrix(queries["vector"]), others, matrix(items["vector"]), k)
        return pa.table({"query_id": ids[q], "item_id": others[i], "score": score})
    return run


def top_products(queries: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k items with the highest inner product for each query, exactly.

    Both tables have ``id`` (long) and ``vector`` (array of long), without nulls; scores
    must fit in a long. Only vectors with equally many components are compared, and never
    one with the same id. Returns ``query_id``, ``rank`` from 1, ``item_id`` and ``score``;
    ties go to the smaller id, and a query with fewer than k items gets all of them.

    Blocks of queries meet length ranges of items, so no task holds either table. Each
    pair of blocks returns at most k rows a query, and Spark keeps the best of those.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    items = stored(in_ranges(items.select("id", "vector", length.alias("length")), ITEMS, F.desc("length"), "id"),
                   "lengths").withColumn("size", F.size("vector"))
    ranges = (items.agg(F.max("part")).first()[0] or 0) + 1
    groups = -(-queries.count() // QUERIES) or 1
    items = items.select("id", "vector", "size", "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("block"))
    queries = queries.select("id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("part"))
    found = (queries.groupBy("size", "part", "block").cogroup(items.groupBy("size", "part", "block"))
             .applyInArrow(_search(k), "query_id long, item_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "item_id", "score")
