"""Hard negatives by threshold joins over an inverted index with omitted suffixes.

An anchor looks for vectors whose inner product lies in a window. The join asks for a
threshold at the top of the window first and lowers it until the window holds enough.
At a given threshold, the index of a block of vectors leaves out the trailing dimensions
of each vector that are too short to reach the threshold by themselves. Scores add up
over the indexed dimensions; a vector is dropped once its score so far, with the most that
the remaining lengths could add, stays below the threshold. What is left is verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.tables import stored
from jobmart.llm.vectors import matrix

ITEMS = 8192
ANCHORS = 8192
#: Anchors that look through a block at once.
BATCH = 128
#: Dimensions that are added up between two checks of what is still possible.
DIMENSIONS = 8
#: Shares of the way from the top to the bottom of a window at which the threshold stops.
STEPS = (0.125, 0.25, 0.5, 1.0)
#: Each round searches so many times the blocks of the one before, with the thresholds reached so far.
GROWTH = 8
EXACT = float(1 << 53)
NONE = np.iinfo(np.int64).min
LEAST, MOST = -(1 << 62), 1 << 62


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of a and b, which must fit in 64 bits."""
    if len(a) and len(b) and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class SuffixIndex:
    """The vectors of a block by dimension, those that carry most of the lengths first."""

    def __init__(self, items: np.ndarray):
        self.order = np.argsort(-(items.astype(np.float64) ** 2).sum(0), kind="stable")
        self.items = items[:, self.order].astype(np.float64)
        self.starts = range(0, items.shape[1], DIMENSIONS)
        self.rest = self._rest(self.items)

    def _rest(self, rows: np.ndarray) -> np.ndarray:
        """The length of each row from every group of dimensions on, and 0 after the last."""
        squares = np.add.reduceat(rows ** 2, self.starts, 1)
        return np.sqrt(np.concatenate([np.cumsum(squares[:, ::-1], 1)[:, ::-1], np.zeros((len(rows), 1))], 1))

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The items whose inner product with some query may reach that query's threshold."""
        queries = queries[:, self.order].astype(np.float64)
        left = self._rest(queries)
        slack = 1e-9 * left[:, 0] * self.rest[:, 0].max()
        least = least - slack
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.where(least > 0, least / left[:, 0], 0).min()
        indexed = (self.rest[:, :-1] >= shortest).sum(1)
        alive = np.flatnonzero(indexed)
        partial = np.zeros((len(queries), len(alive)))
        for group, start in enumerate(self.starts):
            there = indexed[alive] > group
            part = slice(start, start + DIMENSIONS)
            partial[:, there] += queries[:, part] @ self.items[alive[there], part].T
            at = np.minimum(indexed[alive], group + 1)
            possible = (partial + left[:, at] * self.rest[alive, at] >= least[:, None]).any(0)
            alive, partial = alive[possible], partial[:, possible]
        return alive


def best_of_each(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of every row, ties to smaller ids; NONE never counts."""
    n = scores.shape[1]
    reached = np.partition(scores, n - k, 1)[:, n - k] if n > k else np.full(len(scores), NONE)
    row, column = np.nonzero((scores >= reached[:, None]) & (scores > NONE))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def search_block(anchors: dict[str, np.ndarray], windows: dict[str, np.ndarray], items: dict[str, np.ndarray],
                 index: SuffixIndex, k: int, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best items of each window: the window's row, the item's row and the score.

    ``windows`` has the row of its anchor (``of``) and the scores ``low`` and ``high`` that it
    reaches from and to. Anchors leave when all of their windows are full or at their bottom.
    """
    vectors = anchors["vector"]
    longest = np.sqrt((vectors.astype(np.float64) ** 2).sum(1)) * index.rest[:, 0].max() * (1 + 1e-9) + 1
    top = np.minimum(windows["high"], longest[windows["of"]])
    bottom = np.maximum(windows["low"], -longest[windows["of"]])
    pending = np.flatnonzero(top >= bottom)
    for step in STEPS:
        if not len(pending):
            return
        threshold = np.where(step == 1.0, bottom, top - step * (top - bottom))[pending]
        asking, of = np.unique(windows["of"][pending], return_inverse=True)
        least = np.full(len(asking), np.inf)
        np.minimum.at(least, of, threshold)
        there = index.reaching(vectors[asking], least)
        scores = products(vectors[asking], items["vector"][there])[of]
        alike = items["label"][there] == anchors["label"][asking][of][:, None]
        fits = (alike == same_label) & (items["id"][there] != anchors["id"][asking][of][:, None])
        fits &= (scores >= windows["low"][pending][:, None]) & (scores <= windows["high"][pending][:, None])
        fits &= scores >= threshold[:, None]
        row, column = best_of_each(np.where(fits, scores, NONE), items["id"][there], k)
        done = (np.bincount(row, minlength=len(pending)) >= k) | (step == 1.0)
        chosen = done[row]
        yield pending[row[chosen]], there[column[chosen]], scores[row[chosen], column[chosen]]
        pending = pending[~done]


def _search(k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(anchors: pa.Table, items: pa.Table) -> pa.Table:
        found: dict[str, list[np.ndarray]] = {"anchor": [], "window": [], "id": [], "score": []}
        if len(anchors) and len(items):
            there = {"id": items["id"].to_numpy(), "label": items["label"].to_numpy(), "vector": matrix(items["vector"])}
            index = SuffixIndex(there["vector"])
            for start in range(0, len(anchors), BATCH):
                part = anchors.slice(start, BATCH)
                lists = part["windows"].combine_chunks()
                flat = lists.flatten()
                own = {"of": pc.list_parent_indices(lists).to_numpy().astype(np.int64),
                       **{name: flat.field(name).to_numpy() for name in ("window", "low", "high")}}
                asking = {"id": part["id"].to_numpy(), "label": part["label"].to_numpy(), "vector": matrix(part["vector"])}
                for window, item, score in search_block(asking, own, there, index, k, same_label):
                    found["anchor"].append(part["anchor"].to_numpy()[own["of"][window]])
                    found["window"].append(own["window"][window])
                    found["id"].append(there["id"][item])
                    found["score"].append(score)
        return pa.table({name: pa.array(np.concatenate(x) if x else [], pa.int64()) for name, x in found.items()})
    return run


def _best_in_windows(anchors: DataFrame, windows: DataFrame, items: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best items of every window (anchor, window, rank, id, score).

    Blocks are searched in rounds. What a round found raises the bottom of the full windows,
    so the blocks of later rounds, however many, return few rows.
    """
    blocks = (items.agg(F.max("block")).first()[0] or 0) + 1
    groups = (anchors.agg(F.max("group")).first()[0] or 0) + 1
    each = lambda first, after: F.explode(F.sequence(F.lit(first), F.lit(after - 1)))
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    best, first, after, keys = None, 0, 1, ["size", "group", "block"]
    while first < blocks:
        after = min(after, blocks)
        asked = windows.groupBy("anchor").agg(F.collect_list(F.struct("window", "low", "high")).alias("windows"))
        asking = anchors.join(asked, "anchor").withColumn("block", each(first, after))
        there = items.where(F.col("block").between(first, after - 1)).withColumn("group", each(0, groups))
        there = there.toDF(*there.columns)  # both sides come from one table
        found = (asking.groupBy(*keys).cogroup(there.groupBy(*keys))
                 .applyInArrow(_search(k, same_label), "anchor long, window long, id long, score long"))
        found = found if best is None else best.drop("rank").unionByName(found)
        best = stored(found.withColumn("rank", rank).where(F.col("rank") <= k), "found")
        full = best.where(F.col("rank") == k).select("anchor", "window", F.col("score").alias("reached"))
        windows = (windows.join(full, ["anchor", "window"], "left")
                   .select("anchor", "window", F.greatest("low", "reached").alias("low"), "high"))
        first, after = after, after * GROWTH + 1
    return best


def _share(score: str, percent: int, up: bool) -> Column:
    """A percentage of a score that isn't negative, rounded up or down without leaving 64 bits."""
    rest = F.col(score) % 100 * percent + (99 if up else 0)
    return F.expr(f"{score} div 100") * percent + F.floor(rest / 100).cast("long")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the most similar rows of other labels within bounds.

    ``rows`` has ``id`` and ``label`` (long) and ``vector`` (array of long), all without nulls;
    ``is_anchor`` tells which rows are anchors too. Similarity is the inner product, which must fit
    in 62 bits. An anchor's positives are its most similar rows of the same label. A negative's score
    lies between ``lowest`` and ``highest`` per cent of the positive's, so it is hard but not likely a
    positive without the label. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; all that qualify if they are fewer than asked for. Rows of another vector
    size are never compared. Rows that repeat an id are rows of their own, but none is ever paired with
    a row of its own id. Positives with a score below 0 have no negatives. Other columns are ignored.
    """
    rows = stored(rows.select("id", "label", "vector", F.size("vector").alias("size"), is_anchor.alias("asks"),
                              F.monotonically_increasing_id().alias("row")), "rows")
    totals = rows.agg(F.count("*").alias("items"), F.count_if("asks").alias("anchors")).first()
    dealt = lambda n, per: F.pmod(F.xxhash64("row"), F.lit(-(-n // per) or 1)).cast("int")
    items = rows.select("id", "label", "vector", "size", dealt(totals["items"], ITEMS).alias("block"))
    anchors = rows.where("asks").select(F.col("row").alias("anchor"), "id", "label", "vector", "size",
                                        dealt(totals["anchors"], ANCHORS).alias("group"))
    everything = anchors.select("anchor", F.lit(0).cast("long").alias("window"), F.lit(LEAST).cast("long").alias("low"), F.lit(MOST).cast("long").alias("high"))
    near = _best_in_windows(anchors, everything, items, positives, True)
    windows = (near.where("score >= 0")
               .select("anchor", F.col("rank").cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                       _share("score", lowest, True).alias("low"), _share("score", highest, False).alias("high")))
    found = _best_in_windows(anchors, windows.select("anchor", "window", "low", "high"), items, negatives, False)
    return (found.select("anchor", "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(windows.select("anchor", "window", "positive_id", "positive_score"), ["anchor", "window"])
            .join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
