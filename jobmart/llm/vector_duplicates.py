"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are laid on a grid along their leading principal directions, with cells as
wide as the largest distance that still counts, and sorted by cell. The sorted sequence
is cut into intervals, and intervals are joined recursively: two whose boxes are further
apart than that distance are skipped with everything in them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.graph import connected_components
from jobmart.llm.tables import stored
from jobmart.llm.vectors import in_ranges, matrix, usable

DIRECTIONS = 4
INTERVAL = 4096
FANOUT = 32
#: Rows of an interval that are compared at once.
LEAF = 512


def _on_grid(vectors: DataFrame, width: float) -> DataFrame:
    """Add ``place``, the leading principal coordinates of ``unit``, and its grid ``cell``."""
    size = vectors.agg(F.max(F.size("unit"))).first()[0]
    if not size:
        return vectors.withColumns({"place": F.array(F.lit(0.0)), "cell": F.array(F.lit(0).cast("long"))})
    padded = F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("unit")))
    vectors = vectors.withColumn("padded", array_to_vector(padded))
    model = PCA(k=min(DIRECTIONS, size), inputCol="padded", outputCol="principal").fit(vectors)
    return (model.transform(vectors).withColumn("place", vector_to_array("principal"))
            .withColumn("cell", F.transform("place", lambda x: F.floor(x / width))).drop("padded", "principal"))


def _near_intervals(rows: DataFrame, width: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of intervals of one group whose boxes are near: level by level, from the whole down."""
    directions = range(len(rows.select("place").first()[0]) if not rows.isEmpty() else 1)
    boxes = stored(rows.groupBy("label", "size", "part").agg(
        *[f(F.col("place")[k]).alias(f"{n}{k}") for k in directions for n, f in (("low", F.min), ("high", F.max))]), "boxes")
    levels = math.ceil(math.log((boxes.agg(F.max("part")).first()[0] or 0) + 2, FANOUT))
    pairs = boxes.select("label", "size", F.lit(0).alias("a"), F.lit(0).alias("b")).distinct()
    for level in reversed(range(levels)):
        at = boxes.groupBy("label", "size", F.floor(F.col("part") / FANOUT ** level).cast("int").alias("at")).agg(
            *[F.min(f"low{k}").alias(f"low{k}") for k in directions], *[F.max(f"high{k}").alias(f"high{k}") for k in directions])
        side = lambda s: at.select("label", "size", F.floor(F.col("at") / FANOUT).cast("int").alias(s), F.col("at").alias(f"{s}_next"),
                                   *[F.col(f"{n}{k}").alias(f"{s}_{n}{k}") for k in directions for n in ("low", "high")])
        gaps = [F.greatest(F.lit(0.0), F.col(f"a_low{k}") - F.col(f"b_high{k}"), F.col(f"b_low{k}") - F.col(f"a_high{k}")) for k in directions]
        pairs = (pairs.join(side("a"), ["label", "size", "a"]).join(side("b"), ["label", "size", "b"])
                 .where((F.col("a_next") <= F.col("b_next")) & (sum(g * g for g in gaps) <= width * width * (1 + 1e-9)))
                 .select("label", "size", F.col("a_next").alias("a"), F.col("b_next").alias("b")))
    return pairs


def _join(cosine: float, width: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Link the vectors of two intervals; halves are joined recursively."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({x: pa.array([], pa.int64()) for x in ("id", "first", "links")})
        left, right = (t.sort_by([("order", "ascending"), ("id", "ascending")]) for t in (left, right))
        same = left["part"][0] == right["part"][0]
        ids = [t["id"].to_numpy() for t in (left, right)]
        copies = [t["copies"].to_numpy() for t in (left, right)]
        unit = [matrix(t["unit"]) for t in (left, right)]
        place = [matrix(t["place"]) for t in (left, right)]
        names, at = np.unique(np.concatenate(ids), return_inverse=True)
        at = [at[:len(ids[0])], at[len(ids[0]):]]
        links, first = np.zeros(len(names), np.int64), np.arange(len(names))

        def join(a: int, a_end: int, b: int, b_end: int) -> None:
            if same and b_end <= a:
                return  # the mirror image of another call
            one, two = place[0][a:a_end], place[1][b:b_end]
            gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
            if gap @ gap > width * width * (1 + 1e-9):
                return
            if a_end - a > LEAF or b_end - b > LEAF:
                if a_end - a >= b_end - b:
                    middle = (a + a_end) // 2
                    join(a, middle, b, b_end), join(middle, a_end, b, b_end)
                else:
                    middle = (b + b_end) // 2
                    join(a, a_end, b, middle), join(a, a_end, middle, b_end)
                return
            i, j = np.nonzero(unit[0][a:a_end] @ unit[1][b:b_end].T >= cosine)
            i, j = i + a, j + b
            if same:
                i, j = i[i < j], j[i < j]
            np.add.at(links, at[0][i], copies[1][j])
            np.add.at(links, at[1][j], copies[0][i])
            i, j = at[0][i], at[1][j]
            while len(i) and (first[i] != first[j]).any():  # everything linked gets the smallest number
                least = np.minimum(first[i], first[j])
                for side in (first[i], first[j]):
                    np.minimum.at(first, side, least)
                first[:] = first[first]

        join(0, len(ids[0]), 0, len(ids[1]))
        while (first != first[first]).any():
            first[:] = first[first]
        linked = links > 0
        return pa.table({"id": names[linked], "first": names[first][linked], "links": links[linked]})
    return run


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``, and group what is linked.

    Returns a row for each input row: the id column, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether that is its own). Vectors that are null, empty or zero, that hold a null
    or non-finite component, or whose label or id is null link with nothing. Vectors of
    different sizes aren't compared. Equal vectors are joined once and counted as often as
    they occur, so large groups of copies cost no pairs.
    """
    width = math.sqrt(2 - 2 * cosine)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unique = (rows.where(usable("vector") & F.col("id").isNotNull() & F.col("label").isNotNull())
              .groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
              .withColumn("norm", norm).where("norm > 0 and norm < double('infinity')")
              .withColumn("unit", F.transform("vector", lambda x: x / F.col("norm"))).withColumn("size", F.size("vector")))
    unique = stored(unique, "unit")
    placed = _on_grid(unique.drop("vector", "norm"), width)
    placed = stored(in_ranges(placed, INTERVAL, "label", "size", "cell", "id").withColumn("order", F.col("cell")[0]), "grid")
    pairs = stored(_near_intervals(placed, width), "intervals")
    keys = ["label", "size", "a", "b"]
    placed = placed.drop("cell")
    left = placed.withColumn("a", F.col("part")).join(pairs, ["label", "size", "a"])
    right = placed.toDF(*placed.columns).withColumn("b", F.col("part")).join(pairs.toDF(*pairs.columns), ["label", "size", "b"])
    found = stored(left.groupBy(*keys).cogroup(right.groupBy(*keys))
                   .applyInArrow(_join(cosine, width), "id long, first long, links long"), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = (unique.select("label", "vector", "copies", "id").join(links, "id", "left")
              .join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(groups, ["label", "vector"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
