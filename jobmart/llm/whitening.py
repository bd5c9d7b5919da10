"""Whitening embeddings by Chebyshev-filtered subspace iteration.

Only products of the covariance with a narrow block of vectors are ever taken, each by
one distributed pass over the centred rows: the sum of x (x . Q). A Chebyshev polynomial
of the covariance, built by its recurrence from such passes, damps the part of the spectrum
that isn't wanted. Between polynomials the block is made orthonormal, and Rayleigh-Ritz
gives the current components. Their residuals certify them; the iteration ends when all do.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.tables import stored
from jobmart.llm.vectors import usable

#: Further components that are iterated along, so that the last wanted one converges fast.
EXTRA = 16
#: Passes that find the lower edge of the spectrum.
EDGE_PASSES = 5
DEGREE = 12
#: No component may grow by more than this over another in one polynomial.
GROWTH = 1e8
#: Largest residual of a certified component, as a share of the largest variance.
CERTAIN = 5e-14
#: Rounds after which a block that isn't certified is widened.
ROUNDS = 12
#: Directions with a smaller share of the largest variance hold rounding errors only.
FLAT = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What a row needs to be whitened, and how well that worked on the rows it was fitted to."""

    n: int
    #: The mean is ``near`` plus ``beyond``; subtracted one after the other, large offsets cost no digits.
    near: np.ndarray
    beyond: np.ndarray
    #: Unit eigenvectors of the covariance as columns, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest absolute entry of the whitened rows' covariance minus the identity.
    identity_error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.near) - self.beyond

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def _rows(column: pa.Array, size: int = -1) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)


def _sum_over(vectors: DataFrame, shape: tuple[int, ...], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``part`` of all rows. Each task sends one sum, and Spark adds them by entry."""
    size = math.prod(shape)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += part(_rows(batch["vector"]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.select("vector").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return out.reshape(shape)


def _lower_edge(times: Callable[[np.ndarray], np.ndarray], size: int, random: np.random.Generator) -> float:
    """A value below the whole spectrum, from a few Lanczos steps."""
    start = random.normal(size=size)
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(EDGE_PASSES, size)):
        new = times(basis[-1][:, None])[:, 0]
        diagonal.append(new @ basis[-1])
        for _ in range(2):
            new = new - np.array(basis).T @ (np.array(basis) @ new)
        beside.append(np.linalg.norm(new))
        if beside[-1] <= FLAT * abs(diagonal[0]):
            break
        basis.append(new / beside[-1])
    small = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, np.linalg.eigvalsh(small)[0] - beside[-1])


def leading_components(times: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors (columns) and eigenvalues of a covariance that is only known by its products ``times``."""
    random = np.random.default_rng(12)
    low = _lower_edge(times, size, random)
    count = min(count, size)
    width = min(size, count + EXTRA)
    block, rounds = np.linalg.qr(random.normal(size=(size, width)))[0], 0
    while True:
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image[:, :count] - block[:, :count] * values[:count], axis=0)
        uncertain = residual > CERTAIN * max(values[0], 0)
        if width == size or not uncertain.any():
            return block[:, :count], values[:count]
        rounds += 1
        if rounds % ROUNDS == 0:  # too many variances are alike: a wider block tells them apart
            width = min(size, 2 * width)
            block = np.linalg.qr(np.concatenate([block, random.normal(size=(size, width - block.shape[1]))], 1))[0]
            continue
        kept = block[:, :int(np.argmax(uncertain))]  # certified ones are set aside
        open_ones, top = slice(kept.shape[1], None), values[kept.shape[1]]
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-9 * values[0])
        rate = math.acosh(max(1.0, (top - middle) / half)) or FLAT
        scale = first = half / max(top - middle, half)
        before, now = block[:, open_ones], (image[:, open_ones] - middle * block[:, open_ones]) * scale / half
        for _ in range(max(2, min(DEGREE, int(math.log(GROWTH) / rate))) - 1):
            following = 1 / (2 / first - scale)
            new = 2 * following / half * (times(now) - middle * now) - scale * following * before
            before, now, scale = now, new - kept @ (kept.T @ new), following
        block = np.linalg.qr(np.concatenate([kept, now], 1))[0]


def fit_whitening(vectors: DataFrame, count: int = 32) -> Whitening | None:
    """Fit the ``count`` leading components to the column ``vector`` of all rows.

    Vectors that are null or hold a null or non-finite component don't count, nor do those of another
    size than most (of two sizes equally frequent, the larger one counts). There are fewer components if the
    vectors have fewer dimensions or lie in a smaller space, and None if no two vectors differ.
    """
    vectors = vectors.select("vector").where(usable("vector"))
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most["size"], most["n"]
    vectors = stored(vectors.where(F.size("vector") == size), "vectors")
    near = np.round(_sum_over(vectors, (size,), lambda x: x.sum(0)) / n)
    beyond = _sum_over(vectors, (size,), lambda x: (x - near).sum(0)) / n
    total = float(_sum_over(vectors, (size,), lambda x: (((x - near) - beyond) ** 2).sum(0)).sum()) / n
    if total <= 0:
        return None

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = (x - near) - beyond
            return x.T @ (x @ block)
        return _sum_over(vectors, block.shape, part) / n

    components, variances = leading_components(times, size, count)
    there = variances > FLAT * variances[0]
    components, variances = components[:, there], variances[there]
    largest = np.abs(components).argmax(0)
    components = components * np.sign(components[largest, np.arange(len(variances))])
    model = Whitening(n, near, beyond, components, variances, total, 0.0)

    def covariance(x: np.ndarray) -> np.ndarray:
        x = model.apply(x)
        return x.T @ x
    spread = _sum_over(vectors, (len(variances),) * 2, covariance) / n
    return Whitening(n, near, beyond, components, variances, total, float(np.abs(spread - np.eye(len(variances))).max()))


def whiten(vectors: DataFrame, model: Whitening, name: str = "whitened") -> DataFrame:
    """``vectors`` with a column ``name``: one value for each component, null if the vector isn't usable.

    An input column of that name is replaced; all others stay.
    """
    size = len(model.near)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = model.apply(_rows(batch["_usable"].drop_null(), size))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
            there = batch["_usable"].is_valid().to_numpy(zero_copy_only=False)
            at = pa.array(np.cumsum(there) - 1, mask=~there)
            yield batch.drop_columns(["_usable"]).append_column(name, lists.take(at))

    kept = vectors.drop(name)
    fits = F.when(usable("vector") & (F.size("vector") == size), F.col("vector"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields] + [f"`{name}` array<double>"])
    return kept.withColumn("_usable", fits).mapInArrow(run, schema)
