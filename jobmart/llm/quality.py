"""A text quality classifier: regularised quadratic discriminant analysis.

Each text is a vector of transformed statistics. Each class has its mean and a covariance
shrunk towards that of all classes; the score is the difference of the two log densities,
computed from Mahalanobis distances with one Cholesky factor for each class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.words import NOT_SPACE, blocks, spans, word_hashes

#: Shares of the text's characters that are measured, by character class.
CLASSES = ["upper", "lower", "digit", "space", "line", "stop", "quote", "bar", "shout", "symbol", "other"]
STATISTICS = [*CLASSES, "words", "word_length", "long_words", "short_words", "distinct_words", "capital_words", "marked_words"]
#: How far class covariances move towards the covariance of all classes, and that towards its diagonal.
SHRINKAGE = 0.1


def _classes() -> np.ndarray:
    out = np.full(256, CLASSES.index("symbol"))
    for name, characters in (("upper", range(65, 91)), ("lower", range(97, 123)), ("digit", range(48, 58)), ("space", b" \t\r"), ("line", b"\n"),
                             ("stop", b".,;:"), ("quote", b"\"'()-"), ("bar", b"|"), ("shout", b"!?"), ("other", range(128, 256))):
        out[list(characters)] = CLASSES.index(name)
    return out


_CLASS = _classes()
_MARKED = np.isin(_CLASS, [CLASSES.index(x) for x in ("bar", "shout", "symbol")])


def statistics(column: pa.Array) -> np.ndarray:
    """The transformed statistics of each text; all shares of an empty text are 0."""
    out = np.zeros((len(column), len(STATISTICS)))
    for first, after, data, starts in blocks(column):
        texts, size = after - first, np.diff(starts)
        row = np.repeat(np.arange(texts) * len(CLASSES), size)
        shares = np.bincount(row + _CLASS[data], minlength=texts * len(CLASSES)).reshape(texts, -1) / np.maximum(size, 1)[:, None]
        begin, end, word = spans(data, starts, NOT_SPACE)
        words = np.diff(word)
        text, length = np.repeat(np.arange(texts), words), end - begin
        share = lambda which: np.bincount(text, which, texts) / np.maximum(words, 1)
        hashes = word_hashes(data, begin, end)
        order = np.lexsort((hashes, text))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        capital = _CLASS[data[begin]] == 0
        values = [np.log1p(words), np.log1p(share(length)), *map(np.sqrt, (
            share(length > 12), share(length < 4), np.bincount(text[order], new, texts) / np.maximum(words, 1),
            share(capital), share(_MARKED[data[end - 1]])))]
        out[first:after] = np.column_stack([np.sqrt(shares), *values])
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = statistics(batch["text"])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
        rest = [c for name, c in zip(batch.schema.names, batch.columns) if name != "text"]
        yield pa.RecordBatch.from_arrays([*rest, lists], [*(n for n in batch.schema.names if n != "text"), "statistics"])


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``statistics`` of every whole text."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_measured, f"id {kind}, statistics array<double>").withColumnRenamed("id", id_column)


@dataclass
class QualityModel:
    """Prior log odds of class 1, and for each class its mean, Cholesky factor and log determinant."""
    prior: float
    classes: list[tuple[np.ndarray, np.ndarray, float]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        density = []
        for mean, factor, log_determinant in self.classes:
            away = np.linalg.solve(factor, (x - mean).T)
            density.append(-0.5 * ((away * away).sum(0) + log_determinant))
        odds = self.prior + (density[1] - density[0] if density else 0)
        return np.broadcast_to(1 / (1 + np.exp(-np.clip(odds, -500, 500))), len(x))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each class the sum of (1, x) times its transpose, over a whole partition."""
    size = len(STATISTICS) + 1
    sums = np.zeros((2, size, size))
    for batch in batches:
        x = np.column_stack([np.ones(len(batch)), batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)])
        label = batch["label"].to_numpy()
        for k in (0, 1):
            sums[k] += x[label == k].T @ x[label == k]
    at = np.arange(sums.size)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel())], ["at", "value"])


def fit_quality(labelled: DataFrame, label_column: str = "quality", shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit the classifier on rows with ``statistics`` and a label of 0 or 1; others don't count.

    Each task returns sums of fixed size, so the driver's work doesn't grow with the rows.
    Without rows of both classes, every score is the share of class 1, or 0.5.
    """
    rows = labelled.select("statistics", F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    sums = rows.mapInArrow(_moments, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    size = len(STATISTICS) + 1
    moments = np.zeros(2 * size * size)
    moments[sums["at"]] = sums["value"]
    moments = moments.reshape(2, size, size)
    counts = moments[:, 0, 0]
    prior = float(np.log((counts[1] + 0.5) / (counts[0] + 0.5)))
    if counts.min() < 2:
        return QualityModel(prior, [])
    means = moments[:, 0, 1:] / counts[:, None]
    own = moments[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    common = (own * counts[:, None, None]).sum(0) / counts.sum()
    common = (1 - shrinkage) * common + shrinkage * np.diag(np.diag(common)) + 1e-6 * np.eye(size - 1)
    classes = []
    for mean, covariance in zip(means, own):
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * common)
        classes.append((mean, factor, 2 * float(np.log(np.diag(factor)).sum())))
    return QualityModel(prior, classes)


def _scored(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["statistics"].flatten().to_numpy().reshape(len(batch), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.score(x))], ["id", "score"])
    return run


def score_quality(measured: DataFrame, model: QualityModel, id_column: str = "doc_id") -> DataFrame:
    """The id column and ``score``, the probability from 0 to 1 that a text is of good quality.

    ``measured`` comes from :func:`measure`. Null and empty texts are scored by the same
    statistics as all others. Rows keep their ids, null or repeated ones too.
    """
    rows = measured.select(F.col(id_column).alias("id"), "statistics")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_scored(model), f"id {kind}, score double").withColumnRenamed("id", id_column)
