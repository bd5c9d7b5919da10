"""Language identification with a mixture of languages for each text.

Every language has a table of letter trigram likelihoods. A text's words are taken as
drawn from a mixture of languages, whose proportions expectation-maximisation estimates.
Of the sets of its strongest languages, the one with the best penalised likelihood stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.words import blocks, spans

BUCKETS = 1 << 16
STEPS = 8
#: What a further language must add to the log-likelihood, for each doubling of the text's words.
PENALTY = 2.0
#: Added to every trigram's count.
SMOOTHING = 0.5
UNKNOWN = "und"

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[~LETTER] = 32


def _trigrams(data: np.ndarray) -> np.ndarray:
    """For each byte the bucket of it and its two neighbours; A-Z count as a-z, all else but letters as a space."""
    folded = np.full(len(data) + 2, 32, np.uint32)
    folded[1:-1] = _FOLDED[data]
    code = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log-likelihood of each trigram bucket (column) in each language (row).
    table: np.ndarray


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch["lang"].to_pylist(), object)
        for first, after, data, starts in blocks(batch["text"]):
            codes, letters = _trigrams(data), LETTER[data]
            for language in set(languages[first:after]):
                own = np.repeat(languages[first:after] == language, np.diff(starts))
                counts.setdefault(language, np.zeros(BUCKETS, np.int64))
                counts[language] += np.bincount(codes[own & letters], minlength=BUCKETS)
    for language, n in counts.items():
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"])


def fit_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Count the letter trigrams of all labelled texts. Rows without a text or language don't count.

    The driver gets one number for each language and bucket, however many texts there are.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInArrow(_counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), SMOOTHING)
    for k, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        table[k, own["bucket"]] += own["n"]
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)))


def mixtures(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each text's language proportions (a row for each text), 0 outside the chosen set.

    ``likelihood`` holds the log-likelihood of each word (column) in each language (row), and
    ``first`` each text's first word; no text is empty. The set starts with the best single
    language and grows by the next strongest one while the penalised likelihood does. No set
    is likelier than all languages together, so most texts are settled by comparing those.
    """
    languages, end = len(likelihood), likelihood.shape[1]
    words = np.diff([*first, end])
    alone = np.stack([np.add.reduceat(x, first) for x in likelihood])
    best = likelihood.max(0)
    relative = np.exp(likelihood - best)
    chosen, value = np.eye(languages)[alone.argmax(0)], alone.max(0)

    def estimate(texts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.repeat(np.isin(np.arange(len(words)), texts, assume_unique=True), words)
        likely, size = relative[:, own], words[texts]
        start = np.cumsum(size) - size
        share = allowed / allowed.sum(0)
        for step in range(STEPS + 1):
            joint = likely * np.repeat(share, size, 1)
            total = np.maximum(joint.sum(0), 1e-300)
            if step < STEPS:
                share = np.stack([np.add.reduceat(x, start) for x in joint / total]) / size
        return share, np.add.reduceat(np.log(total) + best[own], start)

    penalty = PENALTY * np.log2(words + 1)
    growing = np.arange(len(words))
    full, likely = estimate(growing, np.ones((languages, len(words))))
    full[alone.argmax(0), growing] += 1
    order = np.argsort(-full, 0, kind="stable")
    growing = growing[likely - penalty > value]
    for size in range(2, languages + 1):
        if not len(growing):
            break
        allowed = np.zeros((languages, len(growing)))
        np.put_along_axis(allowed, order[:size, growing], 1.0, 0)
        share, likely = estimate(growing, allowed)
        likely -= (size - 1) * penalty[growing]
        better = likely > value[growing]
        growing = growing[better]
        chosen[growing], value[growing] = share.T[better], likely[better]
    return chosen


def _identified(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.pad(model.table, ((0, 0), (0, 1)))  # all but letters count for nothing
        for batch in batches:
            names, scores, sets = [], [], []
            for first, after, data, starts in blocks(batch["text"]):
                begin, _, row = spans(data, starts, LETTER)
                share = np.zeros((after - first, len(model.languages)))
                there = np.flatnonzero(np.diff(row))
                if len(there) and model.languages:
                    code = np.where(LETTER[data], _trigrams(data), BUCKETS)
                    share[there] = mixtures(np.stack([np.add.reduceat(x[code], begin) for x in table]), row[there])
                for k, own in enumerate(share, first):
                    lettered = any(map(str.isalpha, batch["text"][k].as_py() or ""))
                    order = [i for i in np.argsort(-own, kind="stable") if own[i] > 0] if lettered else []
                    names.append(model.languages[order[0]] if order else UNKNOWN)
                    scores.append(min(1.0, float(own[order[0]])) if order else 0.0)
                    sets.append([(model.languages[i], float(own[i])) for i in order])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(sets, pa.map_(pa.string(), pa.float64()))], ["id", "lang_pred", "score", "languages"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The languages of every whole text.

    Returns a row for each input row: the id column, ``lang_pred`` (the language of most
    words), ``score`` (its share of the words) and ``languages`` (all languages of the chosen
    set with their shares, strongest first). A text that is null or has no letters is
    ``und`` with score 0. Other columns are never read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, languages map<string, double>"
    return rows.mapInArrow(_identified(model), schema).withColumnRenamed("id", id_column)
