"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

A segmentation into pieces is a path through the text. For a merge-based vocabulary, a path
is right exactly if each two neighbouring pieces are what the merges make of their joined
text; a step weighs 0 if so and minus infinity if not. A chunk that begins inside a word
doesn't know which piece reaches into it. So each chunk yields a (max, +) transfer matrix
from the pieces that may cross its begin to those that may then cross its end, of which only
the finite entries are kept. The product of matrices is associative, so blocks of chunks are
multiplied in parallel. The few products of a document give the pieces at the blocks' boundaries, from
which each block traces its own chunks back, and all chunks are then encoded independently.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.tables import stored

#: Characters of a chunk; longer documents are giant.
CHUNK = 1 << 16
#: Chunks whose matrices one task multiplies.
BLOCK = 64
CACHED_WORDS = 200_000
#: Rows that a task encodes or decodes before it hands them on.
ROWS = 500
SPACE = "▁"
#: Pieces hold spaces only at their begin, so every run of spaces begins a word.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_BEGIN = re.compile(f"(?<!{SPACE}){SPACE}")
#: Overrides the model's normaliser setting that puts a space before each text.
_NO_PREFIX = b"\x1a\x02\x18\x00"

class Vocabulary(dict):
    """A merge-based SentencePiece model; as a dictionary, the ids of each word as bytes."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            model = file.read()
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.part = sentencepiece.SentencePieceProcessor(model_proto=model + _NO_PREFIX)
        own = self.whole
        self.pieces = {own.id_to_piece(i) for i in range(own.vocab_size()) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))}
        self.longest = max(map(len, self.pieces))
        self.joins = functools.lru_cache(1 << 16)(self._joins)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = array("i", self.part.encode(word.replace(SPACE, " "))).tobytes()
        return ids

    def encode(self, normal: str) -> bytes:
        """The ids of normalised text that begins where a piece does."""
        words = WORDS.findall(normal)
        if len(new := list({w for w in words if w not in self})) > 1:
            if len(self) + len(new) > CACHED_WORDS:
                self.clear()
            self.update((w, array("i", ids).tobytes()) for w, ids in zip(new, self.part.encode([w.replace(SPACE, " ") for w in new], num_threads=1)))
        return b"".join(map(self.__getitem__, words))

    def _joins(self, left: str, right: str) -> bool:
        """Whether the merges leave these two neighbours as they are. Characters without a piece never merge."""
        if left not in self.pieces or right not in self.pieces:
            return True
        return self.part.encode((left + right).replace(SPACE, " "), out_type=str) == [left, right]

    def _from(self, text: str, at: int) -> Iterator[int]:
        """Where a piece that begins at this place may end."""
        yield at + 1
        yield from (end for end in range(at + 2, min(len(text), at + self.longest) + 1) if text[at:end] in self.pieces)

    def crossings(self, text: str, at: int) -> list[tuple[int, int]]:
        """Begin and end of all pieces that may begin before this place and end at it or later."""
        return [(begin, end) for begin in range(max(0, at - self.longest), at) for end in self._from(text, begin) if end >= at]

    def _advance(self, text: str, ways: dict[int, dict[int, set]], end: int) -> dict[int, dict[int, set]]:
        """Extend all right paths to ``end`` or just past it.

        ``ways`` has for the end and begin of a path's last piece the entries it comes from.
        """
        while (at := min(ways, default=end)) < end:
            for begin, entries in ways.pop(at).items():
                for after in self._from(text, at):
                    if self.joins(text[max(0, begin):at], text[at:after]):
                        ways.setdefault(after, {}).setdefault(at, set()).update(entries)
        return ways

    def transfers(self, text: str, entries: list[tuple[int, int]], end: int) -> list[tuple[tuple[int, int], tuple[int, int]]]:
        """The finite entries of a chunk's matrix: which pieces may cross ``end`` after which of ``entries``."""
        ways: dict[int, dict[int, set]] = {}
        for entry in entries:
            ways.setdefault(entry[1], {}).setdefault(entry[0], set()).add(entry)
        word = WORD_BEGIN.search(text, max(ways, default=0), end)
        if word:  # no piece crosses the begin of a word, so what lies between the first and the last can't matter
            ways = self._advance(text, ways, word.start())
            last = text.rindex(SPACE, 0, end)
            while last and text[last - 1] == SPACE:
                last -= 1
            ways = {last: {last - 1: set().union(*ways[word.start()].values())}} if ways else {}
        ways = self._advance(text, ways, end)
        return [(entry, (begin, after)) for after, begins in ways.items() for begin, found in begins.items() for entry in found]


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, ROWS) for batch in batches for k in range(0, max(1, len(batch)), ROWS))


def _ids(found: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _encoded(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in _small(batches):
            found = [words.encode(words.whole.normalize(text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], _ids(found)], ["id", "ids"])
    return run


def _cut(path: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Chunks of normalised text, with as much around them as a piece can reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            for k in range(len(batch)):
                normal = words.whole.normalize(batch["text"][k].as_py())
                at = range(0, len(normal), size)
                base = [max(0, a - words.longest) for a in at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["row"][k].as_py()] * len(at), pa.int64()), pa.array(at, pa.int64()), pa.array(base, pa.int64()),
                     pa.array([min(len(normal), a + size) for a in at], pa.int64()),
                     pa.array([normal[b:a + size + words.longest] for a, b in zip(at, base)], pa.string())], ["row", "begin", "base", "end", "normal"])
    return run


def _transferred(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            rows = []
            for row, begin, base, end, normal in zip(*(c.to_pylist() for c in batch.columns)):
                entries = words.crossings(normal, begin - base) if begin else [(-1, 0)]
                rows += [(row, begin, a + base, b + base, c + base, d + base) for (a, b), (c, d) in words.transfers(normal, entries, end - base)]
            names = ["row", "begin", "in_begin", "in_end", "out_begin", "out_end"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [()] * 6)], names)
    return run


STATES = ["in_begin", "in_end", "out_begin", "out_end"]
_MATRIX = "row long, begin long, " + ", ".join(f"{c} long" for c in STATES)


def _matrices(steps: pa.Table) -> list[tuple[int, list[tuple[tuple, tuple]]]]:
    """Begin and finite entries of each matrix, in order."""
    found: dict[int, list] = {}
    for begin, a, b, c, d in zip(*(steps[name].to_pylist() for name in ("begin", *STATES))):
        found.setdefault(begin, []).append(((a, b), (c, d)))
    return sorted(found.items())


def _table(row: int, steps: list[tuple[int, tuple, tuple]]) -> pa.Table:
    columns = zip(*((row, begin, *before, *after) for begin, before, after in steps))
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(("row", "begin", *STATES), columns)})


def _multiplied(block: pa.Table) -> pa.Table:
    """The product of a block's matrices."""
    (first, product), *others = _matrices(block)
    for _, matrix in others:
        following: dict[tuple, list] = {}
        for before, after in matrix:
            following.setdefault(before, []).append(after)
        product = {(start, after) for start, before in product for after in following.get(before, ())}
    return _table(block["row"][0].as_py(), [(first, before, after) for before, after in product])


def _traced(steps: pa.Table) -> pa.Table:
    """The one path through neighbouring matrices from the given state to the given one, or to the document's end."""
    start, end = ((steps[f"{side}_begin"][0].as_py(), steps[f"{side}_end"][0].as_py()) for side in ("from", "to"))
    reached, back = {start}, []
    for begin, matrix in _matrices(steps):
        back.append((begin, {after: before for before, after in matrix if before in reached}))
        reached = set(back[-1][1])
    state, path = min(reached) if end[0] is None else end, []
    for begin, before in reversed(back):
        path.append((begin, before[state], state))
        state = before[state]
    return _table(steps["row"][0].as_py(), path)


def _boundaries(transfers: DataFrame, chunk: int) -> DataFrame:
    """Where each chunk's own pieces begin and end: a parallel scan over blocks of chunks."""
    transfers = transfers.withColumn("block", F.floor(F.col("begin") / (chunk * BLOCK)))
    products = transfers.groupBy("row", "block").applyInArrow(_multiplied, _MATRIX)
    nowhere = F.lit(None).cast("long")
    document = products.withColumns({"from_begin": F.lit(-1), "from_end": F.lit(0), "to_begin": nowhere, "to_end": nowhere})
    ends = document.groupBy("row").applyInArrow(_traced, _MATRIX).select(
        "row", F.floor(F.col("begin") / (chunk * BLOCK)).alias("block"), *[F.col(c).alias(c.replace("in_", "from_").replace("out_", "to_")) for c in STATES])
    path = transfers.join(ends, ["row", "block"]).groupBy("row", "block").applyInArrow(_traced, _MATRIX)
    return path.select("row", "begin", F.col("in_end").alias("first"), F.col("out_end").alias("after"))


def _encoded_chunks(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            found = [words.encode(normal[first - base:after - base]) for normal, base, first, after in
                     zip(*(batch[c].to_pylist() for c in ("normal", "base", "first", "after")))]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["begin"], _ids(found)], ["row", "begin", "ids"])
    return run


def encode_texts(docs: DataFrame, model: str | None = None, id_column: str = "doc_id", text_column: str = "text", chunk: int = CHUNK) -> DataFrame:
    """The piece ids of every whole text, the same as the ``sentencepiece`` library gives.

    ``model`` is a merge-based SentencePiece file that every executor can read, by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names. Texts of more than
    ``chunk`` characters are encoded in chunks that any task can take.

    Returns a row for each input row: the id column and ``ids``. Null and empty texts have no
    ids. Null and repeated ids are kept as they are.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = rows.where(~long).mapInArrow(_encoded(model), f"id {kind}, ids array<int>")
    giants = stored(rows.where(long).withColumn("row", F.monotonically_increasing_id()), "giants")
    chunks = stored(giants.select("row", "text").mapInArrow(_cut(model, chunk), "row long, begin long, base long, end long, normal string")
                    .repartition("row", "begin"), "chunks")
    transfers = stored(chunks.mapInArrow(_transferred(model), _MATRIX), "matrices")
    pieces = chunks.join(_boundaries(transfers, chunk), ["row", "begin"]).mapInArrow(_encoded_chunks(model), "row long, begin long, ids array<int>")
    whole = pieces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("begin", "ids"))).alias("parts"))
    whole = giants.select("row", "id").join(whole, "row", "left").select("id", F.flatten(F.coalesce("parts.ids", F.array())).alias("ids"))
    return short.unionByName(whole).withColumnRenamed("id", id_column)


def _decoded(path: str, column: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(path).whole
        names = [own.id_to_piece(i) for i in range(own.vocab_size())]
        piece = [b" \xe2\x81\x87 " if own.is_unknown(i) else b"" if own.is_control(i) else bytes([int(x[3:-1], 16)]) if own.is_byte(i)
                 else x.replace(SPACE, " ").encode() for i, x in enumerate(names)]
        for batch in _small(batches):
            texts = [b"".join(map(piece.__getitem__, ids.values.to_numpy().tolist())).decode("utf-8", "replace").removeprefix(" ") if ids.is_valid else None
                     for ids in batch.column(column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])
    return run


def decode_ids(encoded: DataFrame, model: str | None = None, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with the decoded ``text`` of each row's ids; null ids give null.

    Encoding keeps every character, so the text is the one that was encoded, as the model
    normalises it.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encoded.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoded(model, encoded.columns.index(ids_column)), f"{schema}, text string")
