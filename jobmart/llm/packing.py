"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised once, in place. Only the lengths of their pieces are then dealt
into large pools, and each pool is packed by best-two-fit: a sequence is filled greedily,
largest piece first; then its smallest piece gives way to two unpacked ones if those
fill the gap more tightly.
"""

from __future__ import annotations

import base64
import functools
import json
import math
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.tables import stored

#: Pieces that are packed together. More of them leave fewer gaps.
POOL = 200_000
#: How byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length is left to ``tokenizers``: ``tiktoken``'s pattern search runs out of stack on very long runs.
LONG_GAP = re.compile(r"\s{10000}")
PIECES = "id long, piece int, start long, length long, ids_crc32 long"


@functools.cache
def byte_bpe(path: str) -> Callable[[str], list[int]]:
    """The encoder of a byte-level BPE vocabulary in a ``tokenizers`` JSON file, run by ``tiktoken``, which is faster."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Such files write each byte as a printable character: itself, or one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding(base64.b16encode(path.encode()).decode(), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        if len(text) >= 10000 and LONG_GAP.search(text):
            return _whole(path).encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all") if any(s in text for s in special) else encoding.encode_ordinary(text)
    return encode


@functools.cache
def _whole(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _pieces(tokenizer: str, end: int, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), end], "<u4")
                cuts = [0, *range(len(ids) % limit or limit, len(ids) + 1, limit)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["id", "piece", "start", "length", "ids_crc32"])
    return run


def best_two_fit(lengths: np.ndarray, limit: int) -> list[list[int]]:
    """Sequences of rows whose lengths add up to at most ``limit``."""
    rows = [[] for _ in range(limit + 1)]
    for row, length in enumerate(lengths.tolist()):
        rows[length].append(row)
    there = sum(1 << n for n in range(1, limit + 1) if rows[n])  # bit n: pieces of length n are left

    def largest(most: int) -> int:
        return (there & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    def take(length: int) -> int:
        nonlocal there
        row = rows[length].pop()
        if not rows[length]:
            there ^= 1 << length
        return row

    sequences = []
    while there:
        inside, gap = [], limit
        while (length := largest(gap)) > 0:
            inside.append((length, take(length)))
            gap -= length
        if gap and len(inside) > 1:
            least, row = inside[-1]
            room, best = gap + least, (least, 0, 0)
            one = largest(room - 1)
            while 2 * one > best[0]:
                two = largest(min(one, room - one))
                if two == one and len(rows[one]) < 2:
                    two = largest(one - 1)
                if two > 0 and one + two > best[0]:
                    best = (one + two, one, two)
                    if one + two == room:
                        break
                one = largest(one - 1)
            if best[1]:
                inside[-1:] = [(n, take(n)) for n in best[1:]]
                rows[least].append(row)
                there |= 1 << least
        sequences.append([row for _, row in inside])
    return sequences


def _packed(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not pool:
            return
        lengths, base = pool["length"].to_numpy(), int(pool["pool"][0].as_py()) << 32
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k, rows in enumerate(best_two_fit(lengths, limit)):
            sequence[rows] = base + k
            offset[rows] = np.cumsum(lengths[rows]) - lengths[rows]
        pool = pool.drop_columns(["pool"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from pool.to_batches(max_chunksize=50_000)
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end: int = 2, limit: int = 1024,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``limit`` tokens as possible.

    ``tokenizer`` is a byte-level BPE file that every executor can read, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. Each document is its
    ids and then ``end``. Longer ones are cut into pieces of ``limit`` tokens, of which the
    first may be shorter; others stay whole.

    Returns a row for each piece: the id column, ``piece`` from 0, ``start`` (the document's
    ids before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``, its place there; sequences have no gaps. A null or empty
    text is the end token alone. Null and repeated ids are packed like any other.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    pieces = stored(docs.mapInArrow(_pieces(tokenizer, end, limit), PIECES).withColumn("row", F.monotonically_increasing_id()), "pieces")
    pools = max(1, math.ceil(pieces.count() / POOL))
    dealt = pieces.repartition(pools, F.xxhash64("row")).drop("row").withColumn("pool", F.spark_partition_id())
    return (dealt.mapInArrow(_packed(limit), f"{PIECES}, sequence_id long, offset long").withColumnRenamed("id", id_column))
