"""Near-duplicate documents by a chosen-path set similarity join.

Every document is a set of word shingles, summarised by minwise tokens. In each
of several independent trees, all documents start in one node. A node chooses a
few token positions by its own path, and a document moves on to one child per
chosen position, named by its token there, so two documents share a child about
as often as their sets overlap. Nodes with few documents are compared
exhaustively by their tokens; larger ones branch again, unless their documents are too
alike to part. Documents that met in any tree form a family. Each family is compared once, on
the full shingle sets of the whole texts: a large one in parts that share some pivots, which
joins the many copies of one text, and then whatever stays outside its largest group with all of it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.graph import connected_components, large_join
from jobmart.llm.tables import stored
from jobmart.llm.words import shingle_sets

TOKENS = 64
BRANCHES = 3
#: Nodes of at most so many documents are compared exhaustively.
LEAF_SIZE = 1000
#: A child that keeps so much of a large parent holds documents that are nearly alike. Branching
#: would copy them more often than it parts them, so they become one family.
ALIKE = 0.6
LEVELS = 12
#: Two texts of a small node whose tokens agree less often than this below the threshold aren't compared in
#: full. Of pairs just at the threshold, 1.3 in 10,000 lie so far off.
MARGIN = 0.2
#: Documents and shingles that are compared in full by one task.
PART_SIZE = 1000
PART_SHINGLES = 4_000_000
#: Documents of a large family that are compared with all of its parts.
PIVOTS = 16
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def trees_for(recall: float, similarity: float, branches: int = BRANCHES) -> int:
    """Independent trees with which a pair at the threshold meets with this probability."""
    miss = 0.0
    for _ in range(200):  # the chance that a pair is parted on all paths of an endless tree
        miss = (1 - similarity + similarity * miss) ** branches
    return max(1, math.ceil(math.log(1 - recall) / math.log(miss)))


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of the hash functions, the 31 leading bits of the least hash in the set."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(least, (_FACTORS[:, None] * shingles[None, k:k + 4096]).min(1), out=least)
    return least


def link_groups(n: int, alike: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each of n items the smallest item that it is linked with over any number of links.

    ``alike(i)`` tells which items are linked with i. An item that has joined the first
    item's group is skipped: whatever stays outside that group asks about all others itself.
    """
    group = np.arange(n)
    for i in range(n):
        if i and group[i] == group[0]:
            continue
        joined = np.unique(group[alike(i) | (group == group[i])])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group


def _summaries(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, tokens = [], [], []
            for s in shingle_sets(batch["text"], size):
                counts.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                tokens.append((minwise_tokens(s) >> np.uint64(33)).astype(np.int32) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["hash"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(tokens, pa.list_(pa.int32()))], ["id", "hash", "n_shingles", "set_key", "tokens"])
    return run


def _candidates(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compare a node's sets by their tokens; each gets the least set of its group."""
    def run(node: pa.Table) -> pa.Table:
        node = node.sort_by("set")
        sets = node["set"].to_numpy()
        tokens = node["tokens"].combine_chunks().flatten().to_numpy().reshape(len(sets), TOKENS)
        group = link_groups(len(sets), lambda i: (tokens == tokens[i]).mean(1) >= similarity - MARGIN)
        shared = np.bincount(group, minlength=len(sets))[group] > 1
        return pa.table({"set": sets[shared], "hub": sets[group][shared]})
    return run


def _similar_sets(texts: pa.ChunkedArray, size: int, similarity: float) -> Callable[[int], np.ndarray]:
    """Tells for a text which texts have a full shingle set that is similar enough."""
    percent = round(similarity * 100)
    sets = [s for chunk in texts.chunks for s in shingle_sets(chunk, size)]
    sizes = np.array([len(s) for s in sets])
    names, members = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    chosen = np.zeros(len(names), bool)

    def alike(i: int) -> np.ndarray:
        own = members[starts[i]:starts[i] + sizes[i]]
        chosen[own] = True
        common = np.add.reduceat(chosen[members], starts, dtype=np.int64)
        chosen[own] = False
        return 100 * common >= percent * (sizes + sizes[i] - common)
    return alike


def _confirmed(size: int, similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Link the sets of a part whose full shingle sets are similar enough."""
    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by("set")
        sets = part["set"].to_numpy()
        group = link_groups(len(sets), _similar_sets(part["text"], size, similarity))
        return pa.table({"a": sets, "b": sets[group]})
    return run


def _block_links(size: int, similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Link the groups of a block's sets whose full shingle sets are similar enough.

    A set that has joined the main group is skipped: whatever stays outside that group asks
    about all others itself.
    """
    def run(block: pa.Table) -> pa.Table:
        known, asks, main = block["known"].to_numpy(), block["asks"].to_numpy(), block["main"][0].as_py()
        alike, now = _similar_sets(block["text"], size, similarity), known.copy()
        for i in np.flatnonzero(asks):
            if now[i] != main:
                joined = np.unique(now[alike(i)])
                now[np.isin(now, joined)] = main if main in joined else joined[0]
        return pa.table({"a": known, "b": now}).filter(pa.array(known != now))
    return run


def _parts(rows: str, shingles: str) -> Column:
    """How many tasks it takes to hold so many documents with so many shingles."""
    return F.ceil(F.greatest(F.col(rows) / PART_SIZE, F.col(shingles) / PART_SHINGLES)).cast("long")


def _each(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))


def _families(met: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets that met others (set, hub), by the least set that they are connected with.

    Every set keeps one edge to its least hub; that hub's other edges are the same for all of its sets.
    """
    hubs = stored(met.groupBy("set").agg(F.min("hub").alias("least"), F.collect_set("hub").alias("hubs")), "hubs")
    between = hubs.select(F.explode("hubs").alias("a"), F.col("least").alias("b")).distinct()
    groups = connected_components(hubs.select(F.col("set").alias("a"), F.col("least").alias("b")).unionByName(between))
    members = large_join(hubs.select("set"), groups.toDF("set", "component"), "set", "left").select("set", F.coalesce("component", "set").alias("family"))
    members = large_join(members, sets.drop("tokens", "set_key"), "set")
    sizes = members.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where("n > 1")
    return stored(large_join(members, sizes.select("family", _parts("n", "total").alias("parts")), "family"), "families")


def _texts(families: DataFrame, docs: DataFrame) -> DataFrame:
    """One text for each set of a family."""
    found = large_join(families.select("set", "id", "hash"), docs, ["id", "hash"])
    return stored(found.select("set", "text").dropDuplicates(["set"]), "texts")  # rows may repeat id and text


def _links_within(families: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between the sets of each part of a family; the pivots are in all of its parts."""
    own = families.select("set", "family", F.pmod(F.xxhash64("set"), "parts").alias("part"))
    place = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("set", F.lit(1))))
    pivots = families.where("parts > 1").withColumn("place", place).where(F.col("place") <= PIVOTS)
    rows = own.unionByName(pivots.select("set", "family", _each(F.col("parts")).alias("part")))
    return (large_join(rows, texts, "set").groupBy("family", "part")
            .applyInArrow(_confirmed(size, similarity), "a long, b long"))


def _links_across(families: DataFrame, components: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between the groups that the parts of large families have left apart.

    Sets outside a family's largest group are compared with the whole family, block by block.
    """
    known = stored(large_join(families.where("parts > 1"), components.toDF("set", "component"), "set", "left")
                   .withColumn("known", F.coalesce("component", "set")).drop("component"), "known")
    groups = known.groupBy("family", "known").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    open_ones = (groups.groupBy("family").agg(F.max_by("known", F.struct("n", "known")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("joined"),
                                              F.sum("shingles").alias("all_shingles"), F.max_by("shingles", F.struct("n", "known")).alias("joined_shingles"))
                 .where("n > joined").select("family", "main", (F.col("n") - F.col("joined")).alias("open"),
                                             (F.col("all_shingles") - F.col("joined_shingles")).alias("open_shingles"))
                 .select("family", "main", _parts("open", "open_shingles").alias("asking")))
    rows, place = large_join(known, open_ones, "family"), F.xxhash64("set", F.lit(2))
    columns = ["set", "family", "known", "main"]
    asking = (rows.where("known <> main")
              .select(*columns, F.lit(True).alias("asks"), F.pmod(place, "asking").alias("x"), _each(F.col("parts")).alias("y")))
    asked = rows.select(*columns, F.lit(False).alias("asks"), _each(F.col("asking")).alias("x"), F.pmod(place, "parts").alias("y"))
    return (large_join(asking.unionByName(asked), texts, "set").groupBy("family", "x", "y")
            .applyInArrow(_block_links(size, similarity), "a long, b long"))


def _meetings(sets: DataFrame, trees: int, similarity: float) -> DataFrame:
    """Sets that reached a node with similar ones in some tree (set, hub), each with the least set of its group there."""
    small, alike = None, None
    add = lambda all_of, more: more if all_of is None else all_of.unionByName(more)
    places = sets.select("set", "tokens", F.lit(None).cast("long").alias("n"), F.explode(F.expr(f"sequence(1L, {trees}L)")).alias("node"))
    for level in range(1, LEVELS + 1):
        branch = F.explode(F.expr(f"sequence(0, {BRANCHES - 1})")).alias("branch")
        position = F.pmod(F.xxhash64("node") % TOKENS + F.col("branch") * (TOKENS // BRANCHES), F.lit(TOKENS))
        moved = (places.select("set", "tokens", "node", "n", branch)
                 .select("set", F.col("n").alias("parent"), F.xxhash64("node", "branch", F.get("tokens", position.cast("int"))).alias("node")))
        sizes = (moved.groupBy("node").agg(F.count("*").alias("n"), F.max("parent").alias("parent"), F.bit_xor(F.xxhash64("set")).alias("members"),
                                             F.min("set").alias("hub"))
                 .where("n > 1").groupBy("n", "members").agg(F.min("node").alias("node"), F.max("parent").alias("parent"), F.min("hub").alias("hub")))  # equal nodes once
        moved = stored(large_join(moved.drop("parent"), sizes.drop("members"), "node").select("set", "node", "n", "parent", "hub"), "nodes")
        small = add(small, moved.where(F.col("n") <= LEAF_SIZE).select("set", "node"))
        large = moved.where(F.col("n") > LEAF_SIZE)
        same = F.coalesce(F.col("n") >= ALIKE * F.col("parent"), F.lit(False)) if level < LEVELS else F.lit(True)
        alike = add(alike, large.where(same).select("set", "hub"))
        large = large.where(~same)
        if large.isEmpty():
            break
        places = large_join(large, sets.select("set", "tokens"), "set")
    similar = large_join(small, sets.select("set", "tokens"), "set").groupBy("node").applyInArrow(_candidates(similarity), "set long, hub long")
    return similar.unionByName(alike)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    similarity: float = 0.8, recall: float = 0.999999) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``similarity``.

    Words end at white space, and A-Z count as a-z. ``recall`` is the chance that a pair just at the
    threshold meets in some tree; of those that meet in small nodes only, another 1.3 in 10,000 are lost because
    their tokens agree too rarely. Every link is confirmed on both full sets.

    Returns a row for each input row: the id column, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether that is its own).
    Null texts and texts without words have no shingles and stay alone, as do rows with a
    null id, which are kept with a null component. Rows that repeat an id are compared each by its own
    text; other columns are ignored. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"), F.xxhash64(text_column).alias("hash"))
    sets = stored(docs.mapInArrow(_summaries(shingle_words), "id long, hash long, n_shingles long, set_key binary, tokens array<int>"), "shingles")
    unique = stored(sets.where("id is not null and set_key is not null")
                    .groupBy("set_key").agg(F.min(F.struct("id", "hash", "n_shingles", "tokens")).alias("x"))
                    .select("set_key", "x.*", F.monotonically_increasing_id().alias("set")), "sets")
    families = _families(_meetings(unique, trees_for(recall, similarity), similarity), unique)
    texts = _texts(families, docs)
    components = connected_components(_links_within(families, texts, shingle_words, similarity))
    if not families.where("parts > 1").isEmpty():
        across = _links_across(families, components, texts, shingle_words, similarity)
        components = connected_components(across.unionByName(components.toDF("a", "b")))
    groups = (large_join(unique.select("set", "set_key", "id"), components.toDF("set", "component"), "set", "left")
              .withColumn("component", F.coalesce("component", "set")))
    least = groups.groupBy("component").agg(F.min("id").alias("least"))
    first = large_join(groups, least, "component").select("set_key", "least")
    return (large_join(sets.select("id", "n_shingles", "set_key"), first, "set_key", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
