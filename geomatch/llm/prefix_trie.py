"""The trie of conversation beginnings: which conversations share their first turns.

Conversations are sorted by their turns, so those that begin alike stand side by side,
and the trie follows from how many first turns neighbours share (LCP). Sorted rows are
cut into blocks, one task each. For every candidate prefix, binary searches over a
sparse table of range minimums find how far to the left and to the right it reaches, on
their own and without a stack; sums over that interval give its counts. A second sparse
table over the blocks finds where a prefix that enters a block from the left begins. The
parts of such prefixes, at most one for each depth and block, are then put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomatch.llm.chat import batches_of
from geomatch.session import RunDir

WORD = r"[^\x20\x09-\x0D]+"
# Turns in a block on average.
BLOCK_TURNS = 400_000
# Conversation ids in one piece of text to be hashed.
IDS_TOGETHER = 1000

NOTHING = sha256(b"").hexdigest()
# Bytes of a turn's key.
KEY = 16

PARTS = (
    "block int, home int, depth int, whole boolean, up_home int, up_whole boolean, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<string>, ends_sha256 string"
)
NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class SparseTable:
    """Least values of all ranges whose length is a power of two; any range is two of them."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Least value in each closed range."""
        level = np.frexp(end - start + 1)[1] - 1
        found = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.levels[k][start[own]], self.levels[k][end[own] - 2**k + 1])
        return found

    def first_row(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """How far left of each row all values stay at ``depth`` or above: the last row at or before it that is below, or 0."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            start = at - 2**k + 1
            fits = (start >= 1) & (self.levels[k][np.maximum(start, 0)] >= depth)
            at[fits] = start[fits] - 1
        return at

    def last_row(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last row after ``at`` up to which all values stay at ``depth`` or above; ``at`` itself if there is none."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            fits = at + 2**k < len(self.levels[0])
            fits[fits] = self.levels[k][at[fits] + 1] >= depth[fits]
            at[fits] += 2**k
        return at


class Blocks(NamedTuple):
    """For each block in order: its number, and the turns its first row shares with the row before it; -1 for the first block."""

    numbers: np.ndarray
    borders: np.ndarray
    least: SparseTable  # of the turns that neighbours share, by block

    def home(self, place: int, depth: np.ndarray) -> np.ndarray:
        """The block in which prefixes begin that enter this one from the left."""
        return self.numbers[self.least.first_row(np.full(len(depth), place - 1), depth)]


def conversation_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation: its turns' ``keys`` as bytes, and the ``words`` of each turn.

    A key stands for the role and text of a turn; the order of keys is as good as that of texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", key.alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    said = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "key", "words"))).alias("said"))
    found = said.select("conv_id", F.unhex(F.array_join("said.key", "")).alias("keys"), F.col("said.words").alias("words"))
    if conversations is None:
        return found
    silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left_anti")
    return found.unionByName(silent.select("conv_id", F.lit(b"").alias("keys"), F.array().cast("array<int>").alias("words")))


def shared_turns(one: bytes, two: bytes) -> int:
    """How many first turns two conversations share, by their keys."""
    a, b = (np.frombuffer(x, f"V{KEY}")[: min(len(one), len(two)) // KEY] for x in (one, two))
    apart = np.flatnonzero(a != b)
    return int(apart[0]) if len(apart) else len(a)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``at``, the place in the block, and ``lcp``, the turns shared with the row before; -1 for the first row."""
    before, at = None, 0
    for batch in batches:
        lcp = []
        for keys in batch["keys"].to_pylist():
            lcp.append(-1 if before is None else shared_turns(before, keys))
            before = keys
        places = pa.array(np.arange(at, at + len(lcp)))
        at += len(lcp)
        yield pa.RecordBatch.from_arrays([*batch.columns, places, pa.array(lcp, pa.int32())], names=[*batch.schema.names, "at", "lcp"])


def find_blocks(rows: DataFrame) -> Blocks:
    """What every task needs to know of the other blocks: two numbers for each."""
    ends = rows.groupBy("block").agg(F.min_by("keys", "at").alias("first"), F.max_by("keys", "at").alias("last"), F.min(F.when(F.col("at") > 0, F.col("lcp"))).alias("least"))
    pairs = ends.select("block", "first", F.lag("last").over(Window.orderBy("block")).alias("before"), "least")

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [-1 if b is None else shared_turns(b, a) for a, b in zip(batch["first"].to_pylist(), batch["before"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["block"], pa.array(shared, pa.int32()), batch["least"]], names=["block", "border", "least"])

    found = sorted(pairs.mapInArrow(borders, "block int, border int, least int").collect())
    numbers, shared = np.array([r.block for r in found], np.int64), np.array([r.border for r in found], np.int64)
    least = np.array([r.border if r.least is None else min(r.border, r.least) for r in found], np.int64)
    return Blocks(numbers, shared, SparseTable(least))


def block_nodes(table: pa.Table, blocks: Blocks) -> pa.Table:
    """The nodes of a block; of those that reach into other blocks, this block's part."""
    table = table.sort_by("at").combine_chunks()
    number = table["block"][0].as_py()
    place = int(np.searchsorted(blocks.numbers, number))
    after = blocks.borders[place + 1] if place + 1 < len(blocks.borders) else -1
    conv_id, lcp = table["conv_id"].to_numpy(), table["lcp"].to_numpy().astype(np.int64)
    lcp[0] = blocks.borders[place]
    size = pc.list_value_length(table["words"]).to_numpy().astype(np.int64)
    m, start = len(size), np.concatenate([[0], np.cumsum(size)])
    words = np.concatenate([[0], np.cumsum(pc.list_flatten(table["words"]).to_numpy(), dtype=np.int64)])

    # Candidates: the prefixes that begin in a row, and all of the first row.
    first = lcp + 1
    first[0] = 0
    count = np.maximum(size - first + 1, 0)
    base = np.cumsum(count) - count
    row = np.repeat(np.arange(m), count)
    depth = np.arange(len(row)) - base[row] + first[row]
    shared, ids = SparseTable(lcp), SparseTable(conv_id)
    right = shared.last_row(row, depth)
    left = shared.first_row(row, depth - 1)
    up = np.where(depth > 0, base[left] + depth - 1 - first[left], 0)

    begins = depth > lcp[row]
    whole = begins & ~((right == m - 1) & (depth <= after))
    home = np.full(len(row), number)
    home[~begins] = blocks.home(place, depth[~begins])
    least_id = ids.least(row, right)

    added = lambda values: np.concatenate([[0], np.cumsum(values)])
    upto = lambda i, d: words[start[i] + np.maximum(d, 0)] - words[start[i]]  # words in the first d turns of a row
    rows = np.arange(m)
    all_words, new_words = upto(rows, size), upto(rows, size) - upto(rows, lcp)
    leaves = added((size > 0) & (np.append(lcp[1:], after) < size))
    n = right - row + 1
    # Words of all members from this depth on, less those of each distinct prefix once.
    said = added(all_words)[right + 1] - added(all_words)[row] - n * upto(row, depth - 1)
    once = added(new_words)[right + 1] - added(new_words)[row + 1] + np.where(begins, all_words[row] - upto(row, depth - 1), new_words[row])

    # Equal conversations stand together, by id; they end at the node that their first row proposes.
    changes = np.append(np.flatnonzero(lcp != size), m)
    changes = changes[changes > 0]
    pieces: list[list[str] | None] = [None] * len(row)
    digests: list[str | None] = [NOTHING] * len(row)
    for i in np.flatnonzero(depth == size[row]):
        own = conv_id[row[i] : changes[np.searchsorted(changes, row[i], "right")]]
        said_ids = [",".join(map(str, own[k : k + IDS_TOGETHER].tolist())) for k in range(0, len(own), IDS_TOGETHER)]
        if whole[i]:
            digests[i] = sha256(",".join(said_ids).encode()).hexdigest()
        else:
            pieces[i] = said_ids

    integers = lambda values, kind=None, mask=None: pa.array(values, kind or pa.int64(), mask=mask)
    columns = {
        "block": integers(np.full(len(row), number), pa.int32()), "home": integers(home, pa.int32()), "depth": integers(depth, pa.int32()), "whole": pa.array(whole),
        "up_home": integers(home[up], pa.int32()), "up_whole": pa.array(whole[up] | (depth == 0)), "conv_id": integers(least_id),
        "parent_conv_id": integers(least_id[up], mask=(depth == 0) | ~whole[up]), "n_convs": integers(n),
        "n_children": integers(np.bincount(up[begins & (depth > 0)], minlength=len(row))), "n_leaves": integers(leaves[right + 1] - leaves[row]),
        "saved_tokens": integers(said - once), "ends": pa.array(pieces, pa.list_(pa.string())), "ends_sha256": pa.array(digests, pa.string()),
    }
    return pa.table(columns)


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its pieces of ids, which come in order; only one piece is held at a time."""

    def found() -> Iterator[tuple]:
        node, digest = None, sha256()
        for batch in batches:
            for home, depth, ids in zip(*(batch[c].to_pylist() for c in ("home", "depth", "ids")), strict=True):
                if (home, depth) == node:
                    digest.update(b",")
                else:
                    if node:
                        yield *node, digest.hexdigest()
                    node, digest = (home, depth), sha256()
                digest.update(ids.encode())
        if node:
            yield *node, digest.hexdigest()

    return batches_of(found(), ["home", "depth", "digest"], [pa.int32(), pa.int32(), pa.string()])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The trie of all beginnings of conversations, one row for each node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns go by number, null first; those that share one by a fixed order
    of their texts. A null role or text counts as empty, and rows without a
    ``conv_id`` belong to no conversation. ``conversations`` may name (by
    ``conv_id``) ones without turns. A node stands for the distinct first turns,
    ``depth`` of them, of its members; the root for none. Returns ``conv_id`` (the
    smallest member), ``depth``, ``parent_conv_id`` (the same of the node above; null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in the subtree), ``saved_tokens`` (words that need not be repeated if
    each distinct prefix of the subtree is stored once) and ``ends_sha256`` (a
    digest of the ids, ascending and comma-joined, of members that end here).
    Without conversations there are no nodes. Memory of a task grows with
    ``block_turns`` and the longest conversation (20 bytes a turn), not with the
    number of conversations that begin alike.
    """
    spark, run = turns.sparkSession, RunDir(turns.sparkSession, "prefix_trie")
    conversation_rows(turns, conversations).write.parquet(run.path("conversations"))
    said = spark.read.parquet(run.path("conversations"))
    total = said.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ordered = said.repartitionByRange(max(1, -(-total // block_turns)), "keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    ordered = ordered.select("conv_id", "keys", "words", F.spark_partition_id().alias("block"))
    ordered.mapInArrow(compare_neighbours, "conv_id long, keys binary, words array<int>, block int, at long, lcp int").write.parquet(run.path("sorted"))
    rows = spark.read.parquet(run.path("sorted"))

    blocks = find_blocks(rows)
    rows.select("block", "at", "conv_id", "words", "lcp").groupBy("block").applyInArrow(lambda t: block_nodes(t, blocks), PARTS).write.parquet(run.path("parts"))
    parts = spark.read.parquet(run.path("parts"))

    split = parts.where("not whole")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = split.groupBy("home", "depth").agg(F.min("conv_id").alias("conv_id"), F.first("up_home").alias("up_home"), *sums)
    ends = split.select("home", "depth", "block", F.posexplode("ends").alias("piece", "ids")).repartition("home", "depth").sortWithinPartitions("home", "depth", "block", "piece")
    digests = ends.select("home", "depth", "ids").mapInArrow(digest_ends, "home int, depth int, digest string")
    joined = joined.join(digests, ["home", "depth"], "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NOTHING))).drop("digest")
    joined.write.parquet(run.path("joined"))
    joined = spark.read.parquet(run.path("joined"))

    above = joined.select(F.col("home").alias("up_home"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    columns = [c for c in NODES if c != "parent_conv_id"]
    under = parts.where("whole and not up_whole").select("up_home", *columns).unionByName(joined.select("up_home", *columns))
    nodes = parts.where("whole and up_whole").select(NODES).unionByName(under.join(above, ["up_home", "depth"], "left").select(NODES))
    # A root without any turns below it is a leaf itself.
    return nodes.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
