"""Groups of texts whose sets of word shingles overlap, by an exact similarity join.

Two texts link if the Jaccard similarity of their shingle sets reaches a limit.
The join has three steps:

1. Count in how many texts each shingle occurs. A text that links to another
   shares one of its rarest shingles with it (as many as may differ, and one
   more). Texts without such a shared shingle are done.
2. Texts joined by these shingles make up blocks, and no link leaves a block.
3. A block's texts become a signature tree: each node holds the bitmaps of its
   texts' shingles, OR-combined, and the range of their sizes. A traversal of
   pairs of nodes skips those that can't overlap enough, or are connected
   already, and compares the remaining sets exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.llm.components import components
from geomatch.llm.words import MIX, Words, by_bucket, in_order, part_hashes, texts_of, windows, word_runs
from geomatch.session import RunDir, table_path

SHINGLE = 5
PERCENT = 75
FAN_OUT = 8
# Texts compared in one task. Larger blocks are cut into tiles of this size, and each pair of tiles is a task.
TILE = 4096


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; of all its words together if they are too few."""
    hashes, places = windows(words, size)
    of = np.searchsorted(places, words.first)
    for i, (start, end) in enumerate(zip(words.first, words.first[1:], strict=False)):
        if 0 < end - start < size:
            yield part_hashes(words.hashes[start:end], np.array([0]), np.array([end - start]), 5)
        else:
            yield np.unique(hashes[of[i] : of[i + 1]])


def sets_of(texts: pa.Array, size: int) -> list[np.ndarray]:
    return [s for _, words in word_runs(texts, lower=True) for s in shingle_sets(words, size)]


def digest(shingles: np.ndarray) -> int:
    """64 bits that stand for a set."""
    mixed = (shingles ^ shingles >> np.uint64(31)) * MIX
    return int((mixed ^ mixed >> np.uint64(33)).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


class Tree:
    """A signature tree over sets; level 0 holds the sets themselves."""

    def __init__(self, sets: list[np.ndarray]):
        size = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(8 * np.median(size), 512, 1 << 16)).bit_length()
        signs = np.zeros((len(sets), bits // 8), np.uint8)
        for row, shingles in zip(signs, sets, strict=True):
            own = np.zeros(bits, bool)
            own[shingles % np.uint64(bits)] = True
            row[:] = np.packbits(own)
        hidden = size - np.bitwise_count(signs).sum(axis=1, dtype=np.int64)
        # Bitmaps; how many shingles share their bit with others of the set, at most; least and greatest size.
        self.levels = [(signs, hidden, size, size)]
        while len(signs) > 1:
            joins = np.bitwise_or, np.maximum, np.minimum, np.maximum
            cut = np.arange(0, len(signs), FAN_OUT)
            self.levels.append(tuple(join.reduceat(x, cut) for join, x in zip(joins, self.levels[-1], strict=True)))
            signs = self.levels[-1][0]

    def may_link(self, level: int, node: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of the other nodes may hold a set that overlaps enough with one of this node."""
        signs, hidden, low, high = self.levels[level]
        common = np.bitwise_count(signs[node] & signs[others]).sum(axis=1, dtype=np.int64)
        most = np.minimum(common + np.minimum(hidden[node], hidden[others]), np.minimum(high[node], high[others]))
        fits = (100 * high[node] >= percent * low[others]) & (100 * high[others] >= percent * low[node])
        return fits & ((100 + percent) * most >= percent * (low[node] + low[others]))


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    small, large = (one, two) if len(one) <= len(two) else (two, one)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    overlap = int((large[at] == small).sum())
    return 100 * overlap >= percent * (len(one) + len(two) - overlap)


def find_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all sets that similarity connects; pairs that are connected already are skipped."""
    tree, root, links = Tree(sets), np.arange(len(sets)), []
    todo = [(len(tree.levels) - 1, 0, np.array([0]))]
    while todo:
        level, node, near = todo.pop()
        if level == 0:
            near = near[root[near] != root[node]]
            while len(near):
                if similar(sets[node], sets[near[0]], percent):
                    links.append((node, int(near[0])))
                    root[root == root[near[0]]] = root[node]
                near = near[1:]
                near = near[root[near] != root[node]]
            continue
        count, span = len(tree.levels[level - 1][0]), FAN_OUT ** (level - 1)
        below = (near[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        for child in range(node * FAN_OUT, min((node + 1) * FAN_OUT, count)):
            others = below[(below >= child) & (below < count)]
            own = root[child * span : (child + 1) * span]
            if (own == own[0]).all():
                joined = np.logical_and.reduceat(root == own[0], np.arange(0, len(root), span))
                others = others[~joined[others]]
            others = others[tree.may_link(level - 1, child, others, percent)]
            if len(others):
                todo.append((level - 1, child, others))
    return links


def shared_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Shingle sets by document: ``doc_id``, ``n_shingles`` and ``set_id``; for those that may link also ``keys`` and ``shingles``.

    ``keys`` are the rarest shingles, as many as may be missing in a linked set
    and one more, without those that occur nowhere else.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = buckets = 2 * parts
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    # An id may be a struct; its fields count as nullable in the results of Arrow functions, so they have to here.
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").cast(doc_id).alias("doc_id"), text, F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).cast("int").alias("slice"))
    dealt = rows.repartition(parts, "slice")
    none = np.zeros(0, np.uint64)

    def hash_slice(key: tuple, table: pa.Table) -> pa.Table:
        hashes = np.concatenate([none, *sets_of(texts_of(in_order(table)), size)])
        order, starts = by_bucket(hashes, buckets)
        # Half a hash is enough to count by: a rare mix-up makes a shingle look shared and is found out later.
        halves = (hashes[order] >> np.uint64(32)).astype(np.uint32)
        full = np.flatnonzero(np.diff(starts))
        packed = [halves[starts[b] : starts[b + 1]].tobytes() for b in full]
        return pa.table({"slice": pa.array([key[0].as_py()] * len(full), pa.int32()), "bucket": pa.array(full, pa.int32()), "hashes": pa.array(packed, pa.binary())})

    def count_bucket(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h.as_py(), np.uint32) for h in table["hashes"]]
        _, which, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        steps = np.log2(counts).astype(np.uint8)[which]  # 0: occurs once
        packed = [s.tobytes() for s in np.split(steps, np.cumsum([len(h) for h in hashes])[:-1])]
        return table.select(["slice", "bucket"]).append_column("steps", pa.array(packed, pa.binary()))

    def choose_keys(table: pa.Table, marks: pa.Table) -> pa.Table:
        table = in_order(table)
        sets = sets_of(texts_of(table), size)
        hashes = np.concatenate([none, *sets])
        order, starts = by_bucket(hashes, buckets)
        steps = np.zeros(len(hashes), np.uint8)
        for bucket, own in zip(marks["bucket"].to_pylist(), marks["steps"].to_pylist(), strict=True):
            steps[order[starts[bucket] : starts[bucket + 1]]] = np.frombuffer(own, np.uint8)
        set_ids, keys, kept, at, seen = [], [], [], 0, set()
        for shingles in sets:
            n, own = len(shingles), steps[at : at + len(shingles)]
            at += n
            set_ids.append(digest(shingles))
            most = n - -(-percent * n // 100) + 1
            if not n or set_ids[-1] in seen or np.count_nonzero(own == 0) >= most:
                keys.append(None)
                kept.append(None)
                continue
            seen.add(set_ids[-1])
            rarest = np.lexsort((shingles, own))[:most]
            keys.append(shingles[rarest[own[rarest] > 0]].view(np.int64))
            kept.append(shingles.tobytes())
        columns = {
            "doc_id": table["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "set_id": pa.array(set_ids, pa.int64()),
            "keys": pa.array(keys, pa.list_(pa.int64())), "shingles": pa.array(kept, pa.binary()),
        }
        return pa.table(columns)

    hashed = dealt.groupBy("slice").applyInArrow(hash_slice, "slice int, bucket int, hashes binary")
    marks = hashed.groupBy("bucket").applyInArrow(count_bucket, "slice int, bucket int, steps binary")
    return dealt.groupBy("slice").cogroup(marks.groupBy("slice")).applyInArrow(
        choose_keys, f"doc_id {doc_id}, n_shingles long, set_id long, keys array<long>, shingles binary"
    )


def similarity_links(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between sets of a block, enough to connect all that similarity connects."""
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = blocks.unionByName(blocks.select(F.col("root").alias("node"), "root").distinct())
    tiles = members.groupBy("root").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    rows = sets.join(members, F.col("set_id") == F.col("node")).join(tiles, "root").select("root", "set_id", "shingles", "tiles")
    small = rows.where("tiles = 1").select("root", "set_id", "shingles", F.pmod(F.xxhash64("root"), F.lit(8 * parts)).alias("task"))
    large = rows.where("tiles > 1").withColumn("own", F.pmod(F.xxhash64("set_id"), "tiles"))
    large = large.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).where("own != other")
    large = large.select("root", "set_id", "shingles", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("task"))

    def link(table: pa.Table) -> pa.Table:
        held: dict[int, dict[int, np.ndarray]] = {}
        for root, set_id, shingles in zip(*(table[c].to_pylist() for c in ("root", "set_id", "shingles")), strict=True):
            held.setdefault(root, {})[set_id] = np.frombuffer(shingles, np.uint64)
        found = []
        for own in held.values():
            ids = sorted(own, key=lambda i: (own[i][0], len(own[i]), i))  # likely neighbours side by side
            found += [(ids[a], ids[b]) for a, b in find_links([own[i] for i in ids], percent)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ([], []))], names=["a", "b"])

    return small.unionByName(large).groupBy("task").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The group of near-duplicates of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space, with A-Z in lower case; a set holds all
    distinct runs of ``size`` words, or all words as one if they are fewer. Sets
    link if ``percent`` or more of their union is common. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead
    to, one row for each input row. Null and empty texts link with nothing.
    """
    spark, path = docs.sparkSession, RunDir(docs.sparkSession, "near_duplicates").path("sets")
    shared_shingles(docs, size, percent).write.parquet(path)
    rows = spark.read.parquet(path)

    keys = rows.where("keys is not null").select("set_id", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a < last").select("key", "a")
    blocks = components(keys.join(first, "key").select("a", F.col("set_id").alias("b")))
    links = similarity_links(rows.where("shingles is not null").select("set_id", "shingles"), blocks, percent)
    groups = components(links)

    owned = rows.where("n_shingles > 0").select("doc_id", "n_shingles", "set_id").join(groups, F.col("set_id") == F.col("node"), "left")
    owned = owned.select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    least = owned.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    empty = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return owned.join(least, "root").select("doc_id", "n_shingles", "component_id").unionByName(empty)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
