"""Packing of tokenized documents into training sequences of one length.

Each document is cut into full sequences and a rest. The rests are packed as a
cutting-stock problem: a linear program over a histogram of their lengths
chooses which patterns of lengths fill sequences best, and a knapsack prices
new patterns. Only the histogram, whose size is fixed, reaches the driver. The
documents then take their places by their rank among rests of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomatch.llm.tokens import default_tokenizer, word_ids
from geomatch.session import RunDir, table_path

SEQUENCE = 2048
END_ID = 1
# Lengths are rounded up to multiples of a grain in the patterns; a sequence has this many grains.
GRAINS = 256

Pattern = tuple[tuple[int, int], ...]


def best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, Counter]:
    """The most valuable multiset of sizes that fits the room, by dynamic programming."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fit = np.flatnonzero(sizes <= r)
        if len(fit):
            values = worth[fit] + best[r - sizes[fit]]
            k = int(values.argmax())
            if values[k] > best[r - 1]:
                best[r], last[r] = values[k], fit[k]
                continue
        best[r] = best[r - 1]
    taken, r = Counter(), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            taken[int(last[r])] += 1
            r -= int(sizes[last[r]])
    return float(best[room]), taken


def fill(left: dict[int, int], room: int) -> Counter:
    """The largest piece left and those that fill the rest of the room most closely."""
    taken = Counter([max(left)])
    room -= max(left)
    how: dict[int, tuple[int, int]] = {0: (0, 0)}
    for size in sorted(left, reverse=True):
        for _ in range(min(left[size] - taken[size], room // size)):
            new = {s + size: (s, size) for s in how if s + size <= room and s + size not in how}
            if not new or room in how:
                break
            how |= new
    at = max(how)
    while at:
        at, size = how[at]
        taken[size] += 1
    return taken


def cutting_patterns(demand: dict[int, int], room: int = GRAINS, gap: float = 3e-3) -> list[tuple[Pattern, int]]:
    """Patterns of sizes and how often to use each, so that all demanded pieces are packed into few bins.

    Column generation: the basis starts with patterns of one size each; the
    program's dual values price new patterns until none improves it by more than
    ``gap``, or no more than that share of the room is left empty. Patterns are used a whole number of times; what rounding
    leaves (a few pieces per pattern) is filled in directly.
    """
    sizes = np.array(sorted(demand), dtype=int)
    wanted = np.array([demand[s] for s in sizes], float)
    if not len(sizes):
        return []
    columns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / columns.diagonal())
    for _ in range(20 * len(sizes)):
        value, taken = best_pattern(inverse.sum(axis=0), sizes, room)
        if value <= 1 + gap or (inverse @ wanted).sum() * room <= (1 + gap) * (wanted @ sizes):
            break
        column = np.zeros(len(sizes))
        column[list(taken)] = list(taken.values())
        change, use = inverse @ column, inverse @ wanted
        ratios = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        columns[:, out] = column
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
    times = np.floor(np.linalg.solve(columns, wanted) + 1e-6).clip(0).astype(int)
    left = {int(s): int(n) for s, n in zip(sizes, wanted - columns @ times, strict=True)}
    while short := [i for i, s in enumerate(sizes) if left[int(s)] < 0]:  # rounding error
        k = next(int(j) for j in np.flatnonzero(columns[short[0]]) if times[j])
        times[k] -= 1
        left = {int(s): left[int(s)] + int(a) for s, a in zip(sizes, columns[:, k], strict=True)}
    found = Counter({tuple((int(s), int(a)) for s, a in zip(sizes, columns[:, j], strict=True) if a): int(n) for j, n in enumerate(times) if n})
    left = {s: n for s, n in left.items() if n}
    while left:
        taken = fill(left, room)
        found[tuple(sorted(taken.items()))] += 1
        left = {s: n - taken[s] for s, n in left.items() if n > taken[s]}
    return list(found.items())


def cut_documents(docs: DataFrame, tokenizer: str, sequence: int, end_id: int) -> DataFrame:
    """Pieces of every document, each with its size in grains and its place among its task's pieces of that size."""
    grain, last = sequence // GRAINS, np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "size", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, task, places = word_ids(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = vocabulary.encode(text.as_py()) + last
                for start in range(0, len(ids) // 4, sequence):
                    piece = ids[4 * start : 4 * (start + sequence)]
                    size = -(-len(piece) // (4 * grain))
                    if len(piece) == 4 * sequence:
                        size = GRAINS + 1  # a sequence of its own
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, task, size, places[size]))
                    places[size] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def pack(docs: DataFrame, tokenizer: str | None = None, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each text
    is followed by ``end_id``, so a null or empty text is a piece of one id.
    Equal and repeated rows are packed one by one. An empty table gives no rows.
    Returns ``doc_id``, ``start`` and ``length`` of the piece in its document's
    ids, their checksum, the document's length, ``sequence_id`` and ``offset``.
    """
    spark = docs.sparkSession
    path = RunDir(spark, "packing").path("pieces")
    cut_documents(docs, tokenizer or default_tokenizer(), sequence, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)

    # Ranks without gathering pieces of one size: those of a task follow those of the tasks before it.
    counts = pieces.groupBy("task", "size").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("task")
    counts = counts.select("task", "size", (F.sum("n").over(earlier) - F.col("n")).alias("earlier"))
    ranked = pieces.join(counts, ["task", "size"]).withColumn("rank", F.col("earlier") + F.col("place"))

    demand = {int(r.size_): r.n for r in pieces.groupBy(F.col("size").alias("size_")).agg(F.count("*").alias("n")).collect()}
    full = demand.pop(GRAINS + 1, 0)
    sequences, used, places = full, Counter(), [(GRAINS + 1, 0, full, 0, 1, 0)]
    for pattern, times in cutting_patterns(demand):
        slot = 0
        for size, each in pattern:
            places.append((size, used[size], used[size] + times * each, sequences, each, slot))
            used[size] += times * each
            slot += each
        sequences += times
    # At most a few entries for each of GRAINS patterns.
    table = spark.createDataFrame(places, "size long, low long, high long, first long, each long, slot long")
    seat = F.col("rank") - F.col("low")
    placed = ranked.join(F.broadcast(table), "size").where("rank >= low and rank < high").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first") + F.floor(seat / F.col("each"))).alias("sequence_id"),
        (F.col("slot") + seat % F.col("each")).alias("slot"),
    )
    before = Window.partitionBy("sequence_id").orderBy("slot")
    return placed.withColumn("offset", F.sum("length").over(before) - F.col("length")).drop("slot")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens."""
    return pack(spark.read.parquet(table_path(data_dir, "documents")))
