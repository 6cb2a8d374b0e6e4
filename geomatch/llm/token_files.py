"""Corpora as files of packed token ids.

A file holds rows of whole documents in ascending order of their ids. A row's
token ids are coded as 64-bit words: four bits select how many ids a word holds
and how wide they are, so common (small) ids take less room. Every ``BLOCK``
ids start a new word, and each block's first word is stored beside the words,
so any range of ids can be decoded alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomatch.llm.tokens import default_tokenizer, word_ids
from geomatch.session import RunDir, table_path

BLOCK = 1024
ROW_TOKENS = 1_000_000
END_ID = 2

# Ids per word and bits per id, by selector. Selector 1 is the escape: the next word is one whole value.
PER_WORD = np.array([240, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 1

ROWS = (
    "shard int, first long, doc_ids array<long>, doc_tokens array<long>, "
    "n_tokens long, blocks array<int>, words binary"
)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of unsigned values, and the index of each block's first word."""
    values = values.astype(np.uint64)
    n = len(values)
    at = np.arange(n)
    room = np.minimum(BLOCK - at % BLOCK, n - at)
    selector = np.full(n, ESCAPE, np.int8)
    for s in range(15, -1, -1):
        if s != ESCAPE:
            wide = np.where(values >> np.uint64(BITS[s]) > 0, at, n)
            fits = np.minimum.accumulate(wide[::-1])[::-1] - at  # values from here on that are narrow enough
            selector[np.minimum(fits, room) >= PER_WORD[s]] = s
    step = np.maximum(PER_WORD[selector], 1).tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += step[i]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    words[place[chosen == ESCAPE] + 1] = values[starts[chosen == ESCAPE]]
    for s in np.unique(chosen[chosen != ESCAPE]):
        own = np.flatnonzero(chosen == s)
        for j in range(PER_WORD[s] if BITS[s] else 0):
            words[place[own]] |= values[starts[own] + j] << np.uint64(j * BITS[s])
    return words, place[np.flatnonzero(starts % BLOCK == 0)]


def decode(words: np.ndarray) -> np.ndarray:
    """The values of whole words, as 64-bit unsigned integers."""
    selector = (words >> np.uint64(60)).astype(np.int8)
    whole = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == ESCAPE):
        if not whole[i]:
            whole[i + 1] = True
    counts = np.where(whole, 1, PER_WORD[selector])
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    out[ends[whole] - 1] = words[whole]
    for s in np.unique(selector[~whole]):
        own = np.flatnonzero(~whole & (selector == s))
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for j in range(PER_WORD[s] if BITS[s] else 0):
            out[ends[own] - PER_WORD[s] + j] = words[own] >> np.uint64(j * BITS[s]) & mask
    return out


def decode_range(words: np.ndarray, blocks: np.ndarray, start: int, end: int) -> np.ndarray:
    """Values from start to before end, reading only the blocks that hold them."""
    first, last = start // BLOCK, -(-end // BLOCK)
    part = words[blocks[first] : blocks[last] if last < len(blocks) else len(words)]
    return decode(part)[start - first * BLOCK : end - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the token ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and so holds the end id alone. A null ``doc_id`` comes
    first. Rows that share a ``doc_id`` stay apart, ordered by their texts.
    One document has to fit into a task's memory.
    """
    tokenizer = tokenizer or default_tokenizer()
    last = np.array([end_id], "<u4").tobytes()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = word_ids(tokenizer)
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            words, blocks = encode(ids)
            values = (shard, first, doc_ids, [len(t) // 4 for t in texts], len(ids), blocks, words.astype("<u8").tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, ARROW_ROWS, strict=True)], names=NAMES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = vocabulary.encode(text.as_py()) + last
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= ROW_TOKENS:
                    yield row()
                    first, doc_ids, texts, size = first + size, [], [], 0
        if texts:
            yield row()

    ordered = docs.select("doc_id", F.col("text").cast("binary").alias("text")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(coded, ROWS).write.parquet(path)


NAMES = ["shard", "first", "doc_ids", "doc_tokens", "n_tokens", "blocks", "words"]
ARROW_ROWS = [
    pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int32()), pa.binary(),
]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, counts, words in zip(*(batch.column(i) for i in range(4)), strict=True):
                ids = decode(np.frombuffer(words.as_py(), "<u8")).astype("<u4")
                counts = counts.values.to_numpy()
                ends = np.cumsum(counts)
                texts = [ids[e - n : e].tobytes() for n, e in zip(counts, ends, strict=True)]
                columns = [doc_ids.values, pa.array(start.as_py() + ends - counts), pa.array(counts), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    rows = spark.read.schema(ROWS).parquet(path)
    # One row per shard, so the totals stay small however long the corpus is.
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    placed = rows.join(F.broadcast(before), "shard")
    return placed.select(F.expr("before + first"), "doc_ids", "doc_tokens", "words").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of ``documents``, and list from them where each document lies, with a checksum."""
    path = RunDir(spark, "token_files").path("ids")
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
