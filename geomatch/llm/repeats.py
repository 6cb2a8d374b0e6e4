"""Removal of passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Documents are
dealt into slices; a slice sends each of its distinct hashes once, grouped into
buckets, to where equal ones of all slices meet, and gets back one bit per hash. So a
passage costs no more than one hash per slice, however often it occurs. Repeated
windows that touch or overlap make up maximal intervals, whose words are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.llm.words import by_bucket, in_order, texts_of, windows, word_runs
from geomatch.session import table_path

WINDOW = 35


def count_windows(hashes: list[np.ndarray]) -> list[np.ndarray]:
    """For each array of distinct hashes, which of them occur in another one too."""
    together = np.concatenate(hashes)
    order = np.argsort(together)
    equal = together[order[1:]] == together[order[:-1]]
    again = np.zeros(len(together), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    return np.split(again, np.cumsum([len(h) for h in hashes])[:-1])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a window of words found more than once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space and compared as they are. All occurrences go,
    also those within one document. Texts with fewer words than a window stay; a
    null text has none. Returns ``doc_id``, ``text`` (the words that stay, joined
    by spaces), ``n_words`` (before) and ``n_removed``, one row for each input row.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = buckets = 2 * parts

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    rows = docs.select("doc_id", text, F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).cast("int").alias("slice"))
    dealt = rows.repartition(parts, "slice")

    def hash_slice(key: tuple, table: pa.Table) -> pa.Table:
        hashes = np.concatenate([windows(words, window)[0] for _, words in word_runs(texts_of(in_order(table)))])
        hashes = np.unique(hashes)
        order, starts = by_bucket(hashes, buckets)
        full = np.flatnonzero(np.diff(starts))
        packed = [hashes[order[starts[b] : starts[b + 1]]].tobytes() for b in full]
        return pa.table({"slice": pa.array([key[0].as_py()] * len(full), pa.int32()), "bucket": pa.array(full, pa.int32()), "hashes": pa.array(packed, pa.binary())})

    def count_bucket(table: pa.Table) -> pa.Table:
        again = count_windows([np.frombuffer(h.as_py(), np.uint64) for h in table["hashes"]])
        some = [bool(a.any()) for a in again]
        bits = [np.packbits(a).tobytes() for a in compress(again, some)]
        return table.select(["slice", "bucket"]).filter(pa.array(some)).append_column("again", pa.array(bits, pa.binary()))

    def clean_slice(table: pa.Table, marks: pa.Table) -> pa.Table:
        table = in_order(table)
        texts = texts_of(table)
        runs = list(word_runs(texts))
        found = [windows(words, window) for _, words in runs]
        hashes, times = np.unique(np.concatenate([h for h, _ in found]) if found else np.zeros(0, np.uint64), return_counts=True)
        again = times > 1
        order, starts = by_bucket(hashes, buckets)
        for bucket, bits in zip(marks["bucket"].to_pylist(), marks["again"].to_pylist(), strict=True):
            own = order[starts[bucket] : starts[bucket + 1]]
            again[own] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)
        repeats = hashes[again]
        kept, n_words, n_removed = [], [], []
        for (row, words), (own_hashes, places) in zip(runs, found, strict=True):
            near = np.searchsorted(repeats, own_hashes)
            near[near == len(repeats)] = 0
            repeated = places[repeats[near] == own_hashes] if len(repeats) else places[:0]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, repeated, 1)
            np.add.at(change, repeated + window, -1)
            stays = np.cumsum(change[:-1]) == 0
            for i, (start, end) in enumerate(zip(words.first, words.first[1:], strict=False)):
                own = texts[row + i].as_py().split()
                stay = stays[start:end]
                n_words.append(len(own))
                n_removed.append(len(own) - int(stay.sum()))
                kept.append(b" ".join(compress(own, stay.tolist()) if n_removed[-1] else own))
        columns = {"doc_id": table["doc_id"], "text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        return pa.table(columns)

    hashed = dealt.groupBy("slice").applyInArrow(hash_slice, "slice int, bucket int, hashes binary")
    marks = hashed.groupBy("bucket").applyInArrow(count_bucket, "slice int, bucket int, again binary")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("slice").cogroup(marks.groupBy("slice")).applyInArrow(
        clean_slice, f"doc_id {doc_id}, text string, n_words long, n_removed long"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 words or more from ``documents``; the texts that stay as digests."""
    cleaned = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
