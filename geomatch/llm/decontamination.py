"""Benchmark passages in training texts, found by winnowing.

A text's fingerprints are the least hashes of its word k-grams within each sliding
window. Two texts that share ``window`` words share a fingerprint, so only
documents with a fingerprint of the benchmark can hold a passage of it. In those,
each hit is extended to the windows around it, which are compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.session import table_path

WINDOW = 10
GRAM = 6

# Benchmark fingerprints are sent to all executors up to this many (8 bytes each); beyond it both sides are shuffled.
MOST_SENT = 2_000_000


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    plain = F.octet_length(text) == F.length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def runs(items: Column, size: Column | int, make) -> Column:
    """``make(start)`` for every run of ``size`` items, or an empty array."""
    last = F.size(items) - size + 1
    return F.transform(F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")), make)


def gram_hashes(items: Column, size: int) -> Column:
    return runs(items, size, lambda i: F.xxhash64(F.slice(items, i, size)))


def fingerprints(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """Add ``fingerprint`` to ``rows``, which have ``words``: one row for each distinct fingerprint."""
    hashed = rows.withColumn("grams", gram_hashes(F.col("words"), gram)).drop("words")
    width = window - gram + 1
    least = F.col("grams") if width == 1 else runs(F.col("grams"), width, lambda i: F.array_min(F.slice("grams", i, width)))
    return hashed.withColumn("fingerprint", F.explode(F.array_distinct(least))).drop("grams")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where texts hold passages of benchmark items.

    ``docs`` has ``text``; ``benchmark`` has ``item_id`` and ``text``. A passage
    is any ``window`` consecutive words of an item, or all words of an item with
    fewer. Returns a row for each distinct text with a passage: its ``key`` (see
    ``text_key``), ``hits`` (places of the words in passages, from 1) and
    ``item_ids`` (distinct, ascending as strings). Null texts have no words.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    texts = docs.select(text_key().alias("key"), words(F.col("text")).alias("words"))

    passages = None
    for length in sorted(r.length for r in items.select("length").distinct().collect()):
        own, gram = items.where(F.col("length") == length), min(GRAM, length)
        marks = fingerprints(own.select("words"), length, gram).distinct()
        marks = F.broadcast(marks) if marks.count() <= MOST_SENT else marks
        suspects = fingerprints(texts, length, gram).join(marks, "fingerprint").select("key").distinct()

        def windows(rows: DataFrame, size: int = length) -> DataFrame:
            of = F.col("words")
            return rows.withColumn("window", F.explode(runs(of, size, lambda i: F.struct(i.alias("at"), F.array_join(F.slice(of, i, size), " ").alias("said"))))).drop("words")

        shown = texts.join(suspects, "key").dropDuplicates(["key"])
        there = windows(shown).select("key", "window.at", "window.said")
        known = windows(own).select("window.said", "item_id").groupBy("said").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        found = there.join(known, "said").select("key", "items", F.sequence("at", F.col("at") + length - 1).alias("places"))
        passages = found if passages is None else passages.unionByName(found)
    if passages is None:
        return docs.sparkSession.createDataFrame([], f"key {docs.select(text_key()).schema[0].dataType.simpleString()}, hits array<int>, item_ids array<string>")
    flat = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_set(c))))
    return passages.groupBy("key").agg(flat("places").alias("hits"), flat("items").alias("item_ids"))


def text_key() -> Column:
    """128 bits that stand for a text, so that copies are looked at once and texts need not be shuffled."""
    return F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), F.col("text")).alias("b"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``n_hit`` and the benchmark items found in its text."""
    rows = docs.select("doc_id", text_key().alias("key"), F.coalesce(F.size(words(F.col("text"))), F.lit(0)).alias("n_words"))
    found = rows.join(find_passages(docs, benchmark, window), "key", "left")
    return found.select(
        "doc_id",
        F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return contamination_report(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
