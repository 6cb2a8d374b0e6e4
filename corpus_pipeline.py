"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.llm.decontamination import find_passages, text_key
from geomatch.llm.near_duplicates import near_duplicate_groups
from geomatch.llm.packing import pack
from geomatch.llm.secret_scan import mask
from geomatch.llm.toxicity import held_out, learn_lexicon, reject_toxic
from geomatch.session import RunDir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that a lexicon, learned from the labelled documents, calls toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    return reject_toxic(docs, learn_lexicon(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate texts keep the one with the smallest id, and of equal rows one.

    Ids may repeat or be missing, so a row goes by its id and its text; those without an id come last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", text_key().alias("text"))
    others = near_duplicate_groups(docs.select(row.alias("doc_id"), "text")).where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return docs.join(others, row == F.col("_row"), "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that hold a passage of the benchmark."""
    found = find_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).select(F.col("key").alias("_key"))
    return docs.join(found, text_key() == F.col("_key"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside texts by a sign."""
    return mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written, so a later stage never repeats an earlier one."""
    folder = RunDir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(folder.path(str(number)))
        docs = spark.read.parquet(folder.path(str(number)))
    return docs
