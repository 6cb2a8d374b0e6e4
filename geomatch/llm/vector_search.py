"""Exact nearest vectors by inner product, with a vector-approximation file.

Each block of candidates is kept twice: as exact vectors and as small cells, a few
bits per component. A scan of the cells bounds every score from below and above.
Exact vectors are then read in order of their upper bounds, until the k-th best
score found exceeds all bounds that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomatch.session import table_path

CELL_BITS = 6
BLOCK = 8192
READ = 64
# Queries whose bounds are held at once; a full block's take 50 MB.
TOGETHER = 256


class ApproximationFile:
    """Vectors of integers with their cells."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bits: int = CELL_BITS):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0)
        self.width = (vectors.max(axis=0) - self.low >> bits) + 1
        self.cells = ((vectors - self.low) // self.width).astype(np.uint8 if bits <= 8 else np.uint16)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each query with each vector.

        Sums of large numbers are rounded here, so both bounds leave room for that.
        """
        queries, low, width = queries.astype(float), self.low.astype(float), self.width.astype(float)
        corner = (queries * width) @ self.cells.T.astype(float) + (queries @ low)[:, None]
        size = np.abs(queries) @ (np.abs(low) + width * (int(self.cells.max(initial=0)) + 1))
        room = size * (len(width) + 8) * np.finfo(float).eps
        lowest, highest = np.minimum(queries, 0) @ (width - 1) - room, np.maximum(queries, 0) @ (width - 1) + room
        return corner + lowest[:, None], corner + highest[:, None]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query, vector, score) of each query's k best vectors, ties to smaller ids; its own id is left out."""
        found = []
        groups = (queries[at : at + TOGETHER] for at in range(0, len(queries), TOGETHER))
        bounds = (pair for group in groups for pair in zip(*self.bounds(group), strict=True))
        for query_id, query, (low, high) in zip(query_ids, queries, bounds, strict=True):
            others = self.ids != query_id
            low = low[others]
            least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            left = np.flatnonzero(others & (high >= least))
            left = left[np.argsort(-high[left], kind="stable")]
            ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for at in range(0, len(left), READ):
                if len(scores) == k and scores[-1] > high[left[at]]:
                    break
                own = left[at : at + READ]
                ids, scores = np.append(ids, self.ids[own]), np.append(scores, self.vectors[own] @ query)
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            found += zip([query_id] * len(ids), ids, scores, strict=True)
        return found


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k vectors with the highest inner product for every row chosen by ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Rows
    with a null id, vector or component, or one that isn't finite, take no part;
    nor do vectors of another length than the query's, or rows with the query's
    id. Queries and candidates meet block by block. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to smaller ids.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("v"), is_query.alias("is_query"))
    rows = rows.where("vec_id is not null and v is not null").withColumn("size", F.size("v"))
    n = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n[0] // BLOCK) or 1, -(-n[1] // BLOCK) or 1

    def dealt(own: int, others: int, names: list[str]) -> list[Column]:
        return [F.pmod(F.xxhash64("vec_id", "v"), F.lit(own)).alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(names[1])]

    columns = ["size", F.col("vec_id").cast("long").alias("vec_id"), "v"]
    candidates = rows.select(*columns, *dealt(blocks, query_blocks, ["block", "query_block"]))
    queries = rows.where("is_query").select(*columns, *dealt(query_blocks, blocks, ["query_block", "block"]))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            ids, matrix = zip(*((t["vec_id"].to_numpy(), np.stack(t["v"].to_numpy())) for t in (asked, held)), strict=True)
            found = ApproximationFile(ids[1], matrix[1]).nearest(ids[0], matrix[0], k)
        columns = zip(*found, strict=True) if found else [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ["size", "block", "query_block"]
    near = queries.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    return nearest_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 50 == 0)
