"""Mixing of sources to target weights, without repeating any source too often.

Capped water-filling sets the targets: each source gets its share by weight, sources
above their cap (so many times their own size) are clamped to it, and what they leave
is shared among the others by weight, until none is above. A source then repeats all
of its texts a whole number of times. What is left of its target goes to texts in a
seeded random order, once each, the last of them in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomatch.session import RunDir, table_path

EPOCHS = 2.0
SHARE = 1.5
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"
# Texts of a source are counted in this many steps of their random order before the one step at the target is looked at row by row.
STEPS = 4096


def targets(sources: DataFrame, total: float, most_epochs: float = EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (with ``source_size`` and ``weight``): shares of ``total`` by weight, none above its cap.

    If all caps together are below ``total``, all sources get their cap. Every
    round clamps the sources above it, and Spark adds up what is left, so there
    is no limit to the number of sources.
    """
    cap = F.col("source_size") * F.lit(most_epochs)
    level = 0.0
    while True:
        # The level is what one unit of weight gets; it only rises, so a source that is clamped stays so.
        clamped = cap <= F.col("weight") * level
        left = sources.agg(F.sum(F.when(clamped, cap).otherwise(0.0)), F.sum(F.when(~clamped, F.col("weight")))).first()
        if not left[1]:
            return sources.withColumn("target", F.when(F.col("weight") > 0, cap).otherwise(0.0))
        new = (total - left[0]) / left[1]
        if new <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = new


def mix(docs: DataFrame, weights: DataFrame, share: float = SHARE, most_epochs: float = EPOCHS, seed: int = SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """Say how many words of every text a mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; of its other columns only those in ``keep`` stay.
    ``weights`` has a ``weight`` of at least 0 for each ``source``, which may be
    null; sources without one, or with a null one, count as weight 0 and are not
    taken. The mix holds ``share`` times all words, and no text more than
    ``most_epochs`` times. Words are separated by ASCII white space; a null text
    has none. Returns one row for each input row: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (of its source) and ``taken`` (words,
    repeats counted). Equal rows are taken in an order that makes no difference,
    so reruns agree. With ``keep=("text",)``, ``copies`` turns the result into texts.
    """
    spark, run = docs.sparkSession, RunDir(docs.sparkSession, "mixing")
    # A text's place in the random order of its source depends on its own id and text only.
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs.select("doc_id", "source", *keep, words.alias("size"), place.alias("place"), F.pmod(place, F.lit(STEPS)).alias("step")).write.parquet(run.path("sizes"))
    rows = spark.read.parquet(run.path("sizes"))

    steps = rows.groupBy("source", "step").agg(F.sum("size").alias("step_size"))
    sizes = steps.groupBy("source").agg(F.sum("step_size").alias("source_size"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    sources = sizes.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    sources.write.parquet(run.path("sources"))
    sources = spark.read.parquet(run.path("sources"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    planned = targets(sources, share * total, most_epochs)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    planned = planned.withColumn("repeats", repeats).withColumn("rest", F.round("target").cast("long") - F.col("repeats") * F.col("source_size"))

    # Steps wholly before the rest's end are taken once more, and later ones not; one step of each source is cut.
    order = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("before", F.coalesce(F.sum("step_size").over(order), F.lit(0)))
    own = planned.withColumnRenamed("source", "_source")
    steps = steps.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight")
    steps = steps.withColumn("left", F.col("rest") - F.col("before")).drop("before", "rest")

    at = steps.withColumnsRenamed({"source": "_source", "step": "_step"})
    joined = rows.join(at, F.col("source").eqNullSafe(F.col("_source")) & (F.col("step") == F.col("_step")))
    cut = (F.col("left") > 0) & (F.col("left") < F.col("step_size"))
    inside = Window.partitionBy("source", "step").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("left") - F.coalesce(F.sum("size").over(inside), F.lit(0))))

    def taken(once_more: Column) -> list[Column]:
        return [F.col(c) for c in ("doc_id", "source", *keep, "size", "source_size", "target")] + [(F.col("repeats") * F.col("size") + once_more).alias("taken")]

    whole = joined.where(~cut).select(*taken(F.when(F.col("left") > 0, F.col("size")).otherwise(0)))
    return whole.unionByName(joined.where(cut).select(*taken(part)))


def copies(mixed: DataFrame) -> DataFrame:
    """The texts of a mix: one row for each time a text is taken, with ``copy`` from 0; the last may hold its first words only."""
    times = F.ceil(F.col("taken") / F.col("size"))
    rows = mixed.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)))
    left = (F.col("taken") - F.col("copy") * F.col("size")).cast("int")
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left), " ")
    return rows.withColumn("text", F.when(left < F.col("size"), first).otherwise(F.col("text")))


def repeated_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """A weight for each ``source`` of ``docs``, in turn from ``weights``; sources go by code point, null last."""
    # One row for each source, however many texts it has.
    names = docs.select("source").distinct()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(number, F.lit(len(weights))) + 1).cast("int")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix ``documents`` to 150 % of their words; their sources weigh 3, 1 and 2 in turn."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix(docs, repeated_weights(docs, (3.0, 1.0, 2.0))).select("doc_id", "size", "source_size", "target", "taken")
