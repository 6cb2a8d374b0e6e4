"""Toxicity of texts by a weighted lexicon.

The lexicon is learned from labelled documents: beginnings of words, and whole
short words, that occur in toxic ones far more often than elsewhere, weighted by
their log-odds. Texts
are folded first, so look-alike letters and digits don't hide a word. One pass
of an Aho-Corasick automaton finds all entries. Exception phrases are entries
too: being longer, they win over the word inside them and weigh nothing.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.session import table_path

# Cyrillic and Greek letters that look like Latin ones, and what they stand for.
LOOK_ALIKES = dict(zip("аеорсхуікмтвнӏјѕԁԛԝһαορνικτυχεη", "aeopcxyikmtbhljsdqwhaopviktuxen", strict=True))
DIGITS = dict(zip("0123456789", "oizeasgtbg", strict=True))
SIGNS = {"@": "a", "$": "s"}
EXCEPTIONS = ("clown fish", "clownfish", "trash can", "trash bin", "pathetic fallacy", "stupid question")

SPACES = {c: " " for c in string.whitespace + string.punctuation}
FOLD = str.maketrans(SPACES | DIGITS | LOOK_ALIKES)
FOLD_ASCII = bytes(ord((SPACES | DIGITS).get(chr(c), chr(c).lower())) if c < 128 else c for c in range(256))
SIGN_IN_WORD = re.compile(r"(?<=[^\W\d_])[@$](?=[^\W\d_])")

# A number of two or three digits alone isn't a short word in disguise; this stands for it.
SHORT_NUMBER = re.compile(r"(?<![^\W_])[0-9]{2,3}(?![^\W_])")
NUMBER = "\x01"

# Word beginnings of these lengths may enter the lexicon, and whole words of those, which end in a space.
LENGTHS = range(4, 13)
WHOLE = range(2, 4)
# Log-odds under which an entry says too little: about 20 times as frequent in toxic texts.
LEAST_WEIGHT = 3.0


def fold(text: str | None) -> str:
    """Lower case with look-alikes and digits as the letters they stand for; punctuation becomes spaces."""
    text = text or ""
    if "@" in text or "$" in text:
        text = SIGN_IN_WORD.sub(lambda m: SIGNS[m[0]], text)
    text = SHORT_NUMBER.sub(NUMBER, text)
    if text.isascii():
        return text.encode().translate(FOLD_ASCII).decode()
    return unicodedata.normalize("NFKC", text).lower().translate(FOLD)


def spaced(folded: str) -> str:
    """With two spaces for one, so that a word and the next each have their own."""
    return folded.replace(" ", "  ")


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, and the weight per word at which a text is as likely toxic as not."""

    weights: dict[str, float]
    cut: float = 1.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        exceptions = (spaced(fold(phrase)) for phrase in self.exceptions)
        for entry, weight in (self.weights | dict.fromkeys(exceptions, 0.0)).items():
            found.add_word(f" {entry}", weight)
        found.make_automaton()
        return found

    def scores(self, texts: list[str | None]) -> list[float]:
        """Between 0 and 1 for each text; 0 without entries, so for empty and null texts too."""
        automaton, out = self.automaton(), []
        for text in texts:
            folded = fold(text)
            total = sum(weight for _, weight in automaton.iter_long(f" {spaced(folded)} ")) if self.weights else 0.0
            rate = total / len(folded.split()) if total else 0.0
            out.append(rate / (rate + self.cut))
        return out


def entries_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a batch each word beginning occurs."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(fold(text).split())
            counts[toxic].update({w[:n] for w in words for n in LENGTHS if n <= len(w)} | {f"{w} " for w in words if len(w) in WHOLE})
        # Without a toxic text of the batch, an entry still has to lose weight for the others.
        names = list(counts[0] | counts[1])
        columns = [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (counts[1], counts[0]))]
        yield pa.RecordBatch.from_arrays(columns, names=["entry", "toxic", "other"])


def choose(found: list[tuple[str, int, int]], n_toxic: int, n_other: int) -> dict[str, float]:
    """Weights of the entries to keep: of beginnings that always go on alike the longest, and of nested ones the shortest."""
    toxic = {entry: n for entry, n, _ in found}
    longer = Counter()
    for entry, n in toxic.items():
        longer[entry[:-1]] = max(longer[entry[:-1]], n)
    kept: dict[str, float] = {}
    for entry, t, o in sorted(found, key=lambda x: (len(x[0]), x[0])):
        weight = math.log((t + 0.5) / (n_toxic + 1)) - math.log((o + 0.5) / (n_other + 1))
        if weight >= LEAST_WEIGHT and longer[entry] < 0.95 * t and not any(entry[:n] in kept for n in LENGTHS):
            kept[entry] = weight
    return kept


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, evidence: float = 20.0, most_entries: int = 20_000) -> Lexicon:
    """Learn from documents with a label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; rows with nulls are ignored, of several labels the highest
    counts). At most about ``most_rows`` labelled rows are used, chosen by a hash
    of their id. An entry needs a log-likelihood ratio of ``evidence``, and the
    ``most_entries`` strongest are taken. Without toxic rows the lexicon is empty.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, most_rows / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # Copies of a text are one witness, not many.
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))

    size = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_other = size.get(1, 0), size.get(0, 0)
    if not n_toxic:
        return Lexicon({})
    counts = rows.mapInArrow(entries_by_label, "entry string, toxic long, other long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    expected = (F.col("toxic") + F.col("other")) * F.lit(n_toxic / (n_toxic + n_other))
    rest = (F.col("toxic") + F.col("other")) * F.lit(n_other / (n_toxic + n_other))
    gain = F.col("toxic") * F.log(F.col("toxic") / expected)
    loss = F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / rest)).otherwise(0.0)
    strong = counts.where(F.col("toxic") > 2 * expected).withColumn("ratio", 2 * (gain + loss)).where(F.col("ratio") >= evidence)
    found = strong.orderBy(F.desc("ratio"), "entry").limit(most_entries).select("entry", "toxic", "other").collect()
    lexicon = Lexicon(choose([tuple(r) for r in found], n_toxic, n_other))

    # The cut that tells the labelled rows apart best. A score of rate / (rate + 1) gives the rate back.
    seen = score(rows, lexicon).select("score", "toxic").toPandas()
    order = np.argsort(-seen.score.to_numpy())
    rates = (seen.score / (1 - seen.score)).to_numpy()[order]
    right = np.cumsum(np.where(seen.toxic.to_numpy()[order] == 1, 1, -1))
    last = np.flatnonzero((rates > 0) & (np.append(rates[1:], -1.0) < rates))
    if not len(last):
        return Lexicon({})
    best = last[::-1][right[last][::-1].argmax()]
    below = rates[best + 1] if best + 1 < len(rates) else 0.0
    return Lexicon(lexicon.weights, float(math.sqrt(rates[best] * max(below, rates[best] / 100))))


def score(docs: DataFrame, lexicon: Lexicon, out: str = "score") -> DataFrame:
    """Add the score of ``text``, from 0 to 1, to every row; an existing column of that name is replaced."""
    rows = docs.drop(out)
    names = rows.columns
    at = names.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(lexicon.scores(batch.column(at).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*names, out])

    return rows.mapInArrow(scored, rows.withColumn(out, F.lit(0.0)).schema)


def held_out() -> F.Column:
    """One document in five, which no lexicon may be learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def trained_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The lexicon of the labelled documents that aren't held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return learn_lexicon(docs, spark.read.parquet(table_path(data_dir, "labels")).where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    scored = score(docs, trained_lexicon(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def reject_toxic(docs: DataFrame, lexicon: Lexicon, limit: float = 0.5) -> DataFrame:
    """The rows whose score stays under the limit, with their columns."""
    return score(docs, lexicon, out="_toxicity").where(F.col("_toxicity") < limit).drop("_toxicity")
