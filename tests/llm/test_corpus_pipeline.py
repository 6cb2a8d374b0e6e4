"""Stages of the corpus pipeline on small made-up rows."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, keep_one_of_each_group, run

PASSAGE = " ".join(f"word{i}" for i in range(60))


def test_one_of_each_group_stays_where_ids_repeat(spark):
    near = PASSAGE.replace("word59", "changed")
    other = " ".join(f"other{i}" for i in range(60))
    texts = [(1, PASSAGE), (2, near), (2, other), (3, "one two"), (3, "one  TWO"), (4, "alone"), (4, "alone"), (None, near), (None, "no id"), (5, None), (5, "")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts], "doc_id long, text string, n_chars int")
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    one = found.keys() & {(3, "one two"), (3, "one  TWO")}
    assert len(one) == 1
    assert found == Counter([(1, PASSAGE), (2, other), *one, (4, "alone"), (None, "no id"), (5, None), (5, "")])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents made up for the test: clean ones, toxic ones ("blorgface" stands for abuse), copies, a benchmark passage and a password."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    clean = [f"such a garden {i} in the rain, {' '.join(f's{i}x{j}' for j in range(9))}" for i in range(60)]
    toxic = [f"such a blorgface {i} in the rain, {' '.join(f's{i}y{j}' for j in range(9))}" for i in range(60)]
    odd = [clean[3], PASSAGE, f"the password = 'hunter22' of {' '.join(f's{j}' for j in range(9))}", "", None]
    texts = list(enumerate(clean + toxic + odd))
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 120)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", " ".join(PASSAGE.split()[5:30]))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tables, scratch):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    columns = docs.columns
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < len(STAGES) - 1:
            assert docs.columns == columns
            kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = set(range(60))
    assert set(kept[0]) == clean | set(range(120, 125))  # not the toxic ones
    assert set(kept[1]) == set(kept[0]) - {120}  # nor the copy
    assert set(kept[2]) == set(kept[1]) - {121}  # nor the benchmark's passage
    assert set(kept[3]) == set(kept[2]) and kept[3][122].startswith("the [SECRET]' of s0") and all(kept[3][i] == kept[0][i] for i in clean)
    assert {r.doc_id for r in docs.collect()} == set(kept[3])
    whole = lambda frame: Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in frame.collect())
    assert whole(run(spark, tables)) == whole(docs)


def test_an_empty_corpus_gives_no_sequences(spark, tables, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert run(spark, scratch).count() == 0
