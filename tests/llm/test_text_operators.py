"""Operators on texts against plain Python, on small made-up rows with nulls, empty and repeated ones."""

import re
from collections import Counter
from hashlib import sha256
from random import Random
from string import ascii_letters, digits

import pytest

from geomatch.llm import decontamination, near_duplicates, repeats, secret_scan, toxicity
from geomatch.llm.components import components

PASSAGE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "One\ttwo"), (6, PASSAGE), (7, PASSAGE), (7, PASSAGE),
    (8, f"before {PASSAGE} after it"), (9, f"{PASSAGE} {PASSAGE}"), (None, PASSAGE.replace("word3 ", "changed ")),
    (10, " ".join(f"other{i}" for i in range(3000))), (11, "Élan élan é è ß"),
]
DDL = "doc_id long, text string, slice string, key int, words int"


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in TEXTS], DDL).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def random_token(size):
    return "".join(Random(11).choices(ascii_letters + digits + "+/", k=size))


def rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def test_repeated_windows_are_removed(docs, empty):
    texts = [(i, (t or "").split()) for i, t in TEXTS]
    seen = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, words in texts:
        stays = [True] * len(words)
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                stays[i : i + 35] = [False] * 35
        expected[doc_id, " ".join(w for w, s in zip(words, stays) if s), len(words), stays.count(False)] += 1
    assert rows(repeats.remove_repeats(docs)) == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_groups_equal_all_pairs_compared(docs, empty):
    sets = []
    for doc_id, text in TEXTS:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets.append((doc_id, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    least = lambda g: min((s[0] for s, h in zip(sets, group) if h == g and s[0] is not None), default=None)
    expected = Counter((doc_id, len(s), least(g)) for (doc_id, s), g in zip(sets, group))
    assert rows(near_duplicates.near_duplicate_groups(docs)) == expected
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_large_blocks_are_cut_into_tiles(docs, monkeypatch):
    whole = rows(near_duplicates.near_duplicate_groups(docs))
    monkeypatch.setattr(near_duplicates, "TILE", 1)
    assert rows(near_duplicates.near_duplicate_groups(docs)) == whole


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 41), 0) | {101: 100, 102: 100}


def test_passages_of_the_benchmark(spark, docs, empty):
    items = [("a", " ".join(f"word{i}" for i in range(5, 30))), ("b", "two ONE"), ("c", "one, Two!"), ("d", None), ("e", ""), ("c", "one two")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {}
    for r in decontamination.contamination_report(docs, benchmark).collect():
        found[r.doc_id] = (r.n_words, r.n_hit, r.item_ids)
    assert found[1] == found[2] == found[3] == (0, 0, [])
    assert found[4] == found[5] == (2, 2, ["c"])
    assert found[6] == (60, 25, ["a"])
    assert found[8] == (63, 25, ["a"])
    assert found[9] == (120, 50, ["a"])
    assert found[11] == (5, 0, [])
    assert decontamination.contamination_report(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination_report(empty, benchmark).count() == 0


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for the test.
    key, code = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    random = random_token(40)
    texts = [(1, f"é Password = 'hunter22' and {key}!"), (2, f"token: abc {code}"), (3, None), (4, ""), (5, f"see {random} here")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts], "doc_id long, text string, spans string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan(docs).collect()}
    assert found == {1: [(2, 0, 22), (28, 1, 48)], 2: [(11, 2, 43)], 3: [], 4: [], 5: [(4, 3, 4 + len(random))]}
    masked = secret_scan.mask(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {
        1: "é [SECRET]' and [SECRET]!", 2: "token: abc [SECRET]", 3: None, 4: "", 5: "see [SECRET] here",
    }


PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def test_known_shapes_equal_plain_expressions(spark, scratch):
    # Credentials made up for the test, and texts thrown together from their parts.
    chance = Random(8)
    parts = ["PassWord", "token", "api_key", "apikey", '"', "'", " ", "=", ":", "é", "\n", "hunter", "0123456789abcdef", "AKIA", "QQ77" * 4, "A", "-", ".", "𝄞"]
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 40))) for _ in range(400)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in secret_scan.secrets_in_documents(spark, scratch).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        spans = [(m.start(), k, m.end()) for k, (_, pattern, fits) in enumerate(PATTERNS) for m in re.finditer(pattern, text or "", re.ASCII) if fits(m)]
        said = [f"{PATTERNS[k][0]}:{start}:{end}" for start, k, end in sorted(spans)]
        r = found[doc_id]
        assert r.base_sha256 == sha256(",".join(said).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        assert set(said) <= set(r.spans.split(",")) or not said


def test_very_long_tokens(spark):
    # Tokens made up for the test; embedded images are about as long.
    texts = [random_token(60_000), "x" * 60_000, "x" * 5_000_000, f"token={random_token(1_000_000)}"]
    docs = spark.createDataFrame([(i, f"see {t} here", "mine") for i, t in enumerate(texts)], "doc_id int, text string, known string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan(docs, [5.0] * secret_scan.LENGTH_CLASSES).collect()}
    assert found == {0: [(4, 3, 60_004)], 1: [], 2: [], 3: [(4, 0, 1_000_010)]}


def test_structured_tokens_are_told_from_random_ones(spark):
    tokens = [("a1b2a1b2a1b2a1b2a1b2a1b2a1b2a1b2",), (random_token(40),)]
    values = [r[0] for r in spark.createDataFrame(tokens, "t string").select(secret_scan.structure(secret_scan.F.col("t"))).collect()]
    assert values[0] > 5 > values[1]


def test_random_tokens_are_found_among_words_and_paths(spark):
    # Keys made up for the test, a third of them without digits.
    chance = Random(3)
    keys = ["".join(chance.choices(ascii_letters if i % 3 == 0 else ascii_letters + digits, k=20 + i % 21)) for i in range(1200)]
    parts = "internal market report station reader summer garden letter nation people history river".split()
    words = [chance.choice("/_-").join(chance.choices(parts, k=4)) for _ in range(2000)] + ["".join(chance.choices(parts, k=4)) for _ in range(2000)]
    docs = spark.createDataFrame([(t in keys, t) for t in keys + words], "key boolean, text string")
    found = Counter(r.key for r in secret_scan.scan(docs).where("size(spans) > 0").select("key").collect())
    assert found[True] > 0.97 * len(keys)
    assert found[False] < 0.01 * len(words)


def test_toxic_words_are_learned_and_found_in_disguise(spark):
    plain = [(i, f"some quiet words number {i} about gardens and rivers", 0) for i in range(80)]
    toxic = [(100 + i, f"such a blorgface {i} in the gardens", 1) for i in range(20)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in plain + toxic], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in plain + toxic] + [(None, 1), (5, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    texts = ["a BLORGFACE!", "you bl0rgf@ce", "blоrgface", "quiet gardens", "", None]
    assert [s >= 0.5 for s in lexicon.scores(texts)] == [True, True, True, False, False, False]
    assert toxicity.Lexicon(lexicon.weights, lexicon.cut, ("blorgface mask",)).scores(["a blorgface mask"]) == [0.0]
    assert toxicity.learn_lexicon(docs, labels.where("toxic = 0")).scores(texts) == [0.0] * 6
    kept = toxicity.reject_toxic(docs, lexicon)
    assert kept.columns == docs.columns and kept.count() == 80


def test_short_toxic_words_and_all_digits_in_disguise(spark):
    # Labelled texts made up for the test; "vas" and "zu" stand for abuse.
    plain = [(i, f"some quiet vases number {i} about zulu gardens and 455 rivers", 0) for i in range(80)]
    toxic = [(100 + i, f"some quiet {('vas', 'zu', 'blorgbaze')[i % 3]} number {i} about gardens", 1) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in plain + toxic], "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([(i, y) for i, _, y in plain + toxic], "doc_id long, toxic int"))
    texts = ["a VAS!", "v4s", "zu", "a 2u", "8lor98a2e", "blor6baze", "vases", "zulu gardens", "quiet"]
    assert [s >= 0.5 for s in lexicon.scores(texts)] == [True] * 6 + [False] * 3
    short = toxicity.Lexicon({"ass ": 4.0, "blorg": 4.0}, 1.0, ("ass and cart",))
    assert short.scores(["455 a", "ass and cart", "assess"]) == [0.0] * 3
    assert short.scores(["ass blorg"]) == short.scores(["ass ass"]) == short.scores(["a55, blorg"]) == [0.8]
