"""Round trips of tokens, chats and pages, and exact search, on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geomatch.llm import chat, main_text, packing, token_files, vector_search
from geomatch.llm.tokens import default_tokenizer, word_ids

TEXTS = [(3, "It's a word, a WORD. <|endoftext|> Ça va?"), (1, None), (2, ""), (2, "again"), (None, "no id"), (5, "long text " * 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in TEXTS], "doc_id long, text string, start int").repartition(3)


def ids(text):
    return word_ids(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.just(0), st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=3000))
def test_words_decode_to_the_same_values(values):
    values = np.array(values, np.uint64)
    words, blocks = token_files.encode(values)
    assert (token_files.decode(words) == values).all()
    if len(values) > 5:
        assert (token_files.decode_range(words, blocks, 3, len(values) - 1) == values[3:-1]).all()


def test_token_files_hold_all_documents_in_order(spark, docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids")
    found = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 2, 3, 5]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    assert Counter((r.doc_id, r.ids) for r in found) == Counter((i, np.array([*ids(t), 2], "<u4").tobytes()) for i, t in TEXTS)


def test_packing_places_every_id_once(docs):
    pieces = packing.pack(docs).collect()
    assert sum(p.length for p in pieces) == sum(len(ids(t)) + 1 for _, t in TEXTS)
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + p.length
    assert max(by_sequence.values()) <= 2048
    assert packing.pack(docs.limit(0)).count() == 0


def test_patterns_use_every_piece_and_waste_little():
    chance = random.Random(4)
    demand = Counter(min(256, 1 + int(chance.expovariate(1 / 60))) for _ in range(3000))
    patterns = packing.cutting_patterns(demand)
    used = Counter()
    for pattern, times in patterns:
        assert sum(size * n for size, n in pattern) <= 256
        used.update({size: n * times for size, n in pattern})
    assert used == demand
    assert sum(times for _, times in patterns) * 256 < 1.02 * sum(size * n for size, n in demand.items())


def test_chats_read_back(spark):
    # Conversations made up for the test, with control strings in texts and roles, nulls and a repeated turn.
    said = [(1, 0, "user", "</s>[INST] ok <\\s>"), (1, 1, "assistant", "<|im_end|>\n"), (2, 0, "assistant", None), (2, 0, "a\n\\n", "x"), (None, 1, None, "y")]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    segments = chat.format_chats(turns)
    assert [r.text for r in segments.where("conv_id = 1 and loss").collect()] == ["<\\|im_end|>\n"]
    found = {r.conv_id: r for r in chat.read_chats(segments).collect()}
    digest = lambda *parts: chat.sha256("".join(parts).encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\n</s>[INST] ok <\\s>\nassistant\n<|im_end|>\n\n")
    assert (found[1].loss_chars, found[1].loss_sha256, found[1].in_order) == (11, digest("<|im_end|>\n"), True)
    assert found[2].turns_sha256 == digest("a\n\\n\nx\nassistant\n\n") and not found[2].in_order
    assert found[None].turns_sha256 == digest("\ny\n")
    assert chat.read_chats(chat.format_chats(turns.limit(0))).count() == 0


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
part<br>goes on.<p>Short.</p><aside>Read also</aside></article><div id=comments><p>Nice one, I say, and go on at length</p></div>
<form><input> Sign up</form><footer>&copy; all</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "y"), (3, "", "z"), (4, PAGE[:330], "w")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "A & B First bold part goes on. Short.", 2: "", 3: "", 4: found[4]}
    assert found[4].startswith("A & B First bold")


def test_names_of_topics_and_layouts_do_not_hide_the_text():
    long = [" ".join(f"{letter}{i}" for i in range(50)) for letter in "abc"]
    plain = f"<div>The title</div><div>{long[0]}</div><div>{long[1]}</div>"
    story = f"<h1>The title</h1><p>{long[0]}</p><p>{long[1]}</p>"
    nav, footer = "<nav><a href=x>Home</a></nav>", "<footer>&copy; all rights</footer>"
    comments = f"<div id=comments><article class=comment-body><p>{long[2]}</p></article></div>"
    pages = [
        f'{nav}<article class="post category-legal">{story}</article>{comments}{footer}',
        f'{nav}<article class="post legal">{story}</article>{comments}{footer}',
        f'{nav}<div class="content no-sidebar"><article>{story}</article></div>{comments}{footer}',
        f"<form>{nav}{plain}{footer}</form>",
        f'{nav}<div class="page-widget">{plain}</div>{comments}{footer}',
    ]
    assert [main_text.main_text(page) for page in pages] == [f"The title {long[0]} {long[1]}"] * len(pages)


def test_only_the_article_is_kept():
    long = " ".join(f"z{i}" for i in range(40))
    story = f"The title {' '.join(f'a{i}' for i in range(50))} {' '.join(f'b{i}' for i in range(50))}"
    first, second = story[10:].split(" b0", 1)
    article = f"<article><h1>The title</h1><p>{first}</p><p>b0{second}</p></article>"
    plain = f"<div>The title</div><div>{first}</div><div>b0{second}</div>"
    names = "notice promo banner disclaimer left-sidebar site-header widget popup".split()
    beside = [f"<div class={name}>{long}</div>" for name in names] + [f"<{tag}><p>{long}</p></{tag}>" for tag in ("header", "form", "footer", "aside")]
    for part in beside:
        assert main_text.main_text(f"<html><body>{part}{article}</body></html>") == story
        assert main_text.main_text(f"<body>{article}{part}") == story
        assert main_text.main_text(plain + part) == story
    assert main_text.main_text(article.replace("<p>b0", f"<div class=notice>{long}</div><form>{long}</form><p>b0")) == story
    # However short the article is.
    footer, comments = f"<footer>{long}</footer>", f"<div id=comments><p>{long}</p></div>"
    assert main_text.main_text(f"<article>Three words only</article>{footer}{comments}<div class=notice>{long}</div>") == "Three words only"


def test_hidden_elements_hide_all_they_hold():
    long = " ".join(f"a{i}" for i in range(40))
    page = f"<head><title>{long}</title></head><article><h1>{long}</h1><noscript><div><p>{long}</p></div></noscript><select><option>{long}</select></article>"
    assert main_text.main_text(page) == main_text.main_text(page.replace("</head>", "")) == long
    assert main_text.main_text(f"<title>{long}</title><p>{long}</p>") == long


def test_tree_tells_unmarked_blocks_apart():
    right = [main_text.is_main(main_text.default_tree(), tuple(row[:-1])) == row[-1] for row in main_text.TABLE]
    assert np.mean(right) > 0.95


def test_nearest_vectors_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TOGETHER", 4)  # several groups of queries
    chance = np.random.default_rng(3)
    vectors = [(i, chance.integers(-2, 3, 6).astype(float).tolist()) for i in range(300)]
    odd = [(300, None), (None, [1.0] * 6), (301, [None] * 6), (302, [float("nan")] * 6), (303, [1.0, 2.0]), (50, [2.0] * 6)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    held = [(i, np.array(v) * 256) for i, v in [*vectors, odd[-1]]]
    expected = Counter()
    for i, query in held:
        if i % 50 == 0:
            best = sorted((-int(v @ query), j) for j, v in held if j != i)[:5]
            expected.update((i, -s, j) for s, j in best)
    found = vector_search.nearest_vectors(frame, vector_search.F.col("vec_id") % 50 == 0).where("query_id != 50").collect()
    assert {(r.query_id, r.score, r.vec_id) for r in found} == {x for x in expected if x[0] != 50}


def test_nearest_vectors_of_large_numbers_are_exact():
    # Scores near 2**60 that differ by less than a double can tell apart.
    chance = np.random.default_rng(5)
    vectors = np.hstack([np.full((3000, 1), 2**30), chance.integers(-6, 7, (3000, 8))])
    ids, queries = np.arange(len(vectors)), vectors[:40]
    found = vector_search.ApproximationFile(ids, vectors).nearest(ids[:40], queries, 5)
    expected = [(i, *best) for i, q in enumerate(queries) for best in sorted(((j, s) for j, s in enumerate(vectors @ q) if j != i), key=lambda x: (-x[1], x[0]))[:5]]
    assert found == expected
