"""Encoding, token counts, page extraction, chat repair, the quality model and
vector duplicates. All texts, pages and chat turns are made up for the tests."""

import os
import random
import time

import numpy as np
import pytest
import tiktoken

from plateau.llm import byte_bpe, chat_format, html_text, quality_model, token_counts, vector_dedup

PARTS = ["a", "b", "the", " ", "  ", "\n", "'", "s", "'s", "1", "22", "!", "é", "漢", "\xa0", "\t", "'ll", "x" * 20, " " * 30]


@pytest.fixture(scope="module")
def ranks_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(ranks_path):
    with open(ranks_path, "rb") as lines:
        return byte_bpe.read_ranks(lines)


def made_up(rng, most):
    return "".join(rng.choice(PARTS) for _ in range(rng.randrange(most)))


def test_tree_encoding_equals_encoding_at_once(ranks):
    plain = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    for leaf in (4, 9, 50):
        codec = byte_bpe.ByteBpe(ranks, leaf)
        for _ in range(800):
            text = made_up(rng, 60)
            ids = codec.encode(text)
            assert ids.tolist() == plain.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_documents_round_trip(spark, ranks_path):
    from hashlib import sha256
    texts = {1: "Hello world", 2: None, 3: "", 4: "ab \n" * 9000}
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, ids int")
    found = byte_bpe.round_trips(byte_bpe.encoded_documents(documents, ranks_path), ranks_path).collect()
    assert {r["doc_id"]: r["decoded_sha256"] for r in found} == {
        i: sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


def test_counts_follow_edits(ranks):
    codec, rng = byte_bpe.ByteBpe(ranks), random.Random(3)
    for leaf in (3, 20):
        for _ in range(200):
            text = made_up(rng, 80)
            tree = token_counts.TokenTree(codec, text, leaf_chars=leaf)
            for _ in range(6):
                start = rng.randrange(len(text) + 1)
                end, new = start + rng.choice([0, 1, 9, 40]), made_up(rng, 12)
                tree.edit(start, end, new)
                text = text[:start] + new + text[end:]
                assert tree.text == text and tree.tokens == codec.count(text)


def test_main_text_of_a_page():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div id="sidebar"><p>Side, text,
    long enough, to count, with many, commas.</p></div><div class="content"><h2>Title &amp; more</h2><p>First
    paragraph, with text &eacute;.</p><div class="advert">Buy</div><p>Second <b>one</b>, longer than the first.<ul>
    <li>one<li>two</ul><form><input>Mail</form><section id="comments"><p>Great, article, really, I, like, it.</p>
    </section></div><footer>(c)</footer><script>if(a<b){x="</p>"}</script>"""
    assert html_text.main_text(page) == (
        "Title & more\nFirst paragraph, with text é.\nSecond one, longer than the first.\none\ntwo")
    assert html_text.main_text("<nav>x</nav>") == "" and html_text.main_text("plain") == "plain"


def test_an_article_stays_whole():
    body = "".join(f"<p>Paragraph {i}, {'with many words, ' * 20}end.</p>" for i in range(4))
    page = (f"<nav>Menu</nav><main><h1>Title</h1><article><p>Intro</p><div class='entry'>{body}</div>"
            "<div class='share'>Share</div><p>Last line.</p></article></main><p>Beside</p>")
    lines = html_text.main_text(page).split("\n")
    assert lines[:2] == ["Title", "Intro"] and lines[-1] == "Last line." and len(lines) == 7


def test_repair_costs_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "BLOCK_TURNS", 3)
    roles = ["user", "user", "Assistant ", None, "tool", "assistant", "assistant", "system", "user"]
    turns = [(1, i, role, f"t{i}", "x") for i, role in enumerate(roles)]
    turns += [(2, 0, "assistant", None, "x"), (3, 0, "system", "s", "x"), (3, 0, "system", "s", "x"), (None, 1, "user", "?", "x")]
    found = chat_format.rendered_turns(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string, block string")).collect()
    assert len(found) == len(turns) - 2
    given = [{"user": 1, "assistant": 2, "system": 0}.get((r or "").strip().lower(), -1) for r in roles]
    cheapest = sum(step[0] for step in chat_format.repair(given, chat_format.START))
    assert chat_format.block_costs(given)[chat_format.START].min() == cheapest
    text = "".join(r["rendered"] for r in sorted((r for r in found if r["conv_id"] == 1), key=lambda r: r["turn"]))
    order = [line.strip("<|>") for line in text.split("\n") if line in ("<|user|>", "<|assistant|>", "<|system|>")]
    assert order[0] == "user" and all(a != b for a, b in zip(order, order[1:])) and text.endswith("<|end|>\n")
    assert text.count("<|end|>") == len(order) and all(f"t{i}" in text for i in range(9))
    assert [r["rendered"] for r in found if r["conv_id"] == 2] == ["<|user|>\n<|end|>\n<|assistant|>\n\n<|end|>\n"]


def test_quality_model_tells_noise_from_prose(spark):
    rng = random.Random(4)
    def text(good):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 80))]
        return " ".join(words) + "." if good else " ".join(w + "###" for w in words)
    rows = [(i, text(i % 3 > 0), 100, int(i % 3 > 0)) for i in range(300)] + [(900, None, None, None), (901, "", 0, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label int")
    model = quality_model.fit_quality_model(documents.drop("label"), documents.where("doc_id < 200").select("doc_id", "label"))
    found = {r["doc_id"]: r for r in quality_model.quality_scores(documents, model).collect()}
    assert len(found) == 302 and all(0 <= r["score"] <= 1 for r in found.values())
    assert np.mean([found[i]["predicted"] == int(i % 3 > 0) for i in range(200, 300)]) >= 0.95


def test_vector_duplicates_match_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "GROUP_BLOCK", 16)
    rng = np.random.default_rng(6)
    base = rng.standard_normal((60, 16))
    near = base[0] + 0.12 * rng.standard_normal((70, 16)) * np.linalg.norm(base[0]) / 4
    vectors = np.concatenate([base, base[:5] * 3, near, base[10:20] + 0.02])
    rows = [(i, v.tolist(), i % 2 if i < 60 else 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] + [1.0] * 15, 0), (903, [float("nan")] * 16, 0),
           (904, vectors[0].tolist(), None), (905, [float("inf")] * 16, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in vector_dedup.duplicate_vectors(frame).collect()}
    units, labels = vectors / np.linalg.norm(vectors, axis=1)[:, None], np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels[None])
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[linked[i]].min() for i in range(len(rows))])
    assert [(found[i]["n_links"], found[i]["component_id"]) for i in range(len(rows))] == [
        (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(rows))]
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in odd)
    assert vector_dedup.duplicate_vectors(frame.where("false")).count() == 0


def test_links_between_large_groups_of_close_copies(spark):
    rng = np.random.default_rng(7)
    first, other = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    second = 0.95 * first + np.sqrt(1 - 0.95 ** 2) * other
    vectors = [centre + 0.001 * rng.standard_normal(32) for centre in (first, second) for _ in range(20)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*vectors, vectors[0], vectors[0], -first, -first])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.duplicate_vectors(frame).collect()}
    assert found == {**{i: (41, 0) for i in range(42)}, 42: (1, 42), 43: (1, 42)}


def test_isolated_pairs_are_found_beside_a_large_group(spark):
    rng = np.random.default_rng(8)
    def units(rows):
        vectors = rng.standard_normal((rows, 48))
        return vectors / np.linalg.norm(vectors, axis=1)[:, None]
    first, noise = units(3000), units(3000)
    noise -= (noise * first).sum(axis=1)[:, None] * first
    second = 0.935 * first + np.sqrt(1 - 0.935 ** 2) * noise / np.linalg.norm(noise, axis=1)[:, None]
    vectors = np.concatenate([first, second, units(1) + 0.01 * units(400)])
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["component_id"] for r in vector_dedup.duplicate_vectors(frame).collect()}
    assert sum(found[3000 + i] == i for i in range(3000)) >= 2990
    assert {found[i] for i in range(6000, 6400)} == {6000}


def test_audit_counts_vectors_not_links(spark):
    vectors = np.repeat(np.eye(30), 2, axis=0).tolist() + [[1.0] * 30] * 40
    units = vector_dedup.unit_vectors(spark.createDataFrame(
        [(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string"))
    groups = spark.createDataFrame([(i, 60) for i in range(60, 100)], "vec_id long, component long")
    recall, part, missed = vector_dedup.audited_recall(units, groups, 0.93, parts=1)
    assert (recall, part) == (0, 1) and {tuple(sorted(r[:2])) for r in missed[0].collect()} == {
        (i, i + 1) for i in range(0, 60, 2)}
    assert vector_dedup.projection_sets(1_000_000, 0.93) > 2 * vector_dedup.projection_sets(10_000, 0.93)


LONG = "A long sentence, with commas, that fills the article and says what happened. " * 5


@pytest.mark.parametrize("page, expected", [
    # Wrappers that carry words of page furniture, or are a form, around the article.
    ("<body class='no-sidebar'><div class='content has-sidebar'><article><h1>Title</h1><p>{0}</p></article></div>"
     "<div class='sidebar'><p>{0}</p></div>", "Title\n{0}"),
    ("<form id='page'><div class='widget-area'><main><p>{0}</p></main></div><div class='login'>Log in here</div></form>", "{0}"),
    ("<form><h1>Title</h1><div class='text'><p>{0}</p></div><ul class='menu'><li>Home</li></ul></form>", "Title\n{0}"),
    # The article's own header and a paragraph whose class only sounds like furniture.
    ("<article><header class='entry-header'><h1>Title</h1></header><p class='share-price'>Shares rose.</p><p>{0}</p>"
     "<div class='share-buttons'>Share this</div><div class='comments'><p>{0}</p></div></article>", "Title\nShares rose.\n{0}"),
    # Without an article element, short lines beside the text stay; longer comments do not win.
    ("<h1>Title</h1><div class='text'><p>{0}</p></div><p>Last line.</p><div id='comments'><p>{0}{0}{0}</p></div>",
     "Title\n{0}\nLast line."),
    # Related posts in articles of their own.
    ("<main><div class='has-sidebar'><article><p>{0}</p></article></div><div class='related'><article><p>Another story, "
     "told in short.</p></article></div></main>", "{0}"),
])
def test_furniture_is_judged_by_what_it_holds(page, expected):
    assert html_text.main_text(page.format(LONG)) == "\n".join(
        line.strip() for line in expected.format(LONG.strip()).split("\n"))


@pytest.mark.parametrize("page", ["<p " * 350_000, "<div>text, more " * 60_000, "<div>" * 60_000 + "</b></section>" * 30_000 + "x",
                                  "<script " * 120_000, '<p a="' * 170_000])
def test_broken_pages_take_time_in_proportion_to_their_size(page):
    start = time.perf_counter()
    html_text.main_text(page[:len(page) // 8])
    small = time.perf_counter() - start
    start = time.perf_counter()
    html_text.main_text(page)
    assert time.perf_counter() - start < 30 * small + 1


def test_audit_of_a_table_without_duplicates_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "AUDITED", 32)
    vectors = np.random.default_rng(3).normal(size=(600, 24))
    units = vector_dedup.merged_copies(vector_dedup.unit_vectors(spark.createDataFrame(
        [(i, 1, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, label int, embedding array<double>")))
    groups = spark.createDataFrame([], "vec_id long, component long")
    recall, part, missed = vector_dedup.audited_recall(units, groups, 0.93, 19)
    assert (recall, part, len(missed)) == (1.0, vector_dedup.AUDIT_PASSES, vector_dedup.AUDIT_PASSES)
