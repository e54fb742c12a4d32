"""Document operators against plain versions, on small rows with odd ones among them.
All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plateau.llm import line_dedup, mixing, ngram_join, quality_rules
from plateau.llm.components import components
from plateau.llm.shingles import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, component_id int"


def frame(spark, rows):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, text, "en", source, len(text or ""), 1, 2) for i, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n\t", "one", "one two", "ONE two", "é\xa0è ça", "a " * 3000]
    base = [rng.choice(words) for _ in range(120)]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 90))) for _ in range(40)]
    texts += texts[8:20]
    return [(i * 3 + 1, text, [None, "a", "b", "ü"][i % 4]) for i, text in enumerate(texts)]


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = WORD.findall(lowered)
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


@pytest.mark.parametrize("width, similarity", [(3, (90, 100)), (5, (80, 100)), (1, (80, 100))])
def test_similar_documents_match_comparison_of_all_pairs(spark, rows, width, similarity, monkeypatch):
    # With low limits, the small corpus has frequent tokens, and entries and families of several blocks.
    monkeypatch.setattr(ngram_join, "FREQUENT_COUNT", 5)
    monkeypatch.setattr(ngram_join, "INDEX_BLOCK", 8)
    monkeypatch.setattr(ngram_join, "FAMILY_BLOCK", 8)
    sets = {i: shingles(text, width) for i, text, _ in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and shared * similarity[1] >= similarity[0] * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = ngram_join.similar_documents(frame(spark, rows), width, similarity).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {
        (i, len(s), group[i]) for i, s in sets.items()}
    kept = ngram_join.one_per_group(frame(spark, rows), width, similarity)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_shingle_sets_do_not_cross_texts():
    sets = list(shingle_sets(pa.array(["a b c", "a b", "", None, "c a b c"]), 3))
    assert [len(s) for s in sets] == [1, 1, 0, 0, 2]
    assert sets[0][0] in sets[4] and sets[1][0] not in sets[4]


def test_components_of_a_chain_and_loops(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(1, 40)] + [(50, 50), (60, 61), (61, 60)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 60: 60, 61: 60}


def test_quality_measures_match_plain_counts(spark, rows):
    rows = [*rows, (900, "x y z a b\nx y z a b\n\nq # $", "a")]
    found = {r["doc_id"]: r for r in quality_rules.judged_documents(frame(spark, rows)).collect()}
    for i, text, _ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {p for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for p in range(k, k + 5)}
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_host_rates_are_shrunk_and_bad_hosts_go(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "no"
    rows = [(i, good, f"host{i % 20}") for i in range(400)] + [(1000 + i, bad, "bad") for i in range(95)]
    rows += [(2000, good, "bad"), (3000, bad, "tiny"), (3001, good, "tiny")]
    found = {r["doc_id"]: r for r in quality_rules.judged_documents(frame(spark, rows)).collect()}
    assert not found[2000]["kept"] and found[3001]["kept"] and found[0]["kept"]
    assert found[3001]["host_rate"] < 0.5 < found[2000]["host_rate"]
    kept = {r["doc_id"] for r in quality_rules.kept_documents(frame(spark, rows)).collect()}
    assert kept == {i for i, r in found.items() if r["kept"]}


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("x" * rng.randrange(1, 400)), ["a", "a", "a", "b", "c", None][i % 6]) for i in range(300)]
    rows.append((999, None, "a"))
    documents = frame(spark, rows)
    mix, figures = mixing.mixed_blocks(documents, (3, 1, 2), block_words=16)
    taken = {r["doc_id"]: r["n"] for r in mix.groupBy("doc_id").agg({"n_words": "sum"}).toDF("doc_id", "n").collect()}
    by_source = Counter()
    for r in figures.collect():
        assert taken.get(r["doc_id"], 0) <= 2 * r["size"]
        by_source[r["source"], r["target"]] += taken.get(r["doc_id"], 0)
    assert len(by_source) == 4 and all(abs(n - target) <= 32 for (_, target), n in by_source.items())
    again = mixing.mixed_blocks(documents, (3, 1, 2), block_words=16)[0]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mix.collect()))
    whole = mixing.mixed_documents(documents, (3, 1, 2)).collect()
    words = sum(len((text or "").split()) for _, text, _ in rows)
    assert abs(sum(len(r["text"].split()) for r in whole) - 1.5 * words) <= 4 * mixing.BLOCK_WORDS


def test_mix_of_small_sources_and_shared_ids(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(20)), f"s{i}") for i in range(60)]
    taken = mixing.mixed_blocks(frame(spark, rows), (1,))[0].groupBy("source_no").agg({"n_words": "sum"}).collect()
    assert len(taken) == 60 and all(abs(n - 30) <= 1 for _, n in taken)
    # Rows of one id, without an id, and equal rows each count for themselves.
    rows = [(i % 3 or None, f"t{i // 2} " * (i // 2 + 5), "a") for i in range(80)]
    parts = Counter()
    for r in mixing.mixed_documents(frame(spark, rows), (1,)).collect():
        parts[r["doc_id"], r["text"].split()[0]] += len(r["text"].split())
    sizes = Counter()
    for doc_id, text, _ in rows:
        sizes[doc_id, text.split()[0]] += len(text.split())
    assert all(n <= 2 * sizes[key] for key, n in parts.items())
    assert abs(sum(parts.values()) - 1.5 * sum(sizes.values())) <= sum(sizes.values()) / mixing.MIN_BLOCKS


def test_shards_share_out_the_quotas():
    quotas = np.array([1000, 3, 0, 457])
    before = np.zeros_like(quotas)
    for shard in range(23):
        found, counts = mixing.shard_counts(quotas, shard, 64, 5)
        assert (found == before).all() and counts.sum() == min(64, 1460 - before.sum())
        before = before + counts
    assert (before == quotas).all()


def test_targets_and_permutations():
    assert mixing.targets([10, 10, 100], [3, 1, 2], 60) == pytest.approx([20, 40 / 3, 80 / 3])
    for size in (1, 2, 3, 17, 64, 1000):
        image = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9, np.uint64))
        assert sorted(image.tolist()) == list(range(size))


def test_repeated_passages_leave_the_later_document(spark):
    passage = [" ".join(f"p{i}-{j}" for j in range(20)) for i in range(4)]
    short = "all rights reserved by someone"
    rows = [(1, "\n".join(["start", *passage, short]), "a"),
            (2, "\n".join([short, "own words here", *passage, "", "end"]), "a"),
            (3, "\n".join([*passage[2:], "between", *passage[:2], passage[0]]), "a"),   # halves changed places
            (4, "\n".join([passage[1], "alone"]), "a"),                               # too short to go
            (5, "\n".join(passage), "a"), (6, None, "a"), (7, "", "a")]
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(frame(spark, rows), min_words=35).collect()}
    assert found[1] == rows[0][1] and found[4] == rows[3][1]
    assert found[2] == "\n".join([short, "own words here", "", "end"])
    assert "between" in found[3] and passage[2] not in found[3] and passage[1] not in found[3]
    assert found[5] == "" and found[6] is None and found[7] == ""
    left = line_dedup.deduplicated_documents(frame(spark, rows), min_words=35)
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 3, 4, 6, 7]


def test_passages_inside_paragraphs_leave_the_later_document(spark):
    sentences = [" ".join(f"S{i}" if j == 0 else f"s{i}-{j}" for j in range(12)) + "." for i in range(6)]
    rows = [(1, "Opening words. " + " ".join(sentences), "a"),
            (2, "Own start here. " + " ".join(sentences[1:5]) + " Own end there.", "b"),
            (3, "Wrapped.\n" + "\n".join(sentences[:4]) + "\nLast.", "b"),
            (4, " ".join(sentences[:2]) + " Too short to go.", "b")]
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(frame(spark, rows), min_words=40).collect()}
    assert found == {1: rows[0][1], 2: "Own start here. Own end there.", 3: "Wrapped.\nLast.", 4: rows[3][1]}


def test_short_shared_lines_do_not_hide_a_passage():
    assert line_dedup.repeated_lines([1, 2], [60, 3], [2, 1], 50) == [0]
    rng = random.Random(9)
    for _ in range(300):
        # Blocks of lines 100, 101, ... of 20 words each among short lines in any order.
        passage, short = list(range(100, 100 + rng.randrange(3, 6))), list(range(rng.randrange(1, 10)))
        sides = []
        for _ in range(2):
            rng.shuffle(short)
            at = rng.randrange(len(short) + 1)
            sides.append(short[:at] + passage + short[at:])
        later, earlier = sides
        found = line_dedup.repeated_lines(later, [20 if line >= 100 else 2 for line in later], earlier, 50)
        assert {later[i] for i in found} >= set(passage)


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, [(1, "a", "b")]).where("false")
    assert ngram_join.similar_documents(empty).count() == 0
    assert quality_rules.judged_documents(empty).count() == 0 and quality_rules.kept_documents(empty).count() == 0
    assert mixing.mixed_documents(empty, (1,)).count() == 0
    assert line_dedup.without_repeats(empty).count() == 0


def test_passages_shared_with_any_earlier_document_are_removed(spark):
    rng = random.Random(4)
    pool = [" ".join(f"{chr(97 + i)}{k}" for k in range(5)) for i in range(26)]
    texts = [[rng.choice(pool) for _ in range(rng.randrange(3, 14))] for _ in range(40)]
    texts += [texts[3][2:] + texts[4], texts[5][::-1] + texts[6]]
    rows = [(i, "\n".join(lines), None) for i, lines in enumerate(texts)]
    found = {r["doc_id"]: set(r["repeated"]) for r in line_dedup.line_repeats(frame(spark, rows), 15).collect()}
    for i, lines in enumerate(texts):
        earlier = [texts[j][k:k + 3] for j in range(i) for k in range(len(texts[j]) - 2)]
        shared = {k + n for k in range(len(lines) - 2) if lines[k:k + 3] in earlier for n in range(3)}
        assert shared <= found.get(i, set())
        assert all(any(lines[k] in texts[j] for j in range(i)) for k in found.get(i, ()))


def test_lines_are_cut_like_the_pattern_cuts_them():
    texts = ["a. b\n\n c", "", " x", "。好。a！b？ c… d.\te", ". y", "end.", " z\n", "\x0bq\x0c\r\n r", "One! Two? 3.5 %"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts])])
    pieces = np.split(data, line_dedup.line_starts(data, starts)[1:])
    assert [p.tobytes().decode() for p in pieces] == [
        p for text in texts for p in re.split(line_dedup.LINE_END, text) if p]
