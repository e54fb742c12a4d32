"""Repeated windows, periodic runs and turn repair against plain versions.
All texts and conversations are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from plateau.llm import periodic_runs, repeated_windows, turn_repair

TEXTS = "doc_id long, text string, hashes string, shared int, digest string, runs int"
TURNS = "conv_id long, turn long, role string, text string, block string, seq string, cost int"


def documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", 1, "y", 2) for i, text in rows], TEXTS)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["Tea", "tea", "é", "a\xa0b", *(f"w{i}" for i in range(30))]
    passages = [[rng.choice(words) for _ in range(rng.choice([5, 13, 14, 60]))] for _ in range(12)]
    texts = [None, "", " \n\t", "one", "only " * 500]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randrange(30))]
                 for _ in range(rng.randrange(1, 5))]
        texts.append(rng.choice([" ", "\n", "\t  "]).join(w for part in parts for w in part))
    texts += texts[5:12]
    rng.shuffle(texts)
    return [(i * 2, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("width", [13, 4])
def test_repeated_windows_match_comparison_of_all_windows(spark, rows, width):
    # The last id stands for two rows, one of them with the text of an earlier document.
    rows = [*rows, (rows[-1][0], rows[20][1]), (None, rows[20][1])]
    seen, expected = {}, []
    for i, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words = (text or "").encode().split()
        covered, starts = set(), range(len(words) - width + 1)
        for k in starts:
            window = tuple(words[k:k + width])
            if i is not None and seen.get(window, i) < i:
                covered.update(range(k, k + width))
            if i is not None:
                seen[window] = min(i, seen.get(window, i))
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered)
        expected.append((i, len(words), len(covered), kept.decode()))
    found = repeated_windows.without_repeated_windows(documents(spark, rows), width).collect()
    assert sorted(map(str, expected)) == sorted(
        str((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"])) for r in found)
    assert any(count for _, _, count, _ in expected)


def test_longest_repeat_doubles_while_windows_repeat(spark):
    page = [f"p{i}" for i in range(60)]
    texts = [(1, " ".join(page)), (2, " ".join(["new", *page[:55]])), (3, " ".join(["other", *page[:14]])), (4, " ".join(page))]
    found = repeated_windows.without_repeated_windows(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["longest_repeat"] for r in found} == {1: 0, 2: 52, 3: 13, 4: None}


def plain_runs(words, min_words):
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, 2 * period) and not any(
                    period % p == 0 and s <= start and s + n >= start + length for s, n, p in runs):
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs)


def test_runs_match_comparison_of_all_periods():
    rng = random.Random(3)
    for _ in range(300):
        size, letters = rng.randrange(140), rng.choice([1, 2, 3, 30])
        words = [rng.randrange(letters) + 1 for _ in range(size)]
        if size > 5 and rng.random() < 0.6:
            start = rng.randrange(size)
            period = 1 + (size - start) // rng.randrange(3, 11)
            words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
        min_words = rng.choice([12, 4, 7])
        assert periodic_runs.find_runs(np.array(words, np.int64), min_words) == plain_runs(words, min_words)


def test_squared_differences_are_exact():
    rng = np.random.default_rng(1)
    blocks, windows = rng.integers(1, 9000, (5, 6), np.uint64), rng.integers(1, 9000, (5, 23), np.uint64)
    expected = [[sum((int(a) - int(b)) ** 2 for a, b in zip(block, window[k:k + 6])) % periodic_runs.PRIME
                 for k in range(18)] for block, window in zip(blocks, windows)]
    assert periodic_runs.squared_differences(blocks, windows).tolist() == expected


def test_run_report_of_odd_texts(spark):
    loop = "so " * 3 + "it goes on and on " * 9
    texts = [(1, loop), (1, loop), (2, None), (3, " \n"), (None, "a " * 12), (4, "no loop here")]
    found = periodic_runs.periodic_runs(documents(spark, texts)).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed_text"]) for r in found) == [
        ("1", 48, [(3, 45, 5)], "so so so it goes on and on")] * 2 + [
        ("2", 0, [], ""), ("3", 0, [], ""), ("4", 3, [], "no loop here"), ("None", 12, [(0, 12, 1)], "a")]
    report = {r["doc_id"]: r for r in periodic_runs.run_report(documents(spark, texts)).collect()}
    assert (report[1]["n_runs"], report[1]["start"], report[1]["exponent_milli"]) == (1, 3, 9000)
    assert report[1]["runs_sha256"] == hashlib.sha256(b"3,45,5\n").hexdigest()
    assert report[2]["start"] is None and report[2]["runs_sha256"] == hashlib.sha256(b"").hexdigest()


def plain_edits(turns, entry, leave):
    """The same choice by going through the turns once and keeping the best way to every state."""
    def insert(ways):
        for _ in range(3):
            for before, _, price, after in turn_repair.INSERTS:
                if before in ways:
                    way = (ways[before][0] + price, ways[before][1] + "I")
                    ways[after] = min(way, ways.get(after, way))
        return ways
    ways = insert({entry: (0, "")})
    for turn in turns:
        after_turn = {}
        for before, letter, price, after in turn_repair.edits(turn):
            if before in ways:
                way = (ways[before][0] + price, ways[before][1] + letter)
                after_turn[after] = min(way, after_turn.get(after, way))
        ways = insert(after_turn)
    return min((ways[state] for state in leave if state in ways), default=None)


def test_search_from_both_ends_matches_one_pass():
    rng = random.Random(8)
    for _ in range(2000):
        turns = [(rng.randrange(4), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(12))]
        for entry in turn_repair.FOLLOWS:
            for leave in (turn_repair.ENDS, *((s,) for s in turn_repair.FOLLOWS)):
                assert turn_repair.cheapest_edits(turns, entry, leave) == plain_edits(turns, entry, leave)


def test_long_conversations_are_repaired_across_blocks(spark, monkeypatch):
    rng = random.Random(2)
    turns = [(conv, rng.choice([None, *range(40)]) if conv == 1 else turn, rng.choice(["user", "assistant", "system", None, "tool"]),
              rng.choice([f"Turn {turn}.", "Again.", "", None, f"cut {turn}"]), "x", "y", 1)
             for conv, size in ((1, 60), (2, 9), (3, 1), (None, 4)) for turn in range(size)]
    given = spark.createDataFrame(turns, TURNS)
    whole = sorted(map(str, turn_repair.repair_report(given, given).collect()))
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", 2)
    assert sorted(map(str, turn_repair.repair_report(given, given).collect())) == whole and len(whole) == 3


def test_conversation_faults_and_repair(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi!"), (1, 4, "assistant", "Hi!"),
             (1, 5, "user", " \t"), (1, 6, "user", "And then"), (2, 2, "assistant", "Yes.")]
    given = spark.createDataFrame([(*turn, "x", "y", 1) for turn in turns], TURNS)
    ids = spark.createDataFrame([(1,), (2,), (7,), (None,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:8] for r in turn_repair.repair_report(given, ids).collect()}
    assert found == {1: (1, 1, 1, 1, 2, 9, "KKKDDD"), 2: (0, 0, 0, 0, 0, 2, "IK"), 7: (0, 0, 0, 0, 0, 0, "")}
    text = "system:Be kind.\nuser:Hello?\nassistant:Hi!"
    assert {r["conv_id"]: r["repaired_sha256"] for r in turn_repair.repair_report(given).collect()}[1] == hashlib.sha256(
        text.encode()).hexdigest()


def test_empty_tables(spark):
    none = documents(spark, [])
    assert not repeated_windows.without_repeated_windows(none).collect() and not periodic_runs.run_report(none).collect()
    assert not turn_repair.repair_report(spark.createDataFrame([], TURNS)).collect()
