"""Retention offers against plain versions. Lifters and scores are made up for the tests."""

import math
import random

import pytest

from plateau.operators import outreach

SCORES = "lifter_name string, year int, churns int, churn_probability double, federation string"


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(6)
    return [(f"{rng.choice('aBé')}{i}", 2024, rng.randrange(2), rng.choice([0.1, 0.5, 0.5, 0.9, rng.random()]),
             "IPF" if rng.random() < 0.8 else f"F{rng.randrange(5)}") for i in range(333)]


@pytest.mark.parametrize("size", [333, 7, 1])
def test_profit_curve_matches_one_sorted_list(spark, scores, size):
    rows = sorted(scores[:size], key=lambda r: (-r[3], r[0].encode(), r[1]))
    expected = []
    for pct in range(101):
        contacted = math.ceil(pct * size / 100)
        churners = sum(r[2] for r in rows[:contacted])
        expected.append((pct, contacted, churners, 20.0 * churners - 10.0 * contacted))
    best = max(expected, key=lambda r: (r[3], -r[0]))[0]
    found = outreach.profit_curve(spark.createDataFrame(scores[:size], SCORES)).orderBy("contacted_pct").collect()
    assert [tuple(r) for r in found] == [(*r, r[0] == best) for r in expected]


def test_outreach_lists_have_no_gaps(spark, scores):
    found = outreach.outreach_lists(spark.createDataFrame(scores, SCORES)).collect()
    expected = []
    for federation in {r[4] for r in scores}:
        members = sorted((r for r in scores if r[4] == federation), key=lambda r: (-r[3], r[0].encode()))
        expected += [(federation, i, r[0], r[3]) for i, r in enumerate(members, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
