"""Hand-derived panel values for three made-up lifters.

``a`` has a bomb-out that makes the next, lower total count as a personal best
(the running best is blank after a meet without a total), a gap year and a
zero within-year gradient; ``b`` has an unbeaten pre-cutoff seed and a tied
best; ``c`` has tenure 0. The latest year, 2023, is censored.
"""

import math

import pytest

from plateau.operators import panel
from builders import ATTEMPT_COLUMNS, history_frame, raw_row

# (entry_id, name, date, total, goodlift, bomb-out)
EVENTS = [
    (1, "a", "2019-03-01", 400.0, 60.0, False),
    (2, "a", "2019-03-11", None, None, True),
    (3, "a", "2019-03-21", 390.0, 58.0, False),
    (4, "a", "2021-06-01", 420.0, 63.0, False),
    (5, "a", "2022-01-01", 410.0, 61.0, False),
    (6, "a", "2022-01-11", None, None, True),
    (7, "b", "2014-12-01", 500.0, 73.0, False),
    (8, "b", "2021-12-01", 480.0, 70.0, False),
    (9, "b", "2022-12-01", 490.0, 72.0, False),
    (10, "b", "2022-12-11", 510.0, 75.0, False),
    (11, "b", "2022-12-21", 510.0, 74.0, False),
    (12, "c", "2022-12-31", 300.0, 50.0, False),
    (13, "c", "2023-05-01", 310.0, 52.0, False),
]

# name, year: meets, tenure, within, between, since record, failures,
# since failure, vs career, average meets, churns
EXPECTED = {
    ("a", 2019): (3, 305, -0.5, None, 285, 1, 1, 1.0, 3.0, 1),
    ("a", 2021): (1, 1036, None, 0.024301, 213, 1, 2, 1.0, 1.333333, 0),
    ("a", 2022): (2, 1401, 0.0, -0.046729, 578, 2, 0, None, 1.5, 1),
    ("b", 2021): (1, 2587, None, None, 2587, 0, 999, 1.0, 1.0, 0),
    ("b", 2022): (3, 2952, 1.0, 0.08, 20, 0, 999, 1.0, 2.0, 1),
    ("c", 2022): (1, 0, None, None, 0, 0, 999, 1.0, 1.0, 0),
}

COLUMNS = ("number_of_meets", "time_competing_year_end", "improvement_gradient_within_year",
           "improvement_gradient_between_years", "time_since_last_pb_year_end",
           "number_of_bomb_outs", "meets_since_last_bomb_out", "goodlift_vs_career_best",
           "avg_meets_per_year", "churns")


def _rows():
    rows = []
    for entry_id, name, date, total, goodlift, bomb in EVENTS:
        extra = {"total_kg": total, "goodlift": goodlift}
        if bomb:
            extra.update({c: -100.0 for c in ATTEMPT_COLUMNS if c.startswith("squat")})
            extra["best3_squat_kg"] = -100.0
        rows.append(raw_row(entry_id, name, date, **extra))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    history = history_frame(spark, _rows())
    cleaned = history.where("year >= 2015")
    events = panel.event_features(cleaned, panel.lifter_facts(history))
    rows = panel.yearly_panel(events)
    return panel.label_churn(rows, rows)


def test_golden_panel_values(golden):
    got = {(r["lifter_name"], r["year"]): r for r in golden.collect()}
    assert set(got) == set(EXPECTED)
    for key, expected in EXPECTED.items():
        for col, want in zip(COLUMNS, expected):
            value = got[key][col]
            if want is None:
                assert value is None, (key, col, value)
            else:
                assert value is not None and math.isclose(value, want, abs_tol=1e-6), (key, col, value)


def test_block_size_does_not_change_the_panel(spark):
    """Scan blocks of one or two rows give the same panel as one big block."""
    from plateau.spec import StudySpec
    history = history_frame(spark, _rows())
    cleaned = history.where("year >= 2015")
    results = []
    for rows in (1, 2, 100_000):
        spec = StudySpec(scan_block_rows=rows)
        events = panel.event_features(cleaned, panel.lifter_facts(history, spec), spec)
        out = panel.yearly_panel(events, spec).select("lifter_name", "year", *COLUMNS)
        results.append(sorted(map(tuple, out.collect())))
    assert results[0] == results[1] == results[2]
