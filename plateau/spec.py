"""Constants that define the retention study, gathered in one frozen object.

Every operator takes its thresholds from a :class:`StudySpec`, so a study with
other years, classes or caps is a different spec, not a code change.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class StudySpec:
    # Equipment value kept after normalisation (lower-cased, trimmed).
    equipment: str = "raw"
    # Event type of full-power meets (squat, bench press and deadlift).
    full_power_event: str = "SBD"
    # Sanctioned flag value that removes an entry; other values and nulls stay.
    unsanctioned: str = "No"
    # Years whose class structure is checked against the class rules.
    first_year: int = 2015
    last_year: int = 2025
    # Entries dated before this day seed personal-best tracking.
    history_cutoff: _dt.date = _dt.date(2015, 1, 1)
    # Meets-since-last-bomb-out is capped here, and set to it with no bomb-out.
    bomb_out_cap: int = 999
    # Years flagged as disrupted by the pandemic.
    disrupted_years: tuple[int, ...] = (2019, 2020)
    # Time-ordered split: train up to and including train_end, validate on
    # validation_year, test after it.
    train_end: int = 2022
    validation_year: int = 2023
    # Sex codes used as a categorical model feature.
    sex_codes: tuple[tuple[str, int], ...] = (("F", 0), ("M", 1), ("Mx", 2))
    # Tenure bands in years, right-closed; None is the open upper end.
    tenure_edges: tuple[float, ...] = (0, 1, 3, 5, 10, 15)
    # Cap for the average-meets-per-year histogram and bands.
    meets_per_year_cap: int = 10
    # Largest number of events in one scan block (see operators.sequence).
    scan_block_rows: int = 100_000


DEFAULT = StudySpec()

# Column names of the raw export, in export order.
RAW_COLUMNS = (
    "entry_id", "lifter_name", "meet_date", "sex", "age", "meet_name",
    "federation", "division", "bodyweight_kg", "weight_class_kg",
    "best3_squat_kg", "best3_bench_kg", "best3_deadlift_kg", "equipment",
    "event_type", "squat1_kg", "squat2_kg", "squat3_kg", "bench1_kg",
    "bench2_kg", "bench3_kg", "deadlift1_kg", "deadlift2_kg", "deadlift3_kg",
    "total_kg", "goodlift", "sanctioned", "loaded_at",
)

# The nine attempt columns, by lift.
ATTEMPTS = {
    "squat": ("squat1_kg", "squat2_kg", "squat3_kg"),
    "bench": ("bench1_kg", "bench2_kg", "bench3_kg"),
    "deadlift": ("deadlift1_kg", "deadlift2_kg", "deadlift3_kg"),
}
BEST_OF_THREE = {
    "squat": "best3_squat_kg",
    "bench": "best3_bench_kg",
    "deadlift": "best3_deadlift_kg",
}

# Columns of the entry history: the export without loaded_at, plus the year.
HISTORY_COLUMNS = (
    "entry_id", "lifter_name", "meet_date", "year", "sex", "age", "meet_name",
    "federation", "division", "bodyweight_kg", "weight_class_kg",
    "best3_squat_kg", "best3_bench_kg", "best3_deadlift_kg", "equipment",
    "event_type", "squat1_kg", "squat2_kg", "squat3_kg", "bench1_kg",
    "bench2_kg", "bench3_kg", "deadlift1_kg", "deadlift2_kg", "deadlift3_kg",
    "total_kg", "goodlift", "sanctioned",
)

# Columns that identify one entry recorded more than once.
DEDUP_KEY = ("lifter_name", "sex", "event_type", "meet_date", "total_kg", "meet_name")
