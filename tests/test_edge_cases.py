"""Edge cases of cleaning, features, profiles and metrics on tiny made-up rows."""

import math

import pytest
from pyspark.sql import functions as F

from plateau.functions import class_to_number, normalize_text, parse_strict_date
from plateau.operators import audits, cleaning, panel, profiling
from plateau.sources.lookups import DuplicateKeyError, require_unique_keys
from builders import ATTEMPT_COLUMNS, history_frame, raw_frame, raw_row


def test_normalise_trims_tabs_and_unicode_spaces(spark):
    # Names made up for the test, padded with a tab and an ideographic space.
    df = spark.createDataFrame([("\t Guest Lifter 　",), ("ÅSA",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_text("s")).collect()]
    assert got == ["guest lifter", "åsa", None]


def test_strict_dates(spark):
    texts = ["2019-3-7", "2019-02-30", "2021/06/12", "TBD", "", None, " 2019-03-07", "2020-2-29"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_strict_date("d").cast("string")).collect()]
    assert got == ["2019-03-07", None, None, None, None, None, None, "2020-02-29"]


def test_sanctioned_only_exact_no_is_removed(spark):
    rows = [raw_row(i, f"p{i}", sanctioned=s) for i, s in enumerate(["Yes", "No", "no", None])]
    kept = cleaning.entry_history(raw_frame(spark, rows)).select("sanctioned").collect()
    assert sorted(r[0] or "" for r in kept) == ["", "Yes", "no"]


def test_dedup_keeps_lowest_id_with_null_totals(spark):
    rows = [raw_row(5, "x", total_kg=None, age=20.0), raw_row(3, " X ", total_kg=None, age=21.0)]
    kept = cleaning.entry_history(raw_frame(spark, rows)).collect()
    assert [(r["entry_id"], r["age"]) for r in kept] == [(3, 21.0)]
    report = cleaning.duplicate_entries(raw_frame(spark, rows)).collect()
    assert [(r["entry_id"], r["kept_entry_id"], r["copies"]) for r in report] == [(5, 3, 2)]


def test_repeated_lookup_key_stops_the_job(spark):
    records = spark.createDataFrame([("F", "63", 500.0), ("F", "63", 510.0), ("M", "x", 1.0)],
                                    "sex string, weight_class_kg string, record_total_kg double")
    with pytest.raises(DuplicateKeyError):
        require_unique_keys(records, ["sex", "weight_class_kg"])


def test_exceedances_are_strict_and_need_a_record(spark):
    records = spark.createDataFrame([("F", "63", 300.0)],
                                    "sex string, weight_class_kg string, record_total_kg double")
    history = history_frame(spark, [raw_row(1, total_kg=300.0), raw_row(2, total_kg=301.0),
                                    raw_row(3, weight_class_kg="99", total_kg=999.0)])
    got = [r["entry_id"] for r in audits.record_exceedances(history, records).collect()]
    assert got == [2]


def test_era_rules_and_mixed_domain(spark):
    rules = spark.createDataFrame(
        [("F", "72", 2015, 2020), ("F", "69", 2021, 2025), ("M", "93", 2015, 2025)],
        "sex string, weight_class_kg string, from_year int, to_year int")
    rows = [raw_row(1, "a", "2020-05-01", weight_class_kg="72"),
            raw_row(2, "b", "2021-05-01", weight_class_kg="72"),
            raw_row(3, "c", "2020-05-01", weight_class_kg="69"),
            raw_row(4, "d", "2021-05-01", weight_class_kg="69"),
            raw_row(5, "e", "2023-05-01", sex="Mx", weight_class_kg="72"),
            raw_row(6, "f", "2023-05-01", sex="Mx", weight_class_kg="84"),
            raw_row(7, "g", "2016-05-01", weight_class_kg=" 72 ")]
    history = history_frame(spark, rows)
    kept = sorted(r[0] for r in cleaning.clean_entries(history, rules).select("entry_id").collect())
    assert kept == [1, 4, 5]
    violations = sorted(r[0] for r in audits.era_class_violations(history, rules)
                        .select("entry_id").collect())
    assert violations == [2, 3, 7]


def test_attempts_imputed_with_half_even_mean(spark):
    no_attempts = {c: None for c in ATTEMPT_COLUMNS}
    six = {c: (50.0 if i < 6 else -50.0) for i, c in enumerate(ATTEMPT_COLUMNS)}
    seven = {c: (50.0 if i < 7 else -50.0) for i, c in enumerate(ATTEMPT_COLUMNS)}
    rows = [raw_row(1, "a", **no_attempts), raw_row(2, "b", **six), raw_row(3, "c", **seven)]
    events = panel.impute_attempts(panel.with_outcomes(history_frame(spark, rows)))
    got = {r["entry_id"]: (r["bomb"], r["attempts_made"]) for r in events.collect()}
    assert got == {1: (False, 6), 2: (False, 6), 3: (False, 7)}


def test_weight_class_codes(spark):
    rows = [("a", 2020, "F", "63"), ("b", 2020, "F", "84"), ("c", 2020, "F", "84+"),
            ("d", 2020, "M", "93")]
    df = spark.createDataFrame(rows, "lifter_name string, year int, sex string, weight_class_kg string")
    got = {r["lifter_name"]: r["weight_class_code"] for r in panel.weight_class_codes(df).collect()}
    assert got == {"a": 0.0, "b": 0.5, "c": 1.0, "d": None}
    values = [r[0] for r in df.select(class_to_number("weight_class_kg")).collect()]
    assert values == [63.0, 84.0, 84.5, 93.0]


def test_unit_bands_and_clipped_bins(spark):
    df = spark.createDataFrame([(x, 1) for x in (0.5, 1.0, 2.0, 2.5)], "x double, churns int")
    bands = {r["band"]: r["rows"] for r in profiling.rate_by_unit_band(df, "x").collect()}
    assert bands == {1: 2, 2: 1}
    bins = {r["bin"]: r["rows"] for r in profiling.clipped_histogram(df, "x").collect()}
    assert bins == {1: 1, 2: 2}


def test_tenure_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0.0, 1), (1.0, 0), (1.5, 1), (20.0, 1)], "x double, churns int")
    got = {(r["band_lower"], r["band_upper"]): r["rows"]
           for r in profiling.rate_by_bands(df, F.col("x"), (0, 1, 3, 5, 10, 15)).collect()}
    assert got == {(0, 1): 1, (1, 3): 1, (15, None): 1}


def test_totals_follow_the_lifts(spark):
    lifts = ("best3_squat_kg", "best3_bench_kg", "best3_deadlift_kg")
    # Made-up entries: (lifts, total, points) and the total and points they should have.
    cases = [((100.0, 60.0, 120.0), 28.0, 5.0, 280.0, 50.0), ((100.0, 60.0, 120.0), 280.4, 50.0, 280.4, 50.0),
             ((100.0, -60.0, 120.0), 220.0, 40.0, None, None), ((100.0, None, 120.0), 9.0, 1.0, 9.0, 1.0),
             ((0.0, None, 120.0), 9.0, 1.0, None, None), ((100.0, 60.0, 120.0), None, 50.0, 280.0, 50.0),
             ((100.0, 60.0, 120.0), 0.0, None, 280.0, None), ((100.0, -60.0, None), None, None, None, None)]
    rows = [raw_row(i, total_kg=total, goodlift=points, **dict(zip(lifts, best)))
            for i, (best, total, points, _, _) in enumerate(cases)]
    found = cleaning.corrected_totals(history_frame(spark, rows)).orderBy("entry_id")
    assert [(r["corrected_total_kg"], r["corrected_goodlift"]) for r in found.collect()] == [c[3:] for c in cases]
    assert [r["total_is_wrong"] for r in found.collect()] == [i in (0, 2, 4, 5, 6) for i in range(len(cases))]
    repaired = found.withColumns({"total_kg": F.col("corrected_total_kg"), "goodlift": F.col("corrected_goodlift")})
    assert cleaning.corrected_totals(repaired).where("total_is_wrong").isEmpty()
