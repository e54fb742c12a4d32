"""Sources: CSV round trip, missing-number handling and checked broadcasts."""

import math
import os
import tempfile


from plateau.sources import csv, lookups, tables
from builders import raw_frame, raw_row


def test_csv_round_trip_is_exact(spark):
    # Made-up rows with a quoted comma, a missing name and a missing number.
    rows = [raw_row(1, 'Ann "Iron" Smith, Jr.', total_kg=None),
            raw_row(2, None, meet_name="Open, Spring"), raw_row(3, "Bo", age=None)]
    df = raw_frame(spark, rows)
    path = os.path.join(tempfile.mkdtemp(prefix="plateau-csv-"), "export")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, tables.MEET_ENTRIES_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_nan_numbers_become_null(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="plateau-nan-"), "meet_entries.parquet")
    raw_frame(spark, [raw_row(1, total_kg=math.nan, age=20.0)]).write.parquet(path)
    row = tables.read_meet_entries(spark, path).first()
    assert row["total_kg"] is None and row["age"] == 20.0


def test_broadcast_only_below_the_row_limit(spark):
    small = spark.range(3)
    big = spark.range(50)
    plan_small = spark.range(100).join(lookups.checked_broadcast(small, 10), "id")
    plan_big = spark.range(100).join(lookups.checked_broadcast(big, 10), "id")
    def hints(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    assert "broadcast" in hints(plan_small).lower()
    assert "strategy=broadcast" not in hints(plan_big).lower()
    assert plan_small.count() == 3 and plan_big.count() == 50


def test_missing_tokens_and_odd_texts_in_csv(spark):
    # Made-up texts: two tokens that mean missing, and others that only look like them.
    texts = ["NA", "<NA>", "na", " NA ", "\tx ", 'say "hi"', "a\\", '\\"', "a\nb", "a\r\nb", "é, ü", "84"]
    rows = [raw_row(i, text, total_kg=0.1 + i / 3) for i, text in enumerate(texts)]
    path = os.path.join(tempfile.mkdtemp(prefix="plateau-csv-"), "export")
    csv.write_csv(raw_frame(spark, rows), path)
    back = {r["entry_id"]: r for r in csv.read_csv(spark, path, tables.MEET_ENTRIES_SCHEMA).collect()}
    assert [back[i]["lifter_name"] for i in range(len(texts))] == [None, None, *texts[2:]]
    assert [back[i]["total_kg"] for i in range(len(texts))] == [r["total_kg"] for r in rows]


def test_types_found_without_a_schema(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="plateau-csv-"), "export")
    rows = [("1", "NA", "x", "NA"), ("NA", "2.5", "7", "NA")]
    csv.write_csv(spark.createDataFrame(rows, "a string, b string, c string, d string"), path)
    back = csv.read_csv(spark, path)
    assert [t for _, t in back.dtypes] == ["bigint", "double", "string", "string"]
    assert sorted(map(tuple, back.collect()), key=str) == [(1, None, "x", None), (None, 2.5, "7", None)]


def test_csv_files_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    path = os.path.join(tempfile.mkdtemp(prefix="plateau-csv-"), "export")
    csv.write_csv(spark.range(25).coalesce(1), path)
    back = csv.read_csv(spark, path)
    assert len(back.inputFiles()) == 3
    assert sorted(r["id"] for r in back.collect()) == list(range(25))
