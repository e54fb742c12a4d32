"""Small hand-built inputs for tests. Every name, meet and number here is made
up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plateau.sources.tables import MEET_ENTRIES_SCHEMA
from plateau.spec import HISTORY_COLUMNS

ATTEMPT_COLUMNS = ("squat1_kg", "squat2_kg", "squat3_kg", "bench1_kg", "bench2_kg",
                   "bench3_kg", "deadlift1_kg", "deadlift2_kg", "deadlift3_kg")


def raw_row(entry_id: int, name: str | None = "a", date: str | None = "2020-01-01", **kw) -> dict:
    """One raw export row with plausible defaults, overridable by keyword."""
    row = {c.name: None for c in MEET_ENTRIES_SCHEMA.fields}
    row.update(entry_id=entry_id, lifter_name=name, meet_date=date, sex="F", age=30.0,
               meet_name="Test Open", federation="TF", division="Open",
               bodyweight_kg=60.0, weight_class_kg="63", best3_squat_kg=100.0,
               best3_bench_kg=60.0, best3_deadlift_kg=120.0, equipment="Raw",
               event_type="SBD", total_kg=280.0, goodlift=50.0, sanctioned="Yes",
               loaded_at=dt.datetime(2026, 1, 1))
    for c in ATTEMPT_COLUMNS:
        row[c] = 50.0
    row.update(kw)
    return row


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in MEET_ENTRIES_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], MEET_ENTRIES_SCHEMA)


def history_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """History-shaped rows (dates as dates, year added) from raw-style dicts."""
    from pyspark.sql import functions as F
    raw = raw_frame(spark, rows)
    return (raw.withColumn("meet_date", F.to_date("meet_date"))
            .withColumn("year", F.year("meet_date"))
            .select(*HISTORY_COLUMNS))
