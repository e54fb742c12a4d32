"""The block scan gives the same running values as a plain window per entity,
whatever the block size, including for one entity holding most rows and many
events on the same day."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plateau.operators.sequence import day_summaries, ordered_scan, running_totals_before


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        entity = "hot" if rng.random() < 0.6 else f"e{rng.randrange(20)}"
        day = f"2020-01-{rng.randrange(1, 6):02d}"
        value = None if rng.random() < 0.2 else float(rng.randrange(100))
        rows.append((entity, day, i * 3 + rng.randrange(3), value))
    return spark.createDataFrame(rows, "entity string, day string, id long, v double").withColumn(
        "day", F.to_date("day"))


def _plain_window(df):
    w = Window.partitionBy("entity").orderBy("day", "id")
    return df.select(
        "id", F.row_number().over(w).alias("pos"),
        F.lag("v", 1).over(w).alias("prev_v"), F.lag("v", 2).over(w).alias("prev2_v"),
        F.lag("day", 1).over(w).alias("prev_day"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max_v"))


@pytest.mark.parametrize("block_rows", [1, 2, 5, 64, 1_000_000])
def test_scan_matches_window(skewed, block_rows):
    cols = ["id", "pos", "prev_v", "prev2_v", "prev_day", "prior_max_v"]
    got = ordered_scan(skewed, "entity", "day", "id", lag_cols=("v", "day"), max_cols=("v",),
                       block_rows=block_rows).select(*cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, _plain_window(skewed).collect()))


def test_running_totals_before(spark):
    rng = random.Random(3)
    rows = [("g" + str(rng.randrange(3)), float(i), rng.randrange(5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, x double, n long")
    got = running_totals_before(df, ["g"], "x", ["n"], buckets=7).select("g", "x", "before_n")
    w = Window.partitionBy("g").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("g", "x", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before_n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_days_are_summed_up_in_one_row_each(spark, skewed):
    # Ids loaded late scatter a day's events over many blocks.
    blocks = skewed.withColumn("_scan_block", F.col("id") % 50).groupBy("entity", "day", "_scan_block").agg(
        F.count(F.lit(1)).alias("_bn"), F.max("id").alias("_last"), F.min("id").alias("_last2"),
        F.min("id").alias("_b_last"), F.max("v").alias("_bm_v"))
    days = day_summaries(blocks, "entity", "day", ["v"])
    assert days.count() == skewed.select("entity", "day").distinct().count() < blocks.count()
