"""Queries about what was known at each year's end, before late entries were loaded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.operators import snapshots
from plateau.plans.modelling import MODEL_FEATURES
from plateau.plans.panel import ACTIVITY_INPUT_COLUMNS, PANEL_INPUT_COLUMNS
from plateau.session import output_dir, stage_table
from plateau.sources import tables


def year_end_snapshot_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn model's features as they stood when each yearly prediction was due.

    Only entries loaded by a year's end count for its rows, so a model trained on
    them learns from what it will have at prediction time. Written partitioned by year.
    """
    history = stage_table(snapshots.history_over_time(tables.meet_entries(spark, source_dir)).select(
        *PANEL_INPUT_COLUMNS, *snapshots.SPAN), "history-over-time")
    cleaned = stage_table(snapshots.cleaned_over_time(history, tables.class_rules(spark, source_dir)),
                          "cleaned-over-time")
    rows = snapshots.snapshot_panel(history, cleaned).select("lifter_name", "year", *MODEL_FEATURES, "churns")
    path = os.path.join(output_dir(spark, "year_end_snapshot_features", source_dir), "features")
    rows.write.partitionBy("year").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def churn_rate_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's churn rate as every later year's end showed it, and how much it still changed."""
    raw = tables.meet_entries(spark, source_dir)
    history = stage_table(snapshots.history_over_time(raw).select(*ACTIVITY_INPUT_COLUMNS, *snapshots.SPAN),
                          "history-over-time")
    cleaned = snapshots.cleaned_over_time(history, tables.class_rules(spark, source_dir))
    return snapshots.churn_rate_vintages(cleaned, raw.select(F.year("loaded_at").alias("as_of_year")).distinct())
