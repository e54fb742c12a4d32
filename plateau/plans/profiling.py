"""Profiling queries over the labelled panel and the profiling job.

The labelled panel is the panel rows with a known outcome and a weight class
code; training rows are those up to the last training year. Profiles read
training rows only, so they never look at the years a model is judged on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateau.operators import impute, profiling
from plateau.operators.panel import PANEL_COLUMNS
from plateau.plans.panel import study
from plateau.session import output_dir
from plateau.spec import DEFAULT, StudySpec


def training_rows(labelled: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    return labelled.where(F.col("year") <= spec.train_end)


def _training(spark: SparkSession, source_dir: str) -> DataFrame:
    return training_rows(study(spark, source_dir).labelled)


def _training_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows with the activity columns only."""
    return training_rows(study(spark, source_dir).labelled_activity)


def churn_rate_by_meet_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of training lifter-years by meets in the year."""
    return profiling.rate_by(_training_activity(spark, source_dir), ["number_of_meets"])


def churn_rate_by_meets_per_year_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of training lifter-years by band of average meets per elapsed year."""
    return profiling.rate_by_unit_band(_training_activity(spark, source_dir), "avg_meets_per_year",
                                       DEFAULT.meets_per_year_cap)


def churn_rate_by_tenure_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of training lifter-years by years competed at year end."""
    tenure_years = F.col("time_competing_year_end") / 365.0
    return profiling.rate_by_bands(_training_activity(spark, source_dir), tenure_years, DEFAULT.tenure_edges)


def meet_count_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training lifter-years per count of meets, empty counts included."""
    return profiling.integer_histogram(_training_activity(spark, source_dir), "number_of_meets",
                                       "number_of_meets")


def meets_per_year_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training lifter-years per unit bin of average meets per year, capped at 10."""
    return profiling.clipped_histogram(_training_activity(spark, source_dir), "avg_meets_per_year",
                                       DEFAULT.meets_per_year_cap, "bin")


def panel_missing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and percent of every panel column with gaps, on training rows."""
    return profiling.missing_report(_training(spark, source_dir).select(*PANEL_COLUMNS))


def missing_by_churn_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per training year, how often age and best yearly points are missing by label."""
    return profiling.missing_by_label(_training(spark, source_dir),
                                      ["age", "best_goodlift_of_year"])


def impute_age_train_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age filled with the exact training-year median, with a missing-age flag."""
    labelled = study(spark, source_dir).labelled_activity
    filled = impute.impute_with_median(labelled, "age", training_rows(labelled),
                                       out="age_imputed", flag="age_missing")
    return filled.select("lifter_name", "year", "age_imputed", "age_missing")


def impute_age_year_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age filled with the exact median age of the same year."""
    labelled = study(spark, source_dir).labelled_activity
    filled = impute.impute_with_group_median(labelled, "age", ["year"],
                                             out="age_imputed", flag="age_missing")
    return filled.select("lifter_name", "year", "age_imputed", "age_missing")


def approx_age_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate training-year median age, for imputation at full scale."""
    return impute.approximate_median(_training_activity(spark, source_dir), "age")


def approx_distinct_lifters_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct lifters per year of cleaned entries."""
    cleaned = study(spark, source_dir).cleaned
    return cleaned.groupBy("year").agg(
        F.approx_count_distinct("lifter_name", 0.01).alias("approx_lifters"))


def imputed_panel(labelled: DataFrame, spec: StudySpec = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """The labelled panel, with ``extra`` columns, age filled by the training median and ``age_missing``."""
    return impute.impute_with_median(labelled.select(*PANEL_COLUMNS, *extra), "age",
                                     training_rows(labelled, spec), flag="age_missing")


def run_profiling_job(spark: SparkSession, source_dir: str, out_dir: str,
                      spec: StudySpec = DEFAULT) -> dict[str, str]:
    """Write the churn summaries, missing-value reports and the imputed panel.

    The labelled panel is written first and read back, so every summary reads
    the stored table instead of recomputing the feature pipeline.
    """
    s = study(spark, source_dir, spec)
    base = os.path.join(out_dir, "labelled_panel")
    s.labelled.write.mode("overwrite").partitionBy("year").parquet(base)
    labelled = spark.read.parquet(base)
    train = training_rows(labelled, spec)
    reports = {
        "churn_rate_by_year": profiling.rate_by(train, ["year"]),
        "churn_rate_by_meet_count": profiling.rate_by(train, ["number_of_meets"]),
        "churn_rate_by_meets_per_year_band": profiling.rate_by_unit_band(
            train, "avg_meets_per_year", spec.meets_per_year_cap),
        "churn_rate_by_tenure_band": profiling.rate_by_bands(
            train, F.col("time_competing_year_end") / 365.0, spec.tenure_edges),
        "meet_count_histogram": profiling.integer_histogram(train, "number_of_meets",
                                                            "number_of_meets"),
        "meets_per_year_histogram": profiling.clipped_histogram(
            train, "avg_meets_per_year", spec.meets_per_year_cap, "bin"),
        "panel_missing_report": profiling.missing_report(train.select(*PANEL_COLUMNS)),
        "missing_by_churn_label": profiling.missing_by_label(
            train, ["age", "best_goodlift_of_year"]),
    }
    paths = {}
    for name, df in reports.items():
        paths[name] = os.path.join(out_dir, name)
        df.coalesce(1).write.mode("overwrite").parquet(paths[name])
    paths["panel_imputed"] = os.path.join(out_dir, "panel_imputed")
    (imputed_panel(labelled, spec).write.mode("overwrite").partitionBy("year")
     .parquet(paths["panel_imputed"]))
    return paths


def profile_and_impute_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole profiling job; returns the imputed panel it wrote."""
    paths = run_profiling_job(spark, source_dir,
                              output_dir(spark, "profile_and_impute_panel", source_dir))
    return spark.read.parquet(paths["panel_imputed"])


def training_churn_rate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of training lifter-years per year, the figure that shows the
    disruption of the pandemic years."""
    return profiling.rate_by(_training_activity(spark, source_dir), ["year"])


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-competition-year cohort of cleaned lifters still
    active one, two, ... years later (gap years count as inactive)."""
    rows = study(spark, source_dir).activity.select("lifter_name", "year")
    return profiling.cohort_retention(rows)


def churn_rate_by_federation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of labelled lifter-years per year and primary federation,
    with each federation's share of the year's lifters."""
    labelled = study(spark, source_dir).labelled
    return profiling.rate_by(labelled, ["year", "primary_federation"]).withColumn(
        "share_of_year", F.col("rows") / F.sum("rows").over(Window.partitionBy("year")))


def churn_rate_by_bomb_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of training lifter-years with and without a bomb-out in the
    year, the question behind the failure features."""
    train = _training(spark, source_dir).withColumn("bombed_out", F.col("bombs") > 0)
    return profiling.rate_by(train, ["bombed_out"])
