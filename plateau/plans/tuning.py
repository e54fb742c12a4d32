"""Time-ordered hyperparameter search for the churn model.

Tuning rows are the labelled lifter-years up to the validation year with the
six model features plus the year. Each candidate is fitted on every fold of
``expanding_year_folds`` and scored by accuracy on the fold's year; candidates
are ranked by their unweighted mean over folds, and the best is refitted on
all tuning rows and saved.

The search is long: the coarse grid has 108 candidates and the fine grid 243.
Candidates that differ only in the number of rounds share one fit per fold, since
the first trees of a long fit are those of a short one. MLlib's boosted trees have
no L2 leaf penalty, so ``l2_penalty`` is reported but does not change a fit, and
candidates differing only in it score the same. This leaves 18 and 27 fits per fold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.operators import model as models
from plateau.operators import selection
from plateau.plans.modelling import MODEL_FEATURES, stored_labelled_panel
from plateau.session import output_dir
from plateau.spec import DEFAULT

# Coarse search grid, the last setting varying fastest.
COARSE_GRID = {
    "learning_rate": [0.01, 0.05, 0.1],
    "max_rounds": [200, 500, 1000],
    "max_depth": [3, 6, 9],
    "min_leaf_rows": [10, 50],
    "l2_penalty": [0.0, 0.1],
}

# Fine search grid around the coarse optimum.
FINE_GRID = {
    "learning_rate": [0.005, 0.01, 0.03],
    "max_rounds": [350, 500, 750],
    "max_depth": [2, 3, 4],
    "min_leaf_rows": [5, 10, 30],
    "l2_penalty": [0.05, 0.1, 1.0],
}

TUNING_FEATURES = (*MODEL_FEATURES, "year")

RESULT_COLUMNS = ("learning_rate", "max_rounds", "max_depth", "min_leaf_rows", "l2_penalty",
                  "mean_accuracy", "std_accuracy", "folds", "rank")


def run_grid_search(spark: SparkSession, tuning: DataFrame, grid: dict, out_dir: str,
                    features=TUNING_FEATURES, parallelism: int = 4) -> DataFrame:
    """Score, rank and write every candidate; refit and save the best."""
    candidates = selection.grid(grid)
    folds = selection.expanding_year_folds(tuning).orderBy("validation_year")
    years = [r["validation_year"] for r in folds.select("validation_year").collect()]
    scores = selection.grid_search(tuning, features, candidates, years,
                                   parallelism=parallelism)
    ranked = selection.rank_candidates(scores, list(grid))
    results_path = os.path.join(out_dir, "candidates")
    (ranked.select(
        "learning_rate", F.col("max_rounds").cast("int"), F.col("max_depth").cast("int"),
        F.col("min_leaf_rows").cast("int"), "l2_penalty", "mean_accuracy", "std_accuracy",
        "folds", "rank")
     .write.mode("overwrite").parquet(results_path))
    best = spark.read.parquet(results_path).where("rank = 1").first()
    params = models.BoostingParams(learning_rate=best["learning_rate"],
                                   max_rounds=best["max_rounds"], max_depth=best["max_depth"],
                                   min_leaf_rows=best["min_leaf_rows"])
    models.save_model(models.fit_classifier(tuning, features, params),
                      os.path.join(out_dir, "best_model"))
    return spark.read.parquet(results_path)


def _tuning_rows(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    labelled = stored_labelled_panel(spark, source_dir, job)
    return labelled.where(F.col("year") <= DEFAULT.validation_year).select(
        "lifter_name", *TUNING_FEATURES, "churns")


def coarse_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the 108 coarse-grid settings by mean accuracy over time-ordered folds."""
    out = output_dir(spark, "coarse_grid_search", source_dir)
    return run_grid_search(spark, _tuning_rows(spark, source_dir, "coarse_grid_search"),
                           COARSE_GRID, out)


def fine_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the 243 fine-grid settings by mean accuracy over time-ordered folds."""
    out = output_dir(spark, "fine_grid_search", source_dir)
    return run_grid_search(spark, _tuning_rows(spark, source_dir, "fine_grid_search"),
                           FINE_GRID, out)
