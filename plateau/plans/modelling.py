"""Modelling queries and jobs: splits, folds, baselines, feature screening,
fitting, scoring, evaluation and feature selection.

The labelled panel is written once per job and read back, so every model fit
reads a short-lineage table rather than re-running the feature pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import plateau
from plateau.operators import model as models
from plateau.operators import selection
from plateau.operators.panel import PACE_COLUMNS, PANEL_COLUMNS, pace_so_far, personal_best_pace
from plateau.plans.panel import study
from plateau.plans.profiling import imputed_panel
from plateau.session import job_dir, new_run, output_dir, publish_run, published_run, source_signature
from plateau.sources import tables
from plateau.sources.lookups import lookup_table
from plateau.spec import DEFAULT, StudySpec

# The six features of the final churn model.
MODEL_FEATURES = (
    "time_since_last_pb_year_end", "best_goodlift_of_year", "improvement_gradient_within_year",
    "age", "avg_meets_per_year", "sex_code",
)

# Percentage forms of the improvement features, and their absolute twins.
PERCENTAGE_FEATURES = (
    "percentage_improvement_gradient_within_year", "percentage_improvement_gradient_two_meets",
    "percentage_improvement_gradient_between_years", "improvement_acceleration_for_percentage",
)
ABSOLUTE_FEATURES = (
    "improvement_gradient_within_year", "improvement_gradient_two_meets",
    "improvement_gradient_between_years", "improvement_acceleration",
)

# Columns of the imputed panel that are never features.
NOT_FEATURES = ("lifter_name", "weight_class_kg", "churns")


def all_candidates() -> list[str]:
    """The 31 candidate features: the imputed panel minus identifiers and label."""
    return [c for c in (*PANEL_COLUMNS, "age_missing") if c not in NOT_FEATURES]


def absolute_candidates() -> list[str]:
    """The 27 candidates without the percentage forms."""
    return [c for c in all_candidates() if c not in PERCENTAGE_FEATURES]


def stored_labelled_panel(spark: SparkSession, source_dir: str, job: str,
                          spec: StudySpec = DEFAULT) -> DataFrame:
    """Write the labelled panel for ``job`` (partitioned by year) and read it back."""
    path = os.path.join(output_dir(spark, job, source_dir), "labelled_panel")
    s = study(spark, source_dir, spec)
    s.labelled.write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.parquet(path)


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row share and churn balance of the train, validation and test splits."""
    labelled = study(spark, source_dir).labelled_activity
    return selection.split_summary(labelled, DEFAULT.train_end, DEFAULT.validation_year)


def expanding_year_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folds validating each tuning year on a model trained on earlier years only."""
    labelled = study(spark, source_dir).labelled_activity
    return selection.expanding_year_folds(labelled.where(F.col("year") <= DEFAULT.validation_year))


def majority_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out scores of always predicting the majority training label."""
    labelled = study(spark, source_dir).labelled_activity
    return selection.majority_baseline(
        labelled.where(F.col("year") <= DEFAULT.validation_year),
        labelled.where(F.col("year") > DEFAULT.validation_year))


def feature_auc_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC AUC of each numeric model feature alone, on the validation year."""
    labelled = study(spark, source_dir).labelled
    numeric = [f for f in MODEL_FEATURES if f != "sex_code"]
    return selection.feature_auc_screen(
        labelled.where(F.col("year") == DEFAULT.validation_year), numeric)


def model_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six model features, year and label per labelled lifter-year, written
    partitioned by year."""
    labelled = study(spark, source_dir).labelled
    path = os.path.join(output_dir(spark, "model_feature_table", source_dir), "features")
    (labelled.select("lifter_name", "year", *MODEL_FEATURES, "churns")
     .write.mode("overwrite").partitionBy("year").parquet(path))
    return spark.read.parquet(path).select(
        "lifter_name", "year", "time_since_last_pb_year_end", "best_goodlift_of_year",
        "improvement_gradient_within_year", "age", "avg_meets_per_year", "sex_code", "churns")


def run_fit_job(spark: SparkSession, source_dir: str, out_dir: str,
                params: models.BoostingParams = models.FINAL_PARAMS,
                spec: StudySpec = DEFAULT) -> dict[str, str]:
    """Fit the final model on years up to the validation year, save it, reload
    it and write its scores for the hold-out years."""
    labelled_path = os.path.join(out_dir, "labelled_panel")
    study(spark, source_dir, spec).labelled.write.mode("overwrite").partitionBy("year").parquet(
        labelled_path)
    labelled = spark.read.parquet(labelled_path)
    train = labelled.where(F.col("year") <= spec.validation_year)
    model = models.fit_classifier(train, MODEL_FEATURES, params)
    model_path = os.path.join(out_dir, "model")
    models.save_model(model, model_path)
    reloaded = models.load_model(model_path)
    test = labelled.where(F.col("year") > spec.validation_year)
    scores_path = os.path.join(out_dir, "holdout_scores")
    (models.score(reloaded, test)
     .select("lifter_name", "year", "churns", "churn_probability", "predicted")
     .write.mode("overwrite").parquet(scores_path))
    return {"labelled_panel": labelled_path, "model": model_path, "holdout_scores": scores_path}


def _source_tables(source_dir: str) -> list[str]:
    return [tables.table_path(source_dir, name) for name in ("meet_entries", "class_rules")]


def job_signature(spark: SparkSession, source_dir: str, settings: str) -> str:
    """What a job's output depends on: source files, library version, study constants, settings."""
    return ":".join([source_signature(spark, _source_tables(source_dir)), plateau.__version__, settings,
                     repr(DEFAULT)])


def _current_outputs(spark: SparkSession, source_dir: str, job: str, run, rerun: bool,
                     names: tuple[str, ...], settings: str = "") -> dict[str, str]:
    """Outputs of ``job`` for ``source_dir``, rebuilt by ``run(out_dir)`` unless a
    previous run used the same, unchanged source files and settings. Each run
    writes a folder of its own and is published when finished, so jobs may run
    at the same time and an interrupted run is never taken for a finished one."""
    folder, current = job_dir(spark, job, source_dir), job_signature(spark, source_dir, settings)
    out = None if rerun else published_run(spark, folder, current)
    if out:
        return {name: os.path.join(out, name) for name in names}
    out = new_run(folder)
    paths = run(out)
    publish_run(spark, out, current)
    return paths


def final_model_outputs(spark: SparkSession, source_dir: str, refit: bool = False) -> dict[str, str]:
    """Outputs of the final-model fit for ``source_dir``: reused when a previous
    fit was made from the same, unchanged source files, refitted otherwise."""
    return _current_outputs(spark, source_dir, "fit_churn_model",
                            lambda out: run_fit_job(spark, source_dir, out), refit,
                            ("labelled_panel", "model", "holdout_scores"),
                            repr((models.FINAL_PARAMS, MODEL_FEATURES)))


def fit_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the final churn classifier, save it, and return its hold-out scores."""
    paths = final_model_outputs(spark, source_dir, refit=True)
    return spark.read.parquet(paths["holdout_scores"])


def holdout_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final model metrics on the hold-out years beside the majority baseline.

    Uses the fit of :func:`fit_churn_model` when it is current for these
    source files, and fits it otherwise.
    """
    paths = final_model_outputs(spark, source_dir)
    scores = spark.read.parquet(paths["holdout_scores"])
    labelled = spark.read.parquet(paths["labelled_panel"])
    metrics = selection.classification_metrics(scores, "churns", "predicted")
    auc = selection.roc_auc(scores, "churns", "churn_probability").select("roc_auc").scalar()
    baseline = selection.majority_baseline(
        labelled.where(F.col("year") <= DEFAULT.validation_year), scores).select("accuracy").scalar()
    wide = metrics.select("accuracy", "precision", "recall", "f1",
                          auc.alias("roc_auc"), baseline.alias("baseline_accuracy"))
    wide = wide.withColumn("gain_points", 100.0 * (F.col("accuracy") - F.col("baseline_accuracy")))
    names = ["accuracy", "precision", "recall", "f1", "roc_auc", "baseline_accuracy", "gain_points"]
    return wide.unpivot([], names, "metric", "value")


def latest_year_features(spark: SparkSession, source_dir: str,
                         spec: StudySpec = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lifter-years of the latest year (outcome unknown) with the model features and ``extra`` columns."""
    s = study(spark, source_dir, spec)
    latest = s.panel.agg(F.max("year")).scalar()
    return s.panel.where(F.col("year") == latest).select("lifter_name", "year", *MODEL_FEATURES, *extra)


def score_latest_year_lifters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the latest year's lifters with the saved model and write the scores.

    The model saved by the fitting job is loaded; it is fitted only when no
    model current for these source files exists.
    """
    model = models.load_model(final_model_outputs(spark, source_dir)["model"])
    scores = models.score(model, latest_year_features(spark, source_dir)).select(
        "lifter_name", "year", "churn_probability", "predicted")
    path = os.path.join(output_dir(spark, "score_latest_year_lifters", source_dir), "scores")
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _selection_inputs(spark: SparkSession, source_dir: str, job: str):
    labelled = stored_labelled_panel(spark, source_dir, job)
    panel = imputed_panel(labelled)
    train = panel.where(F.col("year") <= DEFAULT.train_end)
    valid = panel.where(F.col("year") == DEFAULT.validation_year)
    return labelled, train, valid


def selection_outputs(spark: SparkSession, source_dir: str, rerun: bool = False) -> dict[str, str]:
    """Tables of the feature-selection job for ``source_dir`` (importance,
    feature curve, selected features), reused while the source is unchanged."""
    return _current_outputs(spark, source_dir, "feature_selection_job",
                            lambda out: run_selection_job(spark, source_dir, out), rerun,
                            ("importance", "feature_curve", "selected_features"),
                            repr((models.BoostingParams(), absolute_candidates())))


def run_importance_job(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, str]:
    """Fit on all candidates and write how much each one matters."""
    _, train, valid = _selection_inputs(spark, source_dir, "permutation_importance")
    features = absolute_candidates()
    path = os.path.join(out_dir, "importance")
    selection.permutation_importance(models.fit_classifier(train, features), valid, features).write.mode(
        "overwrite").parquet(path)
    return {"importance": path}


def importance_outputs(spark: SparkSession, source_dir: str, rerun: bool = False) -> dict[str, str]:
    """The importance table for ``source_dir``, reused while the source is unchanged."""
    return _current_outputs(spark, source_dir, "permutation_importance",
                            lambda out: run_importance_job(spark, source_dir, out), rerun, ("importance",),
                            repr((models.BoostingParams(), absolute_candidates())))


def permutation_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fall in validation accuracy when each candidate feature is shuffled."""
    return spark.read.parquet(importance_outputs(spark, source_dir)["importance"])


def select_important_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate features with positive permutation importance, ranked."""
    return selection.rank_important(permutation_importance(spark, source_dir))


def _feature_curve(spark: SparkSession, train: DataFrame, valid: DataFrame,
                   ranked: list[str], chosen: int = 6) -> DataFrame:
    jobs = [(train, valid, ranked[:k]) for k in range(1, len(ranked) + 1)]
    rows = []
    for k, metrics in enumerate(selection.fit_and_evaluate_many(jobs), start=1):
        rows.append((k, ranked[:k], ranked[k - 1], metrics.get("accuracy"),
                     metrics.get("precision"), metrics.get("recall"), metrics.get("f1"),
                     metrics.get("roc_auc"), k == min(chosen, len(ranked))))
    schema = ("k int, features array<string>, added_feature string, accuracy double, "
              "precision double, recall double, f1 double, roc_auc double, chosen boolean")
    return lookup_table(spark, rows, schema)


def incremental_feature_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation metrics refitting on the top 1, 2, ... ranked features."""
    return spark.read.parquet(selection_outputs(spark, source_dir)["feature_curve"])


def compare_feature_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation metrics for all, absolute-only and percentage-only candidates."""
    _, train, valid = _selection_inputs(spark, source_dir, "compare_feature_sets")
    variants = {
        "all": all_candidates(),
        "absolute": absolute_candidates(),
        "percentage": [c for c in all_candidates() if c not in ABSOLUTE_FEATURES],
    }
    results = selection.fit_and_evaluate_many(
        [(train, valid, feats) for feats in variants.values()])
    rows = [(name, len(feats), m.get("accuracy"), m.get("precision"), m.get("recall"),
             m.get("f1"), m.get("roc_auc"))
            for (name, feats), m in zip(variants.items(), results)]
    return lookup_table(spark, rows, "variant string, feature_count int, accuracy double, "
                                       "precision double, recall double, f1 double, roc_auc double")


def compare_training_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation metrics with and without the disrupted years 2020-2021 in training."""
    labelled = stored_labelled_panel(spark, source_dir, "compare_training_periods")
    train = labelled.where(F.col("year") <= DEFAULT.train_end)
    valid = labelled.where(F.col("year") == DEFAULT.validation_year)
    variants = {"all_years": train,
                "without_2020_2021": train.where(~F.col("year").isin(2020, 2021))}
    results = selection.fit_and_evaluate_many(
        [(rows_df, valid, MODEL_FEATURES) for rows_df in variants.values()])
    rows = [(name, rows_df.count(), m.get("accuracy"), m.get("precision"), m.get("recall"),
             m.get("f1"), m.get("roc_auc"))
            for (name, rows_df), m in zip(variants.items(), results)]
    return lookup_table(spark, rows, "variant string, train_rows bigint, accuracy double, "
                                       "precision double, recall double, f1 double, roc_auc double")


def run_selection_job(spark: SparkSession, source_dir: str, out_dir: str,
                      chosen: int = 6) -> dict[str, str]:
    """Rank candidates by permutation importance, keep the positive ones, trace
    the feature-count curve and write the final feature list."""
    _, train, valid = _selection_inputs(spark, source_dir, "feature_selection_job")
    features = absolute_candidates()
    model = models.fit_classifier(train, features)
    importance_path = os.path.join(out_dir, "importance")
    selection.permutation_importance(model, valid, features).write.mode("overwrite").parquet(
        importance_path)
    ranked_df = selection.rank_important(spark.read.parquet(importance_path))
    ranked = [r["feature"] for r in ranked_df.orderBy("rank").collect()]
    curve_path = os.path.join(out_dir, "feature_curve")
    _feature_curve(spark, train, valid, ranked, chosen).write.mode("overwrite").parquet(curve_path)
    final_path = os.path.join(out_dir, "selected_features")
    (spark.read.parquet(curve_path).where("chosen")
     .select(F.posexplode("features").alias("position", "feature"))
     .write.mode("overwrite").parquet(final_path))
    return {"importance": importance_path, "feature_curve": curve_path,
            "selected_features": final_path}


def feature_selection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole selection job; returns the feature-count curve with the chosen row."""
    paths = selection_outputs(spark, source_dir, rerun=True)
    return spark.read.parquet(paths["feature_curve"])


def run_pace_job(spark: SparkSession, source_dir: str, out_dir: str, spec: StudySpec = DEFAULT) -> dict[str, str]:
    """Write the labelled panel with the pace of personal bests, and how much the
    pace columns matter beside the other candidates of the churn model."""
    s = study(spark, source_dir, spec)
    pace = pace_so_far(personal_best_pace(s.events, spec), spec.last_year)
    paths = {name: os.path.join(out_dir, name) for name in ("panel", "importance")}
    (s.labelled.select(*PANEL_COLUMNS).join(pace, ["lifter_name", "year"], "left")
     .write.partitionBy("year").parquet(paths["panel"]))
    candidates = imputed_panel(spark.read.parquet(paths["panel"]), spec, PACE_COLUMNS)
    features = [*absolute_candidates(), *PACE_COLUMNS]
    train = candidates.where(F.col("year") <= spec.train_end)
    valid = candidates.where(F.col("year") == spec.validation_year)
    selection.permutation_importance(models.fit_classifier(train, features), valid, features).write.parquet(
        paths["importance"])
    return paths


def pace_features_in_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each lifter has set personal bests so far, added to the churn panel
    and tried as candidates for the churn model."""
    paths = run_pace_job(spark, source_dir, output_dir(spark, "pace_features_in_panel", source_dir))
    return spark.read.parquet(paths["panel"]).select("lifter_name", "year", *PACE_COLUMNS, "churns")
