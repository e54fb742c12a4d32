"""The yearly refresh: from a new export to churn scores for this year's lifters.

Steps, each writing its tables under one output folder:

1. check that the record lookup has one row per sex and class;
2. run the cleaning job (quarantine, entry history, cleaned entries) and
   write the record-exceedance audit;
3. build the labelled panel from the written history;
4. load the churn model saved for the same source files and settings, or fit one
   on every labelled year when there is none yet (or when a refit is asked for)
   and save it;
5. score the lifters of the latest year, whose outcome is not known yet, and
   write the scores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.operators import audits
from plateau.operators import model as models
from plateau.plans.cleaning import _records, run_cleaning_job
from plateau.plans.modelling import MODEL_FEATURES, job_signature
from plateau.plans.panel import Study
from plateau.session import job_dir, new_run, publish_run, published_run
from plateau.spec import DEFAULT, StudySpec


def run_annual_refresh(spark: SparkSession, source_dir: str, out_dir: str, refit: bool = False,
                       params: models.BoostingParams = models.FINAL_PARAMS,
                       spec: StudySpec = DEFAULT) -> dict[str, str]:
    """Run all steps into a new run folder under ``out_dir`` and return the tables' paths."""
    models_dir, out_dir = os.path.join(out_dir, "models"), new_run(out_dir)
    records = _records(spark, source_dir)
    paths = run_cleaning_job(spark, source_dir, os.path.join(out_dir, "cleaning"), spec)
    history = spark.read.parquet(paths["entry_history"])
    paths["record_exceedances"] = os.path.join(out_dir, "record_exceedances")
    (audits.record_exceedances(history, records, spec).write.mode("overwrite")
     .parquet(paths["record_exceedances"]))

    study = Study(spark, source_dir, spec, history=history)
    paths["labelled_panel"] = os.path.join(out_dir, "labelled_panel")
    study.labelled.write.mode("overwrite").partitionBy("year").parquet(paths["labelled_panel"])
    labelled = spark.read.parquet(paths["labelled_panel"])

    made_from = job_signature(spark, source_dir, repr((params, MODEL_FEATURES, spec)))
    model_path = None if refit else published_run(spark, models_dir, made_from)
    if model_path is None:
        model_path = new_run(models_dir)
        models.save_model(models.fit_classifier(labelled, MODEL_FEATURES, params), model_path)
        publish_run(spark, model_path, made_from)
    paths["model"] = model_path
    model = models.load_model(model_path)

    latest = study.panel.agg(F.max("year")).scalar()
    current = study.panel.where(F.col("year") == latest).select(
        "lifter_name", "year", *MODEL_FEATURES)
    paths["scores"] = os.path.join(out_dir, "scores")
    (models.score(model, current).select("lifter_name", "year", "churn_probability", "predicted")
     .write.mode("overwrite").parquet(paths["scores"]))
    return paths


def annual_retention_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly entry point; returns the latest year's churn scores it wrote."""
    paths = run_annual_refresh(spark, source_dir,
                               job_dir(spark, "annual_retention_refresh", source_dir))
    return spark.read.parquet(paths["scores"])
