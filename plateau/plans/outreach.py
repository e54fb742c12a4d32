"""Retention offers from the saved churn model: the profit curve and the federations' lists."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.operators import model as models
from plateau.operators import outreach
from plateau.plans.modelling import final_model_outputs, latest_year_features
from plateau.session import output_dir


def retention_profit_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit on the hold-out years by the share of lifters contacted, most at risk first."""
    return outreach.profit_curve(spark.read.parquet(final_model_outputs(spark, source_dir)["holdout_scores"]))


def federation_outreach_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the latest year's lifters with the saved model and write one list per federation.

    The lists lie in a folder each, named by federation; returned are all of them.
    """
    model = models.load_model(final_model_outputs(spark, source_dir)["model"])
    scores = models.score(model, latest_year_features(spark, source_dir, extra=("primary_federation",)))
    lists = outreach.outreach_lists(scores.select(
        F.col("primary_federation").alias("federation"), "lifter_name", "churn_probability"))
    path = os.path.join(output_dir(spark, "federation_outreach_lists", source_dir), "lists")
    lists.withColumn("list", F.col("federation")).write.partitionBy("list").parquet(path)
    return spark.read.parquet(path).select(*lists.columns)
