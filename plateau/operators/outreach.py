"""Turning churn scores into retention offers: whom to contact, and how many."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateau.operators.sequence import ranked


def profit_curve(scores: DataFrame, contact_cost: float = 10.0, value_kept: float = 100.0,
                 share_kept: float = 0.2) -> DataFrame:
    """Profit of contacting the 0, 1, ... 100 percent of rows most at risk.

    ``scores`` has ``lifter_name``, ``year``, ``churns`` and ``churn_probability``.
    Of the churners contacted, ``share_kept`` stay and are worth ``value_kept``
    each. ``best`` marks the highest profit, the fewest contacts on a tie.
    """
    total = scores.agg(F.count(F.lit(1))).scalar()
    rows = ranked(scores.select("lifter_name", "year", "churns", "churn_probability"),
                  [F.desc("churn_probability"), F.asc("lifter_name"), F.asc("year")])
    # The first percentage whose contacts, rounded up, include the row.
    reached = rows.groupBy((F.expr("100 * (position - 1)").cast("long") / total).cast("long").alias("_pct")).agg(
        F.sum("churns").alias("_churners"))
    so_far = Window.orderBy("contacted_pct")
    curve = (scores.sparkSession.range(101).select(F.col("id").cast("int").alias("contacted_pct"))
             .join(reached.withColumn("_pct", F.col("_pct") + 1), F.col("contacted_pct") == F.col("_pct"), "left")
             .select("contacted_pct", F.ceil(F.col("contacted_pct") * total / 100).cast("long").alias("contacted"),
                     F.coalesce(F.sum("_churners").over(so_far), F.lit(0)).cast("long").alias("churners_reached")))
    curve = curve.withColumn("profit", value_kept * share_kept * F.col("churners_reached") - contact_cost * F.col("contacted"))
    best = F.min_by("contacted_pct", F.struct(-F.col("profit"), F.col("contacted_pct"))).over(Window.partitionBy())
    return curve.withColumn("best", F.col("contacted_pct") == best)


def outreach_lists(scores: DataFrame) -> DataFrame:
    """Number the lifters of each federation by ``priority``, those most likely to quit first.

    ``scores`` has one row per lifter with ``federation``, ``lifter_name`` and
    ``churn_probability``; equal probabilities follow the name.
    """
    return ranked(scores, [F.desc("churn_probability"), F.asc("lifter_name")], ["federation"]).select(
        "federation", F.col("position").cast("int").alias("priority"), "lifter_name", "churn_probability")
