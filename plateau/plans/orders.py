"""Annual churn on a second event history: customers and their orders.

The same labelling rule as for lifters applies to any entity with dated
events: an entity active in a year churns when it has no event the next
calendar year, and the latest year, whose outcome is unknown, is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateau.sources import tables


def annual_churn(events: DataFrame, entity: str, date: str) -> DataFrame:
    """Per year below the latest: active entities, churned ones and the rate.

    Events first collapse to distinct (entity, year) rows, so the window that
    finds the next active year sees at most one row per year of an entity.
    """
    active = (events.where(F.col(entity).isNotNull() & F.col(date).isNotNull())
              .select(F.col(entity).alias("entity"), F.year(date).alias("year"))
              .distinct())
    nxt = F.lead("year").over(Window.partitionBy("entity").orderBy("year"))
    labelled = active.withColumn(
        "churns", (~F.coalesce(nxt == F.col("year") + 1, F.lit(False))).cast("int"))
    latest = active.agg(F.max("year")).scalar()
    return (labelled.where(F.col("year") < latest).groupBy("year")
            .agg(F.count(F.lit(1)).alias("active"), F.sum("churns").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("active")))


def order_history_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each year's ordering customers with no order the next year."""
    return annual_churn(tables.orders(spark, source_dir), "o_custkey", "o_orderdate")
