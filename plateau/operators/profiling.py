"""Profiles of the labelled panel: churn rates by group and band, histograms
with empty bins, and missing-value reports.

All are aggregates over the panel; the few scalars they need (a maximum, a
cap) are scalar subqueries, so nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateau.functions import bands_right_closed, clip_upper


def rate_by(df: DataFrame, keys: Sequence[str], label: str = "churns") -> DataFrame:
    """Rows and mean label per group; rows with a NULL key are left out."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                      F.avg(label).alias("churn_rate"))


def rate_by_unit_band(df: DataFrame, col: str, cap: float = 10, label: str = "churns") -> DataFrame:
    """Mean label by unit band of ``col``: band 1 is [1, 2], band k > 1 is (k, k+1].

    The top band is ``m = floor(min(max, cap)) + 1`` and values above ``m``
    become ``m``; values below 1 are left out.
    """
    top = F.floor(F.least(df.agg(F.max(col)).scalar(), F.lit(float(cap)))) + 1
    x = F.col(col)
    clipped = F.when(x > top, top).otherwise(x)
    banded = (df.where(x >= 1)
              .withColumn("band", F.greatest(F.ceil(clipped) - 1, F.lit(1)).cast("int")))
    return rate_by(banded, ["band"], label)


def rate_by_bands(df: DataFrame, value: Column, edges: Sequence[float],
                  label: str = "churns") -> DataFrame:
    """Mean label by right-closed band of ``value``; the last band is open.

    Values at or below the first edge fall in no band and are left out, as are
    empty bands.
    """
    banded = df.withColumn("_band", bands_right_closed(value, edges)).where(F.col("_band").isNotNull())
    lowers = F.array(*[F.lit(int(e)) for e in edges])
    uppers = F.array(*[F.lit(int(e)) for e in edges[1:]], F.lit(None).cast("int"))
    rates = banded.groupBy("_band").agg(F.count(F.lit(1)).alias("rows"), F.avg(label).alias("churn_rate"))
    return rates.select(F.element_at(lowers, F.col("_band") + 1).alias("band_lower"),
                        F.element_at(uppers, F.col("_band") + 1).alias("band_upper"),
                        "rows", "churn_rate")


def integer_histogram(values: DataFrame, col: str, name: str) -> DataFrame:
    """Rows per integer value from 1 to the maximum, empty values included.

    The bin range comes from ``sequence(1, max)`` over the aggregate, which
    has one row per bin; bins are left-joined to the counts.
    """
    counts = values.where(F.col(col) >= 1).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    top = values.agg(F.max(col).alias("top"))
    bins = top.select(F.explode(F.sequence(F.lit(1), F.col("top").cast("int"))).alias(name))
    return (bins.join(counts.withColumnRenamed(col, name), name, "left")
            .select(F.col(name).cast("int"), F.coalesce("rows", F.lit(0)).alias("rows")))


def clipped_histogram(df: DataFrame, col: str, cap: float = 10, name: str = "bin") -> DataFrame:
    """Rows per left-closed unit bin of ``col`` clipped at ``cap``; values below 1 drop out."""
    binned = (df.where(F.col(col) >= 1)
              .select(F.floor(clip_upper(col, cap)).cast("int").alias(name)))
    return integer_histogram(binned, name, name)


def missing_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing count and percent (two decimals) of each column with gaps.

    One aggregate computes every count; the wide row is then unpivoted.
    """
    columns = list(columns or df.columns)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot("_rows", columns, "column_name", "missing")
    return (long.where(F.col("missing") > 0)
            .select("column_name", "missing",
                    F.bround(100.0 * F.col("missing") / F.col("_rows"), 2).alias("percent")))


def missing_by_label(df: DataFrame, features: Sequence[str], period: str = "year",
                     label: str = "churns") -> DataFrame:
    """Per period and feature, percent missing among label 0 and label 1 rows."""
    long = df.select(period, label, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).isNull().alias("missing")) for f in features
    ])).alias("m")).select(period, label, "m.*")
    def pct(value: int) -> Column:
        return 100.0 * F.avg(F.when(F.col(label) == value, F.col("missing").cast("int")))

    return (long.groupBy(period, "feature")
            .agg(pct(0).alias("pct_missing_retained"), pct(1).alias("pct_missing_churned"))
            .withColumn("difference", F.col("pct_missing_churned") - F.col("pct_missing_retained")))


def cohort_retention(active: DataFrame, entity: str = "lifter_name") -> DataFrame:
    """Retention curve per cohort: for lifters whose first active year is
    ``cohort_year``, the share active again ``years_after`` years later.

    ``active`` has one row per (entity, year) with activity. Each entity's
    first year comes from an aggregate, so no window sees a whole entity.
    """
    first = active.groupBy(entity).agg(F.min("year").alias("cohort_year"))
    offsets = (active.join(first, entity, "inner")
               .select("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_after")))
    counts = offsets.groupBy("cohort_year", "years_after").agg(
        F.count(F.lit(1)).alias("active"))
    sizes = counts.where(F.col("years_after") == 0).select(
        "cohort_year", F.col("active").alias("cohort_size"))
    return (counts.join(sizes, "cohort_year", "inner")
            .withColumn("retention", F.col("active") / F.col("cohort_size"))
            .select("cohort_year", "years_after", "cohort_size", "active", "retention"))
