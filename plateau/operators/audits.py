"""Audits of the entry history: participation, class structure, records, types.

None of these remove rows; they are the tables a person reads to decide the
cleaning rules (which classes were valid when, which totals look implausible,
which raw columns mix kinds of value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateau.functions import is_numeric_text
from plateau.operators.cleaning import full_power, in_study_years, valid_for_era
from plateau.sources.lookups import checked_broadcast
from plateau.spec import DEFAULT, StudySpec

# Raw text columns checked for mixed kinds of value.
RAW_TEXT_COLUMNS = (
    "lifter_name", "meet_date", "sex", "meet_name", "federation", "division",
    "weight_class_kg", "equipment", "event_type", "sanctioned",
)


def participation_by_year(history: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """Full-power entries per sex and year, all years and classes."""
    return (full_power(history, spec).groupBy("sex", "year")
            .agg(F.count(F.lit(1)).alias("entries")))


def class_share_by_year(history: DataFrame, sex: str = "F", spec: StudySpec = DEFAULT) -> DataFrame:
    """Share (percent) of one sex's yearly full-power entries in each class."""
    rows = in_study_years(full_power(history, spec), spec).where(F.col("sex") == sex)
    counts = rows.groupBy("weight_class_kg", "year").agg(F.count(F.lit(1)).alias("entries"))
    per_year = Window.partitionBy("year")
    return counts.withColumn(
        "share", 100.0 * F.col("entries") / F.sum("entries").over(per_year))


def current_class_share_by_year(history: DataFrame, records: DataFrame,
                                spec: StudySpec = DEFAULT) -> DataFrame:
    """Percent of each sex's yearly full-power entries in a current class.

    Current classes are those of the record table for the same sex.
    """
    current = checked_broadcast(
        records.select("sex", "weight_class_kg").distinct().withColumn("current", F.lit(True)))
    rows = full_power(history, spec).where(F.col("sex").isin("F", "M"))
    flagged = rows.join(current, ["sex", "weight_class_kg"], "left")
    return (flagged.groupBy("sex", "year")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("current").isNotNull()).alias("current_entries"))
            .withColumn("pct_current", 100.0 * F.col("current_entries") / F.col("entries")))


def retired_class_peak_share(history: DataFrame, records: DataFrame, sex: str = "F",
                             years: tuple[int, int] = (2015, 2020),
                             spec: StudySpec = DEFAULT) -> DataFrame:
    """For each class not in current use, its year of highest share in ``years``.

    The earliest year wins ties.
    """
    shares = class_share_by_year(history, sex, spec).where(F.col("year").between(*years))
    current = records.where(F.col("sex") == sex).select("weight_class_kg")
    retired = shares.join(checked_broadcast(current), "weight_class_kg", "left_anti")
    best = F.min_by(F.struct("year", "entries", "share"),
                    F.struct(-F.col("share"), F.col("year")))
    return (retired.groupBy("weight_class_kg").agg(best.alias("peak"))
            .select("weight_class_kg", "peak.year", "peak.entries", "peak.share"))


def class_share_shift(history: DataFrame, records: DataFrame, before: int = 2020,
                      after: int = 2021, extra_classes: Sequence[str] = ("72",),
                      sex: str = "F", spec: StudySpec = DEFAULT) -> DataFrame:
    """Shares of candidate classes in two years side by side, and their change.

    Candidates are the current classes plus ``extra_classes``. A missing year
    stays NULL (no zero fill), and so does the change.
    """
    shares = class_share_by_year(history, sex, spec).where(F.col("year").isin(before, after))
    spark = history.sparkSession
    extra = spark.createDataFrame([(c,) for c in extra_classes], "weight_class_kg string")
    candidates = (records.where(F.col("sex") == sex).select("weight_class_kg")
                  .unionByName(extra).distinct())
    pivoted = (shares.join(checked_broadcast(candidates), "weight_class_kg", "left_semi")
               .groupBy("weight_class_kg").pivot("year", [before, after])
               .agg(F.max("share")))
    b, a = f"share_{before}", f"share_{after}"
    return (pivoted.withColumnsRenamed({str(before): b, str(after): a})
            .withColumn("change", F.col(a) - F.col(b)))


def period_coverage(history: DataFrame, sex: str = "F", spec: StudySpec = DEFAULT) -> DataFrame:
    """Percent of one sex's full-power entries that fall in the study years."""
    rows = full_power(history, spec).where(F.col("sex") == sex)
    in_period = F.col("year").between(spec.first_year, spec.last_year)
    return (rows.agg(F.count(F.lit(1)).alias("entries"),
                     F.count_if(in_period).alias("in_period"))
            .withColumn("pct_in_period", 100.0 * F.col("in_period") / F.col("entries")))


def era_class_violations(history: DataFrame, rules: DataFrame,
                         spec: StudySpec = DEFAULT) -> DataFrame:
    """Women's and men's full-power entries of the study years in a class not
    valid in their year."""
    rows = in_study_years(full_power(history, spec), spec).where(F.col("sex").isin("F", "M"))
    return (valid_for_era(rows, rules, "left_anti")
            .select("entry_id", "sex", "year", "weight_class_kg"))


def mixed_sex_class_domain(history: DataFrame, rules: DataFrame,
                           spec: StudySpec = DEFAULT) -> DataFrame:
    """Classes accepted for mixed-sex entries, with how many such entries use each.

    A class is accepted when a women's or men's entry used it in a year its
    rule covers. Entries are counted per sex, class and year first, so the
    history is read once and only the counts meet the rules.
    """
    counts = (in_study_years(full_power(history, spec), spec)
              .where(F.col("sex").isin("F", "M", "Mx"))
              .groupBy("sex", "weight_class_kg", "year").agg(F.count(F.lit(1)).alias("n")))
    r = checked_broadcast(rules.select(F.col("sex").alias("rule_sex"), F.col("weight_class_kg").alias("rule_class"),
                                       "from_year", "to_year"))
    matched = counts.join(r, F.col("sex").isin("F", "M") & (F.col("sex") == F.col("rule_sex"))
                          & (F.col("weight_class_kg") == F.col("rule_class"))
                          & F.col("year").between(F.col("from_year"), F.col("to_year")), "left")
    return (matched.groupBy("weight_class_kg").agg(
        F.coalesce(F.sum(F.when(F.col("sex") == "Mx", F.col("n"))), F.lit(0)).alias("mx_entries"),
        F.bool_or(F.col("rule_sex").isNotNull()).alias("accepted"))
        .where("accepted").drop("accepted"))


def shared_names(history: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Names that probably stand for several people, with the signs of it.

    The name is the only key of a lifter. Signs are women's and men's rows
    under one name, several meets on one day, and ages that imply birth years
    more than two years apart. Rows are first summed up per name and day, so a
    name with very many entries is spread over its days.
    """
    birth_year = F.when((F.col("age") > 0) & ~F.isnan("age"), F.col("year") - F.col("age"))
    days = history.groupBy("lifter_name", "meet_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("meet_name").alias("meets"),
        F.coalesce(F.bool_or(F.col("sex") == "F"), F.lit(False)).alias("women"),
        F.coalesce(F.bool_or(F.col("sex") == "M"), F.lit(False)).alias("men"),
        F.min(birth_year).alias("born_from"), F.max(birth_year).alias("born_to"))
    names = days.groupBy("lifter_name").agg(
        F.sum("n").alias("entries"), (F.bool_or("women") & F.bool_or("men")).alias("both_sexes"),
        F.max("meets").cast("int").alias("max_meets_one_day"),
        (F.max("born_to") - F.min("born_from")).alias("birth_year_span"))
    signs = names.where("both_sexes OR max_meets_one_day > 1 OR birth_year_span > 2")
    years = cleaned.groupBy("lifter_name").agg(F.count_distinct("year").cast("int").alias("panel_years"))
    return signs.join(years, "lifter_name", "left").withColumn(
        "panel_years", F.coalesce("panel_years", F.lit(0)))


def record_exceedances(history: DataFrame, records: DataFrame,
                       spec: StudySpec = DEFAULT) -> DataFrame:
    """Full-power entries whose total is strictly above the record for their
    sex and class. Entries with no record or no total are not reported."""
    r = checked_broadcast(records.select("sex", "weight_class_kg", "record_total_kg"))
    joined = full_power(history, spec).join(r, ["sex", "weight_class_kg"], "inner")
    return (joined.where(F.col("total_kg") > F.col("record_total_kg"))
            .select("entry_id", "lifter_name", "year", "sex", "weight_class_kg",
                    "total_kg", "record_total_kg"))


def raw_type_audit(raw: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """Per raw text column: counts of NULL, numeric-looking and other text.

    ``mixed`` is true when text occurs beside NULLs or numbers; ``missing_only``
    when NULLs alone cause the mix. One pass computes every count.
    """
    aggs = []
    for c in columns:
        numeric = is_numeric_text(c)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                 F.count_if(numeric).alias(f"{c}__numeric"),
                 F.count_if(F.col(c).isNotNull() & ~numeric).alias(f"{c}__text")]
    wide = raw.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__null").alias("null_count"),
                 F.col(f"{c}__numeric").alias("numeric_count"),
                 F.col(f"{c}__text").alias("text_count"))
        for c in columns]))
    long = wide.select(stacked.alias("r")).select("r.*")
    mixed = (F.col("text_count") > 0) & ((F.col("null_count") + F.col("numeric_count")) > 0)
    return (long.withColumn("mixed", mixed)
            .withColumn("missing_only", mixed & (F.col("numeric_count") == 0)))


def distinct_count(raw: DataFrame, column: str, approximate: bool = False,
                   rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL values of a column, exact or by HyperLogLog++.

    The exact form also reports the row count and the NULL count.
    """
    if approximate:
        return raw.agg(F.approx_count_distinct(column, rsd).alias(f"approx_distinct_{column}s"))
    return raw.agg(F.count_distinct(column).alias(f"distinct_{column}s"),
                   F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col(column).isNull()).alias(f"null_{column}s"))
