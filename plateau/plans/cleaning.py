"""Cleaning queries and the cleaning job, each reading a folder of source tables.

Every query function takes ``(spark, source_dir)``, where ``source_dir`` holds
``meet_entries.parquet``, ``record_totals.parquet`` and ``class_rules.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.operators import audits, cleaning
from plateau.session import drop_staged, output_dir, stage_table
from plateau.sources import csv, tables
from plateau.sources.lookups import repeated_keys, require_unique_keys
from plateau.spec import DEFAULT, HISTORY_COLUMNS, StudySpec


def load_history(spark: SparkSession, source_dir: str, spec: StudySpec = DEFAULT) -> DataFrame:
    return cleaning.entry_history(tables.meet_entries(spark, source_dir), spec)


def load_cleaned(spark: SparkSession, source_dir: str, spec: StudySpec = DEFAULT) -> DataFrame:
    history = load_history(spark, source_dir, spec)
    return cleaning.clean_entries(history, tables.class_rules(spark, source_dir), spec)


def entry_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated raw-equipment entries with a valid date and a class."""
    return load_history(spark, source_dir)


def invalid_date_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw entries whose meet date is missing or not a real calendar date."""
    return cleaning.quarantined_dates(tables.meet_entries(spark, source_dir))


def duplicate_entry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries removed as repeats, each with the entry kept in its place."""
    return cleaning.duplicate_entries(tables.meet_entries(spark, source_dir))


def participation_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-power history entries per sex and year."""
    return audits.participation_by_year(load_history(spark, source_dir))


def class_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of women's full-power entries in each class, per study year."""
    return audits.class_share_by_year(load_history(spark, source_dir), "F")


def current_class_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of each sex's yearly full-power entries in a current class."""
    return audits.current_class_share_by_year(
        load_history(spark, source_dir), _records(spark, source_dir))


def retired_class_peak_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year of highest share, 2015-2020, of each women's class not in current use."""
    return audits.retired_class_peak_share(
        load_history(spark, source_dir), _records(spark, source_dir))


def class_share_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Women's class shares in 2020 and 2021 side by side."""
    return audits.class_share_shift(load_history(spark, source_dir), _records(spark, source_dir))


def female_period_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of women's full-power entries within the study years."""
    return audits.period_coverage(load_history(spark, source_dir), "F")


def era_class_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study-year entries whose class was not valid in their year."""
    return audits.era_class_violations(
        load_history(spark, source_dir), tables.class_rules(spark, source_dir))


def mixed_sex_class_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes accepted for mixed-sex entries and how many use each."""
    return audits.mixed_sex_class_domain(
        load_history(spark, source_dir), tables.class_rules(spark, source_dir))


def shared_name_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names that probably stand for several lifters, whose careers would mix."""
    history = stage_table(load_history(spark, source_dir), "named-history")
    cleaned = cleaning.clean_entries(history, tables.class_rules(spark, source_dir))
    return audits.shared_names(history, cleaned)


def record_exceedances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-power entries above the record total of their sex and class."""
    return audits.record_exceedances(load_history(spark, source_dir), _records(spark, source_dir))


def record_table_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """(sex, class) pairs repeated in the record table; empty when it is clean."""
    return repeated_keys(tables.record_totals(spark, source_dir), ["sex", "weight_class_kg"])


def raw_type_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which raw text columns mix missing, numeric-looking and other values."""
    return audits.raw_type_audit(tables.meet_entries(spark, source_dir))


def division_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact count of distinct raw division labels."""
    return audits.distinct_count(tables.meet_entries(spark, source_dir), "division")


def division_cardinality_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw division labels (1% standard error)."""
    return audits.distinct_count(tables.meet_entries(spark, source_dir), "division",
                                 approximate=True)


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The record table, after checking it has one row per sex and class."""
    records = tables.record_totals(spark, source_dir)
    return require_unique_keys(records, ["sex", "weight_class_kg"], "record_totals")


def run_cleaning_job(spark: SparkSession, source_dir: str, out_dir: str,
                     spec: StudySpec = DEFAULT) -> dict[str, str]:
    """Read the export, write quarantine, entry history and cleaned tables.

    Tables are written with overwrite, so a rerun replaces them. The history is
    written partitioned by year and read back before the cleaned table is
    derived from it, which cuts the lineage and lets the cleaned table prune
    years outside the study.
    """
    raw = tables.meet_entries(spark, source_dir)
    paths = {name: os.path.join(out_dir, name)
             for name in ("quarantine", "entry_history", "cleaned")}
    cleaning.quarantined_rows(raw).write.mode("overwrite").parquet(paths["quarantine"])
    (cleaning.entry_history(raw, spec).write.mode("overwrite")
     .partitionBy("year").parquet(paths["entry_history"]))
    history = spark.read.parquet(paths["entry_history"])
    cleaned = cleaning.clean_entries(history, tables.class_rules(spark, source_dir), spec)
    cleaned.write.mode("overwrite").partitionBy("year").parquet(paths["cleaned"])
    return paths


def run_csv_cleaning_job(spark: SparkSession, entries_path: str, rules: DataFrame, out_dir: str,
                         spec: StudySpec = DEFAULT) -> DataFrame:
    """The cleaning job from a CSV export to CSV tables; returns the cleaned rows.

    Quarantine, entry history and cleaned table are written as headed CSV
    folders, replacing those of an earlier run. CSV cannot tell every text from
    a missing value, so the steps hand rows on as Parquet.
    """
    raw = tables.nan_to_null(csv.read_csv(spark, entries_path, tables.MEET_ENTRIES_SCHEMA),
                             tables.MEET_ENTRIES_SCHEMA)
    csv.write_csv(cleaning.quarantined_rows(raw), os.path.join(out_dir, "quarantine"))
    history = stage_table(cleaning.entry_history(raw, spec), "csv-history")
    csv.write_csv(history, os.path.join(out_dir, "entry_history"))
    cleaned = stage_table(cleaning.clean_entries(history, rules, spec).select(*HISTORY_COLUMNS), "csv-cleaned")
    csv.write_csv(cleaned, os.path.join(out_dir, "cleaned"))
    drop_staged(history)
    return cleaned


def clean_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole cleaning job; returns the cleaned table it wrote."""
    paths = run_cleaning_job(spark, source_dir, output_dir(spark, "clean_entries", source_dir))
    return spark.read.parquet(paths["cleaned"]).select(*HISTORY_COLUMNS)


def total_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct totals that contradict the lifts; returns the entries that were wrong.

    All cleaned entries are written with the right total and points. One
    misplaced decimal point would otherwise block every later personal best.
    """
    checked = stage_table(cleaning.corrected_totals(load_cleaned(spark, source_dir)), "checked-totals")
    path = os.path.join(output_dir(spark, "total_repair", source_dir), "cleaned_entries")
    (checked.withColumns({"total_kg": F.col("corrected_total_kg"), "goodlift": F.col("corrected_goodlift")})
     .select(*HISTORY_COLUMNS).write.parquet(path))
    return checked.where("total_is_wrong").select(
        "entry_id", "lifter_name", "year", "total_kg", "corrected_total_kg", "goodlift", "corrected_goodlift")
