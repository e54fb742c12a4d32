"""Cleaning: raw export rows to the entry history and the cleaned full-power entries.

``history`` keeps every event type and year: it supplies first competition
dates and pre-cutoff personal bests. ``cleaned`` is the subset the churn panel
is built from: full-power entries of the study years in a weight class that
was valid in their year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateau.functions import normalize_text, parse_strict_date
from plateau.sources.lookups import checked_broadcast
from plateau.spec import BEST_OF_THREE, DEDUP_KEY, DEFAULT, HISTORY_COLUMNS, StudySpec

NORMALISED_TEXT = ("lifter_name", "meet_name", "federation", "equipment")


def with_parsed_date(raw: DataFrame) -> DataFrame:
    """Add ``parsed_date``: the meet date, or NULL when it is not a real date."""
    return raw.withColumn("parsed_date", parse_strict_date("meet_date"))


def quarantined_dates(raw: DataFrame) -> DataFrame:
    """Raw rows whose meet date is missing or unreadable: ``entry_id, meet_date``."""
    return (with_parsed_date(raw)
            .where(F.col("parsed_date").isNull())
            .select("entry_id", "meet_date"))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows set aside by cleaning: no name, or a missing or unreadable date."""
    parsed = with_parsed_date(raw)
    reason = (F.when(F.col("lifter_name").isNull(), F.lit("missing_name"))
              .when(F.col("parsed_date").isNull(), F.lit("unreadable_date")))
    return (parsed.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .drop("parsed_date"))


def history_candidates(raw: DataFrame, spec: StudySpec = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows that pass the history rules before deduplication, with the ``extra`` columns of ``raw``.

    A name and a real date are required; names, meet titles, federations and
    equipment are normalised; raw equipment, a present class and a sanction
    flag other than exactly ``No`` are kept (NULL and ``no`` stay). The weight
    class is left as given, padding included.
    """
    parsed = with_parsed_date(raw).where(
        F.col("lifter_name").isNotNull() & F.col("parsed_date").isNotNull())
    normalised = parsed.withColumns({c: normalize_text(c) for c in NORMALISED_TEXT})
    kept = normalised.where(
        (F.col("equipment") == spec.equipment)
        & F.col("weight_class_kg").isNotNull()
        & ~F.col("sanctioned").eqNullSafe(spec.unsanctioned))
    return (kept.withColumn("meet_date", F.col("parsed_date"))
            .withColumn("year", F.year("meet_date"))
            .select(*HISTORY_COLUMNS, *extra))


def dedup_lowest_id(candidates: DataFrame, key=DEDUP_KEY) -> DataFrame:
    """Keep the lowest ``entry_id`` among rows equal on ``key`` (NULLs equal).

    The survivors' ids come from a hash aggregate over the key columns alone:
    partial aggregation collapses a large group of copies before the shuffle,
    and only narrow rows travel. The full rows then meet those ids in a semi
    join on the unique ``entry_id``, a key without skew.
    """
    survivors = candidates.groupBy(*key).agg(F.min("entry_id").alias("entry_id"))
    return candidates.join(survivors.select("entry_id"), "entry_id", "left_semi")


def entry_history(raw: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """Deduplicated raw-equipment entries with a valid date and a class."""
    return dedup_lowest_id(history_candidates(raw, spec))


def duplicate_entries(raw: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """Rows that deduplication removes, with the surviving ``kept_entry_id``.

    Only groups with copies are joined back, on a null-safe key.
    """
    cand = history_candidates(raw, spec).select("entry_id", *DEDUP_KEY)
    groups = (cand.groupBy(*DEDUP_KEY)
              .agg(F.min("entry_id").alias("kept_entry_id"),
                   F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    cond = [cand[k].eqNullSafe(groups[k]) for k in DEDUP_KEY]
    joined = cand.join(groups, cond, "inner")
    return (joined.where(cand["entry_id"] != groups["kept_entry_id"])
            .select(cand["entry_id"], "kept_entry_id", "copies"))


def full_power(history: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """History rows of full-power meets (event type exactly ``SBD``)."""
    return history.where(F.col("event_type") == spec.full_power_event)


def in_study_years(df: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    return df.where(F.col("year").between(spec.first_year, spec.last_year))


def valid_for_era(entries: DataFrame, rules: DataFrame, how: str = "left_semi") -> DataFrame:
    """Entries whose (sex, class) had a rule covering their year.

    ``how='left_anti'`` gives the violations instead. Classes are compared
    exactly, padding and case included. The rules are a fixed-size lookup and
    are broadcast after a size check.
    """
    r = checked_broadcast(rules.select("sex", "weight_class_kg", "from_year", "to_year"))
    cond = ((entries["sex"] == r["sex"])
            & (entries["weight_class_kg"] == r["weight_class_kg"])
            & entries["year"].between(r["from_year"], r["to_year"]))
    return entries.join(r, cond, how)


def clean_entries(history: DataFrame, rules: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """Full-power entries of the study years in a class valid for their year.

    Women's and men's rows must match a class rule for their year. Mixed-sex
    rows are kept when their class is used by a kept women's or men's row of
    any year; that domain is a subset of the rule classes, so its size is
    bounded by the rules table and it is broadcast.
    """
    fp = in_study_years(full_power(history, spec), spec)
    binary = valid_for_era(fp.where(F.col("sex").isin("F", "M")), rules)
    domain = binary.select("weight_class_kg").distinct()
    mixed = fp.where(F.col("sex") == "Mx").join(F.broadcast(domain), "weight_class_kg", "left_semi")
    return binary.unionByName(mixed.select(*binary.columns))


# Totals that differ from the sum of the lifts by no more than this are rounding.
TOTAL_TOLERANCE_KG = 0.5


def corrected_totals(cleaned: DataFrame) -> DataFrame:
    """Add ``total_is_wrong``, ``corrected_total_kg`` and ``corrected_goodlift``.

    The true total is the sum of the best lifts, or NULL after a failed lift (0
    or less). With a lift unrecorded and none failed it is unknown, and the
    entry is left alone. Points follow the total in proportion.
    """
    lifts = [F.col(c) for c in BEST_OF_THREE.values()]
    total, points = F.col("total_kg"), F.col("goodlift")
    failed = F.coalesce(F.least(*lifts) <= 0, F.lit(False))
    true_total = F.when(~failed, sum(lifts[1:], lifts[0]))
    differs = F.coalesce(F.abs(total - true_total) > TOTAL_TOLERANCE_KG, total.isNull() != true_total.isNull())
    wrong = (failed | true_total.isNotNull()) & differs
    scaled = (F.when(true_total.isNull(), None).when(total.isNull() | (total == 0), points)
              .otherwise(points * true_total / total))
    return cleaned.withColumns({"total_is_wrong": wrong,
                                "corrected_total_kg": F.when(wrong, true_total).otherwise(total),
                                "corrected_goodlift": F.when(wrong, scaled).otherwise(points)})
