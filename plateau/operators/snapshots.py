"""The entry history as it stood at each year's end, from one pass over the export.

Entries reach the export late, some of them years after their meet. What a
yearly prediction could have known is the *snapshot* of that year: the rows
loaded by its end. Cleaning the export once per year would read it as often as
there are years, so here every row is cleaned once and carries the span of
snapshots that show it: ``shown_from`` up to, not including, ``shown_until``.

Most lifters have no late rows, and one run over their meets gives the features
of all years. The others get a copy of their meets for each stretch of
snapshots that agree about them (:func:`careers`), and the panel's functions
treat every copy as a lifter of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateau.operators import cleaning, panel
from plateau.session import stage_table
from plateau.spec import DEDUP_KEY, DEFAULT, StudySpec

# The year in which a span ends that has not ended yet.
OPEN = 9999
SPAN = ("shown_from", "shown_until")


def history_over_time(raw: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """Rows of the entry history of any snapshot, with their span.

    Of repeated entries the lowest id loaded so far is shown, so a row's span
    ends when a copy with a lower id is loaded. Copies are reduced to one per
    load year before they are compared.
    """
    rows = cleaning.history_candidates(raw.withColumn("shown_from", F.year("loaded_at")), spec, ("shown_from",))
    lowest = rows.groupBy(*DEDUP_KEY, "shown_from").agg(F.min("entry_id").alias("entry_id"))
    by_load = Window.partitionBy(*DEDUP_KEY).orderBy("shown_from")
    shown_before = F.min("entry_id").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    shown = (lowest.withColumn("_before", shown_before)
             .where(F.col("_before").isNull() | (F.col("entry_id") < F.col("_before"))))
    spans = shown.select("entry_id", F.coalesce(F.lead("shown_from").over(by_load), F.lit(OPEN)).alias("shown_until"))
    return rows.join(spans, "entry_id")


def merged_spans(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The spans in which any row of a key is shown, overlapping and adjoining ones joined.

    Equal spans are dropped first, so a key has at most as many rows as there
    are pairs of years.
    """
    order = Window.partitionBy(*keys).orderBy(*SPAN)
    shown_so_far = F.max("shown_until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("shown_from") > shown_so_far).cast("int"), F.lit(1))
    numbered = rows.select(*keys, *SPAN).distinct().withColumn("_opens", opens)
    return (numbered.withColumn("_span", F.sum("_opens").over(order)).groupBy(*keys, "_span")
            .agg(F.min("shown_from").alias("shown_from"), F.max("shown_until").alias("shown_until")).drop("_span"))


def cleaned_over_time(history: DataFrame, rules: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """Cleaned entries of any snapshot, from :func:`history_over_time`.

    A mixed-sex entry is shown while its class is used by a shown entry of a
    woman or man; it has one row for each such span.
    """
    entries = cleaning.in_study_years(cleaning.full_power(history, spec), spec)
    binary = cleaning.valid_for_era(entries.where(F.col("sex").isin("F", "M")), rules)
    # At most the rule classes times pairs of years.
    classes = merged_spans(binary, ["weight_class_kg"]).withColumnsRenamed(
        {"shown_from": "_used_from", "shown_until": "_used_until"})
    mixed = (entries.where(F.col("sex") == "Mx").join(F.broadcast(classes), "weight_class_kg")
             .withColumns({"shown_from": F.greatest("shown_from", "_used_from"),
                           "shown_until": F.least("shown_until", "_used_until")})
             .where(F.col("shown_from") < F.col("shown_until")))
    return binary.unionByName(mixed.select(*binary.columns))


def _first_snapshot(first_year: int):
    """The first snapshot whose features an entry can bear on."""
    return F.greatest(F.col("year"), F.lit(first_year))


def career_breaks(rows: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per lifter with late or replaced rows, the sorted years whose snapshot
    shows other earlier meets than the snapshot before (``breaks``)."""
    changes = F.filter(F.array(*SPAN), lambda y: (y > _first_snapshot(first_year)) & (y <= last_year))
    return (rows.select(panel.ENTITY, F.explode(changes).alias("_year")).groupBy(panel.ENTITY)
            .agg(F.sort_array(F.collect_set("_year")).alias("breaks")))


def careers(rows: DataFrame, breaks: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """A copy of each row for every stretch of snapshots that shows it.

    The lifter's name becomes a struct of ``name`` and the stretch's years,
    ``since`` up to, not including, ``before``. Rows that bear on no snapshot
    of a stretch are left out of it.
    """
    starts = F.concat(F.array(F.lit(first_year)), F.coalesce("breaks", F.array().cast("array<int>")))
    stretches = F.transform(starts, lambda since, i: F.struct(
        since.alias("since"), F.coalesce(F.get(starts, i + 1), F.lit(last_year + 1)).alias("before")))
    shown_from = F.when(F.col("shown_from") > _first_snapshot(first_year), F.col("shown_from")).otherwise(first_year)
    relevant = rows.where((F.col("shown_until") > _first_snapshot(first_year)) & (F.col("year") <= last_year))
    copies = relevant.join(breaks, panel.ENTITY, "left").withColumn("_stretch", F.explode(stretches)).where(
        (shown_from <= F.col("_stretch.since")) & (F.col("shown_until") > F.col("_stretch.since"))
        & (F.col("year") < F.col("_stretch.before")))
    career = F.struct(F.col(panel.ENTITY).alias("name"), "_stretch.since", "_stretch.before")
    return copies.withColumn(panel.ENTITY, career).drop("breaks", "_stretch", *SPAN)


def snapshot_panel(history: DataFrame, cleaned: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """Panel rows as the snapshot of their own year gives them, below the latest year.

    ``churns`` alone uses everything known today. The mean that fills unrecorded
    attempts is taken over all snapshots, so leave the attempt columns out.
    """
    today = cleaned.where(F.col("shown_until") == OPEN).select(panel.ENTITY, "year").distinct()
    latest = today.agg(F.max("year")).first()[0] or spec.first_year
    years = (spec.first_year, latest - 1)
    spans = [table.select(panel.ENTITY, "year", *SPAN) for table in (history, cleaned)]
    breaks = stage_table(career_breaks(spans[0].unionByName(spans[1]), *years), "career-breaks")
    facts = panel.lifter_facts(careers(history, breaks, *years), spec)
    events = stage_table(panel.event_features(careers(cleaned, breaks, *years), facts, spec), "snapshot-events")
    rows = panel.yearly_panel(events, spec).where(
        (F.col("year") >= F.col(f"{panel.ENTITY}.since")) & (F.col("year") < F.col(f"{panel.ENTITY}.before")))
    back = today.select(panel.ENTITY, (F.col("year") - 1).alias("year"), F.lit(0).alias("_stays"))
    return (rows.withColumn(panel.ENTITY, F.col(f"{panel.ENTITY}.name")).drop("churns")
            .join(back, [panel.ENTITY, "year"], "left")
            .withColumn("churns", F.coalesce("_stays", F.lit(1))).drop("_stays"))


def churn_rate_vintages(cleaned: DataFrame, load_years: DataFrame) -> DataFrame:
    """Each year's churn rate in every snapshot of ``load_years`` (a column ``as_of_year``).

    Lifters who are active, and those active again the next year, are counted
    where they enter and leave the snapshots; sums of those changes give each
    snapshot's figures without a copy of the lifters per snapshot.
    """
    active = stage_table(merged_spans(cleaned, [panel.ENTITY, "year"]), "active-spans")
    again = active.select(panel.ENTITY, (F.col("year") - 1).alias("year"),
                          F.col("shown_from").alias("_from"), F.col("shown_until").alias("_until"))
    stayed = active.join(again, [panel.ENTITY, "year"]).select(
        "year", F.greatest("shown_from", "_from").alias("shown_from"),
        F.least("shown_until", "_until").alias("shown_until")).where(F.col("shown_from") < F.col("shown_until"))

    def changes(spans: DataFrame, name: str) -> DataFrame:
        enter_and_leave = F.explode(F.array(F.struct(F.col("shown_from").alias("at"), F.lit(1).alias("n")),
                                            F.struct(F.col("shown_until").alias("at"), F.lit(-1).alias("n"))))
        return (spans.select("year", enter_and_leave.alias("_change")).groupBy("year", F.col("_change.at").alias("at"))
                .agg(F.sum("_change.n").alias(name)))

    last = load_years.agg(F.max("as_of_year")).scalar()
    figures = (changes(active, "active").unionByName(changes(stayed, "stayed"), allowMissingColumns=True)
               .where(F.col("at") <= last).withColumn("as_of_year", F.explode(F.sequence("at", last)))
               .groupBy("as_of_year", "year")
               .agg(F.sum("active").alias("active"), F.coalesce(F.sum("stayed"), F.lit(0)).alias("stayed"))
               .where("active > 0").join(load_years, "as_of_year", "left_semi"))
    latest = F.max("year").over(Window.partitionBy("as_of_year"))
    rates = (figures.withColumn("_latest", latest).where(F.col("year") < F.col("_latest"))
             .select("as_of_year", "year", "active", (F.col("active") - F.col("stayed")).alias("churned"))
             .withColumn("churn_rate", F.col("churned") / F.col("active")))
    final = F.max(F.when(F.col("as_of_year") == last, F.col("churn_rate"))).over(Window.partitionBy("year"))
    return rates.withColumn("later_change", final - F.col("churn_rate"))
