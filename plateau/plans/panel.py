"""Feature queries of the churn panel and the panel job.

Each query function takes ``(spark, source_dir)`` and returns one view of the
panel pipeline: events are the cleaned entries, a lifter is the normalised
name (a placeholder name is one lifter), events are ordered by meet date then
entry id, and a panel row is a lifter's year with events.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.operators import cleaning, panel
from plateau.plans.cleaning import load_history
from plateau.session import drop_staged, output_dir, stage_table
from plateau.sources import tables
from plateau.spec import DEFAULT, StudySpec


# History columns the panel reads; division, body weight, meet title,
# equipment and sanction flag are not needed once the history is built.
PANEL_INPUT_COLUMNS = (
    "entry_id", "lifter_name", "meet_date", "year", "sex", "age", "federation",
    "weight_class_kg", "best3_squat_kg", "best3_bench_kg", "best3_deadlift_kg",
    "event_type", "squat1_kg", "squat2_kg", "squat3_kg", "bench1_kg", "bench2_kg",
    "bench3_kg", "deadlift1_kg", "deadlift2_kg", "deadlift3_kg", "total_kg", "goodlift",
)
# What the queries about active years need of it.
ACTIVITY_INPUT_COLUMNS = ("entry_id", "lifter_name", "meet_date", "year", "sex", "age", "weight_class_kg", "event_type")


class Study:
    """The tables of one run of the pipeline.

    The entry history, the event table and the panel are each written as a
    table in the shared folder the first time they are used. The history feeds
    several branches of the event plan (cleaned rows, lifter facts, the
    attempts mean, the mixed-sex class domain) that column pruning makes
    unequal, so Spark could not share their shuffles; reading the written
    table, every branch starts from a plain scan instead of re-running
    deduplication.
    """

    def __init__(self, spark: SparkSession, source_dir: str, spec: StudySpec = DEFAULT,
                 history: DataFrame | None = None):
        self.spark, self.spec, self.source_dir = spark, spec, source_dir
        self._stored_history = history

    @cached_property
    def history(self) -> DataFrame:
        if self._stored_history is not None:
            return self._stored_history
        history = load_history(self.spark, self.source_dir, self.spec)
        return stage_table(history.select(*PANEL_INPUT_COLUMNS), "history")

    @cached_property
    def cleaned(self) -> DataFrame:
        rules = tables.class_rules(self.spark, self.source_dir)
        return cleaning.clean_entries(self.history, rules, self.spec)

    @cached_property
    def facts(self) -> DataFrame:
        return panel.lifter_facts(self.history, self.spec)

    @cached_property
    def events(self) -> DataFrame:
        return stage_table(panel.event_features(self.cleaned, self.facts, self.spec), "events")

    @cached_property
    def panel(self) -> DataFrame:
        rows = panel.yearly_panel(self.events, self.spec).join(
            panel.federation_share(self.events), [panel.ENTITY, "year"], "inner")
        return stage_table(rows, "panel")

    @property
    def churn_labels(self) -> DataFrame:
        return panel.label_churn(self.activity, self.activity)

    @cached_property
    def activity(self) -> DataFrame:
        """The panel's rows without the columns that follow a lifter from meet to meet.

        Only this narrow table and the history columns behind it are written;
        the event table and the full panel are not built.
        """
        history = self._stored_history
        if history is None:
            history = stage_table(load_history(self.spark, self.source_dir, self.spec)
                                  .select(*ACTIVITY_INPUT_COLUMNS), "activity-history")
        cleaned = cleaning.clean_entries(history, tables.class_rules(self.spark, self.source_dir), self.spec)
        rows = stage_table(panel.yearly_activity(cleaned, history, self.spec), "activity")
        if self._stored_history is None:
            drop_staged(history)
        return rows

    @property
    def labelled_activity(self) -> DataFrame:
        return panel.labelled_panel(self.activity, self.activity)

    @property
    def labelled(self) -> DataFrame:
        return panel.labelled_panel(self.panel, self.panel)


def study(spark: SparkSession, source_dir: str, spec: StudySpec = DEFAULT) -> Study:
    return Study(spark, source_dir, spec)


def _cleaned_lifters(s: Study) -> DataFrame:
    return s.cleaned.select(panel.ENTITY).distinct()


def first_competition_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned lifter's first meet date over the whole history."""
    s = study(spark, source_dir)
    return (s.facts.join(_cleaned_lifters(s), panel.ENTITY, "left_semi")
            .select(panel.ENTITY, "first_date",
                    F.col("entries_before_cutoff").alias("entries_before_2015")))


def pre_cutoff_best(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best total before the cutoff and its tenure, per cleaned lifter with early entries."""
    s = study(spark, source_dir)
    return (s.facts.where(F.col("entries_before_cutoff") > 0)
            .join(_cleaned_lifters(s), panel.ENTITY, "left_semi")
            .select(panel.ENTITY, "seed_total",
                    F.datediff("seed_date", "first_date").alias("seed_t")))


def yearly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows with meet counts, year-end tenure and last-meet attributes."""
    return study(spark, source_dir).activity.select(
        "lifter_name", "year", "number_of_meets", "time_competing_year_end", "sex",
        "weight_class_kg", "age", "sex_code", "covid_affected")


def within_year_gradient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of total per day between the first and last meets of each year."""
    return study(spark, source_dir).panel.select(
        "lifter_name", "year", "improvement_gradient_within_year",
        "percentage_improvement_gradient_within_year")


def meet_to_meet_gradients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaned entry, change of total per day since the previous meet and its change."""
    return study(spark, source_dir).events.select(
        "entry_id", "lifter_name", "year", "gradient", "pct_gradient", "acceleration",
        "pct_acceleration")


def personal_best_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaned entry, the running best total and whether it sets a personal best."""
    return study(spark, source_dir).events.select("entry_id", "lifter_name", "running_best", "is_pb")


def days_since_personal_best(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from the latest personal best (seeded by pre-cutoff history) to year end."""
    return study(spark, source_dir).panel.select("lifter_name", "year", "time_since_last_pb_year_end")


def bomb_out_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed meets so far and meets since the last one, at each year's end."""
    return study(spark, source_dir).panel.select(
        "lifter_name", "year", "number_of_bomb_outs", "percentage_bomb_outs",
        "meets_since_last_bomb_out")


def attempts_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful attempts per meet (imputed when unrecorded), summarised per year."""
    return study(spark, source_dir).panel.select(
        "lifter_name", "year", "last_meet_attempts_made", "average_attempts_made",
        "most_attempts_made", "least_attempts_made")


def primary_federation_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main federation per lifter and year, and the share of lifters sharing it."""
    return panel.federation_share(study(spark, source_dir).cleaned).select(
        "lifter_name", "year", "primary_federation", "federation_proportion")


def goodlift_vs_career_best(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best points of each year against the career best at the year's last meet."""
    return study(spark, source_dir).panel.select(
        "lifter_name", "year", "best_goodlift_of_year", "career_best", "goodlift_vs_career_best")


def between_year_gradient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of the best yearly total per day since the previous active year."""
    return study(spark, source_dir).panel.select(
        "lifter_name", "year", "best_total_year", "t_best",
        "improvement_gradient_between_years", "percentage_improvement_gradient_between_years")


def meets_change_and_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year change in meets and meets per elapsed year (gap years count)."""
    return study(spark, source_dir).activity.select(
        "lifter_name", "year", "meets_yoy_change", "years_since_first", "avg_meets_per_year",
        "below_avg_meets")


def expanding_mean_meets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean meets per active year so far (gap years do not count)."""
    return study(spark, source_dir).activity.select(
        "lifter_name", "year", "active_years", "expanding_mean_meets")


def churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """1 when the lifter does not compete the next calendar year; latest year dropped."""
    return study(spark, source_dir).churn_labels.select("lifter_name", "year", "churns")


def weight_class_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight class scaled to 0-1 by rank within its sex and year."""
    s = study(spark, source_dir)
    return panel.weight_class_codes(s.churn_labels).select(
        "lifter_name", "year", "sex", "class_value", "weight_class_code")


def annual_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each year's active lifters who do not compete the next year."""
    labels = study(spark, source_dir).churn_labels
    return (labels.groupBy("year")
            .agg(F.count(F.lit(1)).alias("active"), F.count_if(F.col("churns") == 1).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("active")))


def run_panel_job(spark: SparkSession, source_dir: str, out_dir: str,
                  spec: StudySpec = DEFAULT) -> str:
    """Build the labelled 33-column panel and write it partitioned by year."""
    s = study(spark, source_dir, spec)
    path = os.path.join(out_dir, "panel")
    labelled = s.labelled
    (labelled.select(*panel.PANEL_COLUMNS).write.mode("overwrite")
     .partitionBy("year").parquet(path))
    return path


def build_churn_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole feature job; returns the labelled panel it wrote."""
    path = run_panel_job(spark, source_dir, output_dir(spark, "build_churn_panel", source_dir))
    return spark.read.parquet(path).select(*panel.PANEL_COLUMNS)


def personal_best_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meets and days between a lifter's successive personal bests."""
    return panel.personal_best_pace(study(spark, source_dir).events)


def federation_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each federation's lifters stay, join another federation or quit the next year."""
    return panel.federation_moves(study(spark, source_dir).cleaned)
