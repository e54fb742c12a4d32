"""From cleaned entries to the labelled one-row-per-lifter-and-year churn panel.

Stages, each a DataFrame function:

* :func:`lifter_facts` -- per lifter, from the whole history: first meet date,
  entries before the cutoff and the best pre-cutoff total (the seed);
* :func:`event_features` -- per cleaned entry: bomb-out, successful attempts,
  position, meet-to-meet gradients, personal-best and record flags;
* :func:`yearly_panel` -- per lifter and year: counts, tenure, within-year
  gradient, last-meet attributes and running values at the year's end;
* :func:`label_churn` and :func:`weight_class_codes` -- the label, the
  censoring of the latest year and the rank-scaled weight class.

Per-year values are aggregates (partial aggregation absorbs a huge lifter);
per-lifter running values over years use windows over at most one row per
year; running values over events use :func:`ordered_scan`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateau.functions import (class_to_number, count_positive, failed_any_lift,
                               flag_in, safe_divide, sex_code, year_end)
from plateau.operators.sequence import ordered_scan
from plateau.session import stage_table
from plateau.sources.lookups import checked_broadcast
from plateau.spec import ATTEMPTS, BEST_OF_THREE, DEFAULT, StudySpec

ENTITY = "lifter_name"


def lifter_facts(history: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """Per lifter in the history: ``first_date``, ``entries_before_cutoff`` and
    the seed ``seed_total``, ``seed_date`` (NULL without pre-cutoff entries).

    The seed is the highest pre-cutoff total, NULLs last, earliest date then
    lowest id on ties; when every early total is NULL the earliest such row
    still gives the date.
    """
    early = F.col("meet_date") < F.lit(spec.history_cutoff)
    total = F.col("total_kg")
    seed_order = F.when(early, F.struct(total.isNull(), -total, F.col("meet_date"), F.col("entry_id")))
    seed = F.min_by(F.struct(total.alias("seed_total"), F.col("meet_date").alias("seed_date")), seed_order)
    facts = history.groupBy(ENTITY).agg(
        F.min("meet_date").alias("first_date"),
        F.count_if(early).alias("entries_before_cutoff"),
        seed.alias("seed"))
    return facts.select(ENTITY, "first_date", "entries_before_cutoff",
                        F.col("seed.seed_total"), F.col("seed.seed_date"))


def with_outcomes(cleaned: DataFrame) -> DataFrame:
    """Add ``bomb`` (some lift has no positive attempt or best) and
    ``attempts_raw`` (positive attempts of nine)."""
    groups = {lift: (*ATTEMPTS[lift], BEST_OF_THREE[lift]) for lift in ATTEMPTS}
    attempt_cols = [c for cols in ATTEMPTS.values() for c in cols]
    return cleaned.withColumns({"bomb": failed_any_lift(groups),
                                "attempts_raw": count_positive(attempt_cols)})


def impute_attempts(events: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """``attempts_made``: events that did not bomb out but record no attempt get
    the mean attempts of events that did not bomb out and made some, rounded
    half to even. The mean is a scalar subquery over ``fit_rows`` (default:
    all events), not a join."""
    donors = (fit_rows if fit_rows is not None else events).where(
        ~F.col("bomb") & (F.col("attempts_raw") > 0))
    mean = donors.agg(F.bround(F.avg("attempts_raw"), 0).cast("int").alias("m")).scalar()
    fill = ~F.col("bomb") & (F.col("attempts_raw") == 0)
    return events.withColumn("attempts_made",
                             F.when(fill, mean).otherwise(F.col("attempts_raw")).cast("int"))


def event_features(cleaned: DataFrame, facts: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """Per cleaned entry: position, tenure ``t``, gradients and record flags.

    * ``gradient`` = change in total since the previous meet per day;
      ``pct_gradient`` divides it by the previous total; ``acceleration`` and
      ``pct_acceleration`` are the change of each since the previous meet per
      day. Any NULL operand or zero divisor gives NULL.
    * ``running_best``: best total so far, NULL on a meet without a total.
    * ``is_pb``: the previous meet's ``running_best`` is NULL, or the total
      beats it.
    * ``is_record``: as ``is_pb``, but the bar also includes the lifter's
      pre-cutoff seed.
    """
    attrs = facts.select(ENTITY, "first_date", "seed_total", "seed_date")
    scanned = ordered_scan(impute_attempts(with_outcomes(cleaned)), ENTITY, "meet_date",
                           "entry_id", lag_cols=("meet_date", "total_kg"),
                           max_cols=("total_kg",), block_rows=spec.scan_block_rows,
                           entity_attrs=attrs)
    total, prev_total, prev2_total = F.col("total_kg"), F.col("prev_total_kg"), F.col("prev2_total_kg")
    dt = F.datediff("meet_date", "prev_meet_date")
    prev_dt = F.datediff("prev_meet_date", "prev2_meet_date")
    gradient = safe_divide(total - prev_total, dt)
    prev_gradient = safe_divide(prev_total - prev2_total, prev_dt)
    pct_gradient = safe_divide(gradient, prev_total)
    prev_pct_gradient = safe_divide(prev_gradient, prev2_total)
    prior_best = F.col("prior_max_total_kg")
    pb_before = F.when(prev_total.isNotNull(), prior_best)
    record_before = F.greatest(F.col("seed_total"), pb_before)
    return scanned.withColumns({
        "t": F.datediff("meet_date", "first_date"),
        "gradient": gradient,
        "pct_gradient": pct_gradient,
        "acceleration": safe_divide(gradient - prev_gradient, dt),
        "pct_acceleration": safe_divide(pct_gradient - prev_pct_gradient, dt),
        "running_best": F.when(total.isNotNull(), F.greatest(prior_best, total)),
        "is_pb": pb_before.isNull() | F.coalesce(total > pb_before, F.lit(False)),
        "is_record": record_before.isNull() | F.coalesce(total > record_before, F.lit(False)),
    })


def _primary_federation(events: DataFrame) -> DataFrame:
    """Per lifter and year, the most frequent federation; earliest first use wins."""
    counts = events.groupBy(ENTITY, "year", "federation").agg(
        F.count(F.lit(1)).alias("uses"), F.min(F.struct("meet_date", "entry_id")).alias("first_use"))
    pick = F.min_by(F.col("federation"), F.struct(-F.col("uses"), F.col("first_use")))
    return counts.groupBy(ENTITY, "year").agg(pick.alias("primary_federation"))


def federation_share(events: DataFrame) -> DataFrame:
    """``primary_federation`` and the share of the year's panel rows with it.

    ``events`` may be the cleaned entries or the event table. The shares, one row
    per year and federation, are broadcast once their number is known to be small,
    so a federation with most of the lifters doesn't fill one task.
    """
    primary = stage_table(_primary_federation(events), "primary-federations")
    per_fed = primary.groupBy("year", "primary_federation").agg(F.count(F.lit(1)).alias("n"))
    share = per_fed.withColumn(
        "federation_proportion",
        F.col("n") / F.sum("n").over(Window.partitionBy("year"))).drop("n")
    return primary.join(checked_broadcast(share), ["year", "primary_federation"], "left")


def federation_moves(cleaned: DataFrame) -> DataFrame:
    """How many of each year's and federation's lifters have which federation the next year.

    ``next_federation`` is NULL for those without an entry in the next year; the
    latest year is left out. ``share`` is taken of the year's lifters of the federation.
    """
    primary = stage_table(_primary_federation(cleaned), "primary-federations")
    years = Window.partitionBy(ENTITY).orderBy("year")
    next_federation = F.when(F.lead("year").over(years) == F.col("year") + 1, F.lead("primary_federation").over(years))
    moves = (primary.withColumn("next_federation", next_federation).where(F.col("year") < latest_year(primary))
             .groupBy("year", F.col("primary_federation").alias("federation"), "next_federation")
             .agg(F.count(F.lit(1)).alias("lifters")))
    return moves.withColumn("share", F.col("lifters") / F.sum("lifters").over(Window.partitionBy("year", "federation")))


def with_activity_columns(yearly: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """Add what follows from a lifter's active years, counts of meets and last meet.

    ``yearly`` has one row per lifter and year with ``number_of_meets``,
    ``first_date`` and ``sex``.
    """
    by_year = Window.partitionBy(ENTITY).orderBy("year")
    upto = by_year.rowsBetween(Window.unboundedPreceding, 0)
    years_since_first = F.col("year") - F.min("year").over(upto) + 1
    counted = yearly.withColumns({
        "time_competing_year_end": F.datediff(year_end("year"), "first_date"),
        "meets_yoy_change": (F.col("number_of_meets") - F.lag("number_of_meets").over(by_year)).cast("int"),
        "years_since_first": years_since_first.cast("int"),
        "avg_meets_per_year": F.sum("number_of_meets").over(upto) / years_since_first,
        "active_years": F.count(F.lit(1)).over(upto).cast("int"),
        "expanding_mean_meets": F.avg("number_of_meets").over(upto),
        "next_year": F.lead("year").over(by_year),
    })
    return counted.withColumns({
        "below_avg_meets": (F.col("number_of_meets") < F.col("avg_meets_per_year")).cast("int"),
        "sex_code": sex_code("sex", spec.sex_codes),
        "covid_affected": flag_in("year", spec.disrupted_years),
        "churns": (~F.coalesce(F.col("next_year") == F.col("year") + 1, F.lit(False))).cast("int"),
    })


def yearly_activity(cleaned: DataFrame, history: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """The panel's rows with only the columns that need no running value over events.

    One aggregate over the cleaned entries finds each year's meets and the
    attributes of its last meet; first dates are joined per lifter and year.
    """
    order = F.struct("meet_date", "entry_id")
    yearly = cleaned.groupBy(ENTITY, "year").agg(
        F.count(F.lit(1)).cast("int").alias("number_of_meets"),
        F.max_by(F.struct("sex", "weight_class_kg", "age"), order).alias("_last"))
    firsts = history.groupBy(ENTITY).agg(F.min("meet_date").alias("first_date"))
    rows = yearly.select(ENTITY, "year", "number_of_meets", "_last.*").join(firsts, ENTITY)
    return with_activity_columns(rows, spec)


def yearly_panel(events: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """One row per lifter and year with events, with every panel feature."""
    total, t, pos = F.col("total_kg"), F.col("t"), F.col("pos")
    # Attributes of the year's last meet with fixed-width values: max_by on the
    # position keeps them in a hash aggregate.
    last_numeric = {
        "age": "age", "goodlift": "goodlift", "first_date": "first_date",
        "seed_total": "seed_total", "seed_date": "seed_date",
        "last_meet_attempts_made": "attempts_made",
        "improvement_gradient_two_meets": "gradient",
        "percentage_improvement_gradient_two_meets": "pct_gradient",
        "improvement_acceleration": "acceleration",
        "improvement_acceleration_for_percentage": "pct_acceleration",
    }
    has_total = F.when(total.isNotNull(), pos)
    numeric = events.groupBy(ENTITY, "year").agg(
        F.count(F.lit(1)).cast("int").alias("number_of_meets"),
        F.min(t).alias("t_first"), F.max(t).alias("t_last"),
        F.min_by(total, has_total).alias("v_first"),
        F.max_by(total, has_total).alias("v_last"),
        F.max(total).alias("best_total_year"),
        F.max("goodlift").alias("best_goodlift_of_year"),
        F.avg("attempts_made").alias("average_attempts_made"),
        F.max("attempts_made").alias("most_attempts_made"),
        F.min("attempts_made").alias("least_attempts_made"),
        F.count_if("bomb").alias("bombs"),
        F.max(F.when(F.col("bomb"), pos)).alias("last_bomb_pos"),
        F.max(pos).alias("events_so_far"),
        F.max(F.when(F.col("is_record"), t)).alias("last_record_t"),
        *[F.max_by(source, pos).alias(name) for name, source in last_numeric.items()])
    # Text attributes of the last meet and the tenure of the first meet
    # reaching the year's best need struct values or orderings, which only a
    # sort-based aggregate handles; it reads five narrow columns.
    text = events.groupBy(ENTITY, "year").agg(
        F.max_by(F.struct("sex", "weight_class_kg"), pos).alias("last_text"),
        F.min_by(t, F.when(total.isNotNull(), F.struct(-total, pos))).alias("t_best"))
    yearly = numeric.join(
        text.select(ENTITY, "year", "t_best", "last_text.sex", "last_text.weight_class_kg"),
        [ENTITY, "year"], "inner")

    upto = Window.partitionBy(ENTITY).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    prev = Window.partitionBy(ENTITY).orderBy("year")
    tenure_end = F.col("time_competing_year_end")
    seed_t = F.datediff("seed_date", "first_date")
    bomb_outs = F.sum("bombs").over(upto)
    latest_bomb = F.max("last_bomb_pos").over(upto)
    career_best = F.when(F.col("goodlift").isNotNull(), F.max("best_goodlift_of_year").over(upto))
    panel = with_activity_columns(yearly, spec).withColumns({
        "number_of_bomb_outs": bomb_outs.cast("int"),
        "percentage_bomb_outs": bomb_outs / F.col("events_so_far"),
        "meets_since_last_bomb_out": F.when(
            latest_bomb.isNull(), F.lit(spec.bomb_out_cap)).otherwise(
            F.least(F.col("events_so_far") - latest_bomb, F.lit(spec.bomb_out_cap))).cast("int"),
        "career_best": career_best,
        "time_since_last_pb_year_end": (
            tenure_end - F.greatest(F.max("last_record_t").over(upto), seed_t)).cast("int"),
        "improvement_gradient_within_year": safe_divide(
            F.col("v_last") - F.col("v_first"), F.col("t_last") - F.col("t_first")),
        "improvement_gradient_between_years": safe_divide(
            F.col("best_total_year") - F.lag("best_total_year").over(prev),
            F.col("t_best") - F.lag("t_best").over(prev)),
        "prev_best_total_year": F.lag("best_total_year").over(prev),
    })
    return panel.withColumns({
        "percentage_improvement_gradient_within_year": safe_divide(
            "improvement_gradient_within_year", "v_first"),
        "percentage_improvement_gradient_between_years": safe_divide(
            "improvement_gradient_between_years", "prev_best_total_year"),
        "goodlift_vs_career_best": safe_divide("best_goodlift_of_year", "career_best"),
    })


def latest_year(years: DataFrame) -> Column:
    """The latest year of a table with a ``year`` column, as a scalar subquery.

    Every cleaned entry yields a panel row of its year, so the panel's latest
    year is the cleaned entries' latest year.
    """
    return years.agg(F.max("year")).scalar()


def label_churn(panel: DataFrame, years: DataFrame) -> DataFrame:
    """Drop the censored latest year of ``years``, whose outcome is not known yet."""
    return panel.where(F.col("year") < latest_year(years))


def weight_class_codes(labelled: DataFrame) -> DataFrame:
    """Add ``class_value`` and ``weight_class_code`` = (dense rank - 1) /
    (distinct values - 1) of the class within its sex and year.

    Ranks are computed on the distinct (sex, year, class) values and joined
    back; a single-class group gives NULL. Cleaned classes are those of the
    class rules (or used by such rows), so that table has at most sexes x
    years x rule classes rows and is broadcast.
    """
    valued = labelled.withColumn("class_value", class_to_number("weight_class_kg"))
    distinct = valued.select("sex", "year", "class_value").distinct()
    group = Window.partitionBy("sex", "year")
    codes = distinct.withColumn(
        "weight_class_code",
        safe_divide(F.dense_rank().over(group.orderBy("class_value")) - 1,
                    F.count(F.lit(1)).over(group) - 1))
    return valued.join(F.broadcast(codes), ["sex", "year", "class_value"], "left")


PANEL_COLUMNS = (
    "lifter_name", "year", "sex_code", "weight_class_kg", "age",
    "time_competing_year_end", "number_of_meets", "average_attempts_made",
    "most_attempts_made", "least_attempts_made", "last_meet_attempts_made",
    "meets_since_last_bomb_out", "number_of_bomb_outs",
    "percentage_improvement_gradient_within_year", "improvement_gradient_within_year",
    "percentage_improvement_gradient_two_meets", "improvement_gradient_two_meets",
    "percentage_improvement_gradient_between_years", "improvement_gradient_between_years",
    "time_since_last_pb_year_end", "percentage_bomb_outs",
    "improvement_acceleration_for_percentage", "improvement_acceleration",
    "federation_proportion", "meets_yoy_change", "avg_meets_per_year", "below_avg_meets",
    "best_goodlift_of_year", "goodlift_vs_career_best", "years_since_first", "churns",
    "weight_class_code", "covid_affected",
)


def build_panel(cleaned: DataFrame, history: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """All lifter-year rows (latest year included) with every feature and the label."""
    events = event_features(cleaned, lifter_facts(history, spec), spec)
    panel = yearly_panel(events, spec)
    return panel.join(federation_share(events), [ENTITY, "year"], "inner")


def labelled_panel(panel: DataFrame, years: DataFrame) -> DataFrame:
    """Rows with a known outcome and a weight class code: the model's rows."""
    coded = weight_class_codes(label_churn(panel, years))
    return coded.where(F.col("weight_class_code").isNotNull())


def personal_best_pace(events: DataFrame, spec: StudySpec = DEFAULT) -> DataFrame:
    """For each meet that sets a personal best (``is_pb``), the meets and days
    since the lifter's previous personal best (NULL for the first).

    Positions and dates only grow along a lifter's order, so the previous
    personal best's position and date are prior maxima of the flagged values,
    found with a second pass of the skew-safe scan.
    """
    flagged = events.select(
        ENTITY, "entry_id", "meet_date", "total_kg", "pos", "is_pb",
        F.when(F.col("is_pb"), F.col("pos")).alias("pb_pos"),
        F.when(F.col("is_pb"), F.col("meet_date")).alias("pb_date"))
    scanned = ordered_scan(flagged, ENTITY, "meet_date", "entry_id",
                           max_cols=("pb_pos", "pb_date"), block_rows=spec.scan_block_rows)
    return scanned.where(F.col("is_pb")).select(
        "entry_id", ENTITY, "meet_date", "total_kg",
        (F.col("pos") - F.col("prior_max_pb_pos")).cast("int").alias("meets_since_previous_pb"),
        F.datediff("meet_date", "prior_max_pb_date").alias("days_since_previous_pb"))


PACE_COLUMNS = ("personal_bests", "median_days_between_bests", "median_meets_between_bests")


def pace_so_far(pace: DataFrame, last_year: int) -> DataFrame:
    """Per lifter and year up to ``last_year``: the personal bests so far and the exact
    median days and meets between them, from :func:`personal_best_pace`.

    Equal gaps of a year are counted first, and the medians are taken over those
    counts. A lifter's gaps in meets add up to at most its meets, so even a
    placeholder name with a billion meets has few different ones.
    """
    counts = pace.groupBy(ENTITY, F.year("meet_date").alias("_year"), "meets_since_previous_pb",
                          "days_since_previous_pb").agg(F.count(F.lit(1)).alias("_n"))
    so_far = counts.where(F.col("_year") <= last_year).withColumn(
        "year", F.explode(F.sequence("_year", F.lit(last_year))))
    return so_far.groupBy(ENTITY, "year").agg(
        F.sum("_n").cast("int").alias("personal_bests"),
        F.percentile("days_since_previous_pb", 0.5, F.col("_n")).alias("median_days_between_bests"),
        F.percentile("meets_since_previous_pb", 0.5, F.col("_n")).alias("median_meets_between_bests"))
