"""Properties of the panel on the small sample tables."""

import os

from pyspark.sql import functions as F

from plateau.functions import parse_strict_date
from plateau.operators import cleaning, panel
from plateau.sources import tables
from support import data_root

FEATURES = ("time_since_last_pb_year_end", "improvement_gradient_within_year",
            "improvement_gradient_between_years", "number_of_bomb_outs",
            "meets_since_last_bomb_out", "avg_meets_per_year", "goodlift_vs_career_best",
            "federation_proportion", "weight_class_code", "churns")


def _labelled(spark, raw):
    source = os.path.join(data_root(), "sf0.001")
    history = cleaning.entry_history(raw)
    cleaned = cleaning.clean_entries(history, tables.class_rules(spark, source))
    events = panel.event_features(cleaned, panel.lifter_facts(history))
    rows = panel.yearly_panel(events).join(panel.federation_share(events),
                                           ["lifter_name", "year"])
    return panel.labelled_panel(rows, rows)


def test_later_years_do_not_change_earlier_features(spark):
    raw = tables.meet_entries(spark, os.path.join(data_root(), "sf0.001"))
    year = F.year(parse_strict_date("meet_date"))
    truncated = raw.where(year.isNull() | (year <= 2022))
    keep = (F.col("year") <= 2021) & (F.col("sex") != "Mx")
    full = _labelled(spark, raw).where(keep).select("lifter_name", "year", *FEATURES)
    part = _labelled(spark, truncated).where(keep).select("lifter_name", "year", *FEATURES)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, part.collect()))


def test_shuffle_partitions_do_not_change_results(spark):
    raw = tables.meet_entries(spark, os.path.join(data_root(), "sf0.001"))
    results = []
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out = _labelled(spark, raw).select("lifter_name", "year", *FEATURES)
            results.append(sorted(map(tuple, out.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
