"""Features and churn rates as of each year's end, against the export cut off at that day."""

import os

import duckdb
import pytest

from plateau.plans import snapshots, statements
from support import assert_same_rows, data_root

FEATURES = ("time_since_last_pb_year_end, best_goodlift_of_year, improvement_gradient_within_year, age, "
            "avg_meets_per_year, sex_code")


def as_of(source: str, year: int, name: str, select: str):
    """A final ``select`` over the shared SQL definitions, on rows loaded by the end of ``year``."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW class_rules AS FROM '{source}/class_rules.parquet'")
    con.execute(f"CREATE VIEW meet_entries AS FROM '{source}/meet_entries.parquet' WHERE year(loaded_at) <= {year}")
    full = statements.statement(name)
    return con.execute(full[:full.rindex(statements._read(name).strip())] + select).df()


@pytest.fixture(scope="module", params=["as loaded", "reordered"])
def source(request, tmp_path_factory):
    """The odd tables, and a copy made up for the test in which load days don't follow
    the ids: lower copies replace shown ones, and entries precede their meets."""
    odd = os.path.join(data_root(), "odd")
    if request.param == "as loaded":
        return odd
    folder = str(tmp_path_factory.mktemp("reordered"))
    duckdb.execute(f"COPY (FROM '{odd}/class_rules.parquet') TO '{folder}/class_rules.parquet'")
    duckdb.execute(f"""COPY (SELECT * REPLACE (loaded_at - to_days(CAST(hash(entry_id) % 1500 AS INT)) AS loaded_at)
                       FROM '{odd}/meet_entries.parquet') TO '{folder}/meet_entries.parquet'""")
    return folder


def test_features_match_an_export_cut_off_at_each_year_end(spark, source):
    import pandas as pd
    known = as_of(source, 9999, "churn_labels", "SELECT DISTINCT lifter_name, year FROM clean")
    active = set(known.itertuples(index=False, name=None))
    parts = []
    for year in range(2015, max(known["year"])):
        part = as_of(source, year, "churn_labels", f"SELECT lifter_name, year, {FEATURES} FROM panel2 WHERE year = {year}")
        part["churns"] = [int((name, year + 1) not in active) for name in part["lifter_name"]]
        parts.append(part)
    assert_same_rows(snapshots.year_end_snapshot_features(spark, source), pd.concat(parts))


def test_vintages_match_an_export_cut_off_at_each_year_end(spark, source):
    import pandas as pd
    rates = pd.concat([as_of(source, year, "annual_churn_rate", statements._read("annual_churn_rate")).assign(
        as_of_year=year) for year in range(2000, 2027)])
    loads = duckdb.execute(f"SELECT DISTINCT year(loaded_at) FROM '{source}/meet_entries.parquet'").fetchall()
    rates = rates[rates["as_of_year"].isin([year for year, in loads])].copy()
    final = rates[rates["as_of_year"] == 2026].set_index("year")["churn_rate"]
    rates["later_change"] = rates["year"].map(final) - rates["churn_rate"]
    assert_same_rows(snapshots.churn_rate_vintages(spark, source), rates)
