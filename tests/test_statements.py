"""Each deterministic query returns exactly the rows of its SQL statement,
run by DuckDB over the same parquet tables.

The ``odd`` tables carry nulls, repeated rows and repeated keys; the
``sf0.001`` tables are a clean small sample.
"""

import os

import pytest

from plateau.plans import cleaning, modelling, orders, panel, profiling, statements
from support import assert_same_rows, data_root, duckdb_rows

MODULES = (cleaning, panel, profiling, modelling, orders)


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", statements.names())
def test_matches_statement_on_odd_tables(spark, name):
    source = os.path.join(data_root(), "odd")
    got = query_function(name)(spark, source)
    assert_same_rows(got, duckdb_rows(source, statements.statement(name)))


@pytest.mark.parametrize("name", ["entry_history", "clean_entries", "annual_churn_rate",
                                  "days_since_personal_best", "order_history_churn_rate"])
def test_matches_statement_on_sample(spark, sf0001, name):
    got = query_function(name)(spark, sf0001)
    assert_same_rows(got, duckdb_rows(sf0001, statements.statement(name)))
