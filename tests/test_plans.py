"""Physical plans: no Python in the hot path, pruned scans, bounded windows."""

import os

from plateau.operators import panel
from plateau.plans import cleaning
from support import data_root
from builders import history_frame, raw_row

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_plan_runs_without_python_and_windows_on_blocks(spark):
    history = history_frame(spark, [raw_row(i, "a", f"2020-01-{i:02d}") for i in range(1, 6)])
    events = panel.event_features(history, panel.lifter_facts(history))
    plan = _plan(panel.yearly_panel(events))
    assert not any(node in plan for node in PYTHON_NODES)
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    event_windows = [w for w in windows if "row_number()" in w or "lag(" in w]
    assert event_windows
    # Windows over single events are partitioned by the block key, never by
    # the lifter alone; the lifter-only windows see one row per block or year.
    for w in event_windows:
        spec = w[w.index("windowspecdefinition(") + len("windowspecdefinition("):]
        if "_scan_block" not in spec.split("ASC")[0]:
            assert "year" in spec.split("ASC")[0] or "meet_date" in spec.split("ASC")[0], w


def test_scans_read_only_needed_columns(spark):
    source = os.path.join(data_root(), "sf0.001")
    plan = _plan(cleaning.division_cardinality(spark, source))
    assert "ReadSchema: struct<division:string>" in plan
    plan = _plan(cleaning.invalid_date_quarantine(spark, source))
    assert "ReadSchema: struct<entry_id:bigint,meet_date:string>" in plan
