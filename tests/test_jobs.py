"""Jobs write their tables with overwrite: a rerun replaces, never appends."""

import os
import tempfile

from plateau.plans import cleaning, panel
from support import data_root


def test_cleaning_job_rerun_replaces_tables(spark):
    source = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="plateau-clean-")
    counts = []
    for _ in range(2):
        paths = cleaning.run_cleaning_job(spark, source, out)
        counts.append({name: spark.read.parquet(path).count() for name, path in paths.items()})
    assert counts[0] == counts[1]
    assert counts[0]["entry_history"] == cleaning.entry_history(spark, source).count()
    assert counts[0]["quarantine"] > 0


def test_panel_job_writes_one_row_per_lifter_year(spark):
    source = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="plateau-panel-")
    written = spark.read.parquet(panel.run_panel_job(spark, source, out))
    assert len(written.columns) == 33
    assert written.count() == written.select("lifter_name", "year").distinct().count()


def test_job_outputs_are_reused_only_while_current(spark):
    import shutil
    from plateau.plans import modelling
    from plateau.sources import tables

    # A private copy of the sample tables, so touching a file is safe.
    source = tempfile.mkdtemp(prefix="plateau-source-")
    sample = os.path.join(data_root(), "sf0.001")
    for name in ("meet_entries", "class_rules"):
        original = tables.table_path(sample, name)
        copy = tables.table_path(source, name)
        if os.path.isdir(original):
            shutil.copytree(original, copy)
        else:
            shutil.copy(original, copy)
    runs = []

    def run(out):
        runs.append(out)
        path = os.path.join(out, "result")
        spark.range(len(runs)).write.mode("overwrite").parquet(path)
        return {"result": path}

    def outputs(rerun=False, settings="a"):
        return modelling._current_outputs(spark, source, "reuse_check", run, rerun,
                                          ("result",), settings)

    first = outputs()
    assert len(runs) == 1
    assert outputs() == first and len(runs) == 1
    outputs(rerun=True)
    assert len(runs) == 2
    outputs(settings="b")
    assert len(runs) == 3
    rules = tables.table_path(source, "class_rules")
    os.utime(rules, (os.path.getatime(rules), os.path.getmtime(rules) + 10))
    outputs(settings="b")
    assert len(runs) == 4
