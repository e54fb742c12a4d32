"""The entry stream over made-up export files: copies arriving in later files
are dropped, past years are revised, and a replayed batch changes nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from plateau.operators import cleaning
from plateau.streaming import entries
from builders import raw_frame, raw_row


def _land(spark, landing, name, rows):
    raw_frame(spark, rows).coalesce(1).write.parquet(os.path.join(landing, name))


def test_stream_dedups_across_batches_and_survives_replay(spark):
    base = tempfile.mkdtemp(prefix="plateau-stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    first = [raw_row(1, "a", "2020-01-05"), raw_row(2, "b", "2021-03-01", total_kg=None),
             raw_row(3, None, "2021-03-01"), raw_row(4, "c", "TBD")]
    # Later files: a copy of entry 1 under another division, a copy of the
    # null-total entry 2, and a late entry about a meet in 2016.
    second = [raw_row(5, " A ", "2020-1-5", division="Juniors"),
              raw_row(6, "b", "2021-03-01", total_kg=None),
              raw_row(7, "d", "2016-06-01")]
    _land(spark, landing, "f1", first)
    entries.start_entry_stream(spark, landing, out, recursive=True).awaitTermination()
    _land(spark, landing, "f2", second)
    entries.start_entry_stream(spark, landing, out, recursive=True).awaitTermination()

    got = sorted(r["entry_id"] for r in entries.read_history(spark, out).collect())
    want = sorted(r["entry_id"] for r in
                  cleaning.entry_history(raw_frame(spark, first + second)).collect())
    assert got == want == [1, 2, 7]
    assert sorted(r["entry_id"] for r in entries.read_quarantine(spark, out).collect()) == [3, 4]
    counts = {(r["sex"], r["year"]): r["entries"]
              for r in entries.read_participation(spark, out).collect()}
    assert counts == {("F", 2020): 1, ("F", 2021): 1, ("F", 2016): 1}

    # Replaying the second batch (as after a failure) rewrites its own output.
    before = sorted(map(tuple, entries.read_history(spark, out).collect()))
    writer = entries.EntryBatchWriter(out)
    writer(raw_frame(spark, second), 1)
    assert sorted(map(tuple, entries.read_history(spark, out).collect())) == before
    counts_again = entries.read_participation(spark, out).agg(F.sum("entries")).first()[0]
    assert counts_again == 3


@pytest.mark.parametrize("empty_at", [0, 1, 2])
def test_stream_goes_on_after_a_batch_without_accepted_rows(spark, empty_at):
    """Undated rows made up for the test fill a whole file; every file is followed by a restart."""
    base = tempfile.mkdtemp(prefix="plateau-stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    files = [[raw_row(1, "a", "2020-01-05")], [raw_row(2, "b", "2021-03-01")]]
    files.insert(empty_at, [raw_row(3, "c", "TBD"), raw_row(4, "d", None)])
    for i, rows in enumerate(files):
        _land(spark, landing, f"f{i}", rows)
        entries.start_entry_stream(spark, landing, out, recursive=True).awaitTermination()
    assert sorted(r["entry_id"] for r in entries.read_history(spark, out).collect()) == [1, 2]
    assert entries.read_participation(spark, out).agg(F.sum("entries")).first()[0] == 2


def test_waiting_files_make_one_batch_with_one_file_a_year(spark):
    base = tempfile.mkdtemp(prefix="plateau-stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    for i in range(3):
        _land(spark, landing, f"f{i}", [raw_row(10 * i + k, f"{i}-{k}", f"202{k % 2}-01-05") for k in range(10)])
    entries.start_entry_stream(spark, landing, out, recursive=True).awaitTermination()
    assert os.listdir(os.path.join(out, "history")) == ["batch=0"]
    history = entries.read_history(spark, out)
    assert history.count() == 30 and len(history.inputFiles()) == 2


def test_a_batch_keeps_only_its_history_candidates_in_memory(spark, monkeypatch):
    """One of the two made-up rows has no readable date and is never a candidate."""
    held, append = [], entries.EntryBatchWriter._append_history

    def watched(writer, candidates, *rest):
        held.append((candidates.storageLevel.useMemory, candidates.count()))
        return append(writer, candidates, *rest)

    monkeypatch.setattr(entries.EntryBatchWriter, "_append_history", watched)
    out = tempfile.mkdtemp(prefix="plateau-stream-")
    entries.EntryBatchWriter(out)(raw_frame(spark, [raw_row(1, "a", "2020-01-05"), raw_row(2, "b", "TBD")]), 0)
    assert held == [(True, 1)]
    assert [r["entry_id"] for r in entries.read_history(spark, out).collect()] == [1]
