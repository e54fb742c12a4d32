"""Keep the entry history, participation counts and churn activity current as
export rows arrive.

Export files land in a folder and are read with Structured Streaming in
arrival order. Each micro-batch is handled by :class:`EntryBatchWriter`:

* rows with no name or an unreadable date go to ``quarantine/batch=N``;
* the rest pass the history rules, are deduplicated within the batch and
  against every earlier batch (an anti-join on the null-safe deduplication
  key, pruned to the years the batch touches), and the survivors are
  appended as ``history/batch=N/year=Y``;
* full-power survivors add per (sex, year) counts to ``participation/batch=N``
  and new (lifter, year, sex, class) activity to ``activity/batch=N``.

Every output of batch N lives in folders named for N and is written with
overwrite, so a batch replayed after a failure replaces its own output: with
the stream checkpoint, a restart neither loses nor double-counts rows. No
watermark is used; a row about a meet years in the past still counts, and
past years' figures are revised when it arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plateau.operators import cleaning
from plateau.operators.panel import ENTITY
from plateau.sources.tables import MEET_ENTRIES_SCHEMA, nan_to_null
from plateau.session import path_exists
from plateau.spec import DEDUP_KEY, DEFAULT, HISTORY_COLUMNS, StudySpec

# The stored history: its columns, and the folders' batch and year.
_HISTORY_SCHEMA = T.StructType([
    *(T.StructField(c, {"meet_date": T.DateType(), "year": T.IntegerType()}.get(c) or MEET_ENTRIES_SCHEMA[c].dataType)
      for c in HISTORY_COLUMNS), T.StructField("batch", T.LongType())])
_ACTIVITY_SCHEMA = "lifter_name string, year int, sex string, weight_class_kg string, batch long"
_PARTICIPATION_SCHEMA = "sex string, year int, entries long, batch long"


def _stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows written so far. The schema is declared, since a batch without
    accepted rows leaves a folder that holds no file to read it from."""
    return spark.read.schema(schema).parquet(path)


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: T.StructType | str) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None when there are none."""
    if not path_exists(spark, path):
        return None
    return _stored(spark, path, schema).where(F.col("batch") < batch_id)


class EntryBatchWriter:
    """The ``foreachBatch`` handler of the entry stream."""

    def __init__(self, out_dir: str, spec: StudySpec = DEFAULT):
        self.out_dir, self.spec = out_dir, spec

    def path(self, table: str) -> str:
        return os.path.join(self.out_dir, table)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"batch={batch_id}"
        raw = nan_to_null(batch, MEET_ENTRIES_SCHEMA)
        (cleaning.quarantined_rows(raw).write.mode("overwrite")
         .parquet(os.path.join(self.path("quarantine"), folder)))

        # Deduplication reads these rows several times; dates and names are parsed once.
        candidates = cleaning.history_candidates(raw, self.spec).persist()
        try:
            accepted = self._append_history(candidates, batch_id, spark)
        finally:
            candidates.unpersist()
        self._append_counts(accepted, batch_id, spark)

    def _append_history(self, candidates: DataFrame, batch_id: int, spark: SparkSession) -> DataFrame:
        """Write the candidates that no earlier row equals; return them as written."""
        fresh = cleaning.dedup_lowest_id(candidates)
        earlier = _earlier(spark, self.path("history"), batch_id, _HISTORY_SCHEMA)
        if earlier is not None:
            years = [r[0] for r in candidates.select("year").distinct().collect()]
            seen = earlier.where(F.col("year").isin(years)).select(*DEDUP_KEY)
            cond = [fresh[k].eqNullSafe(seen[k]) for k in DEDUP_KEY]
            fresh = fresh.join(seen, cond, "left_anti")
        accepted_path = os.path.join(self.path("history"), f"batch={batch_id}")
        # Rows of one year meet in few tasks, so that a batch leaves few files for later ones to list.
        (fresh.hint("rebalance", "year").write.mode("overwrite").partitionBy("year")
         .parquet(accepted_path))
        return _stored(spark, accepted_path, _HISTORY_SCHEMA).drop("batch")

    def _append_counts(self, accepted: DataFrame, batch_id: int, spark: SparkSession) -> None:
        """Write what the accepted rows add to participation and activity."""
        folder = f"batch={batch_id}"
        full_power = accepted.where(F.col("event_type") == self.spec.full_power_event)
        (full_power.groupBy("sex", "year").agg(F.count(F.lit(1)).alias("entries"))
         .write.mode("overwrite").parquet(os.path.join(self.path("participation"), folder)))

        activity = (cleaning.in_study_years(full_power, self.spec)
                    .select(ENTITY, "year", "sex", "weight_class_kg").distinct())
        known = _earlier(spark, self.path("activity"), batch_id, _ACTIVITY_SCHEMA)
        if known is not None:
            activity = activity.join(known.drop("batch"),
                                     [ENTITY, "year", "sex", "weight_class_kg"], "left_anti")
        activity.write.mode("overwrite").parquet(os.path.join(self.path("activity"), folder))


def start_entry_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       recursive: bool = False, spec: StudySpec = DEFAULT) -> StreamingQuery:
    """Start the stream over export files landing in ``landing_dir``.

    A micro-batch takes every file that is waiting, or the ``files_per_batch``
    oldest. Each batch reads the keys of earlier ones, so many small batches
    cost far more than a few large ones.
    Progress is kept in ``out_dir/_checkpoint``; restarting with the same
    folders resumes after the last committed batch. ``available_now`` runs
    until every landed file is processed, then stops.
    """
    reader = (spark.readStream.schema(MEET_ENTRIES_SCHEMA)
              .option("recursiveFileLookup", str(recursive).lower()))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing_dir)
    writer = (source.writeStream.foreachBatch(EntryBatchWriter(out_dir, spec))
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The entry history accumulated so far."""
    return _stored(spark, os.path.join(out_dir, "history"), _HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


def read_participation(spark: SparkSession, out_dir: str) -> DataFrame:
    """Full-power entries per sex and year so far, summed over batch deltas."""
    deltas = _stored(spark, os.path.join(out_dir, "participation"), _PARTICIPATION_SCHEMA)
    return deltas.groupBy("sex", "year").agg(F.sum("entries").alias("entries"))


def read_churn_rate(spark: SparkSession, out_dir: str, rules: DataFrame) -> DataFrame:
    """Annual churn rate from the activity gathered so far.

    A lifter-year counts when some accepted full-power row of that year has a
    class valid for its sex and year, or is a mixed-sex row in a class used by
    such a women's or men's row. The activity table holds one row per distinct
    (lifter, year, sex, class), far fewer than entries.
    """
    from plateau.plans.orders import annual_churn
    activity = _stored(spark, os.path.join(out_dir, "activity"), _ACTIVITY_SCHEMA).drop("batch")
    binary = cleaning.valid_for_era(activity.where(F.col("sex").isin("F", "M")), rules)
    domain = binary.select("weight_class_kg").distinct()
    mixed = activity.where(F.col("sex") == "Mx").join(
        F.broadcast(domain), "weight_class_kg", "left_semi")
    active = binary.select(ENTITY, "year").unionByName(mixed.select(ENTITY, "year"))
    return annual_churn(active.withColumn("date", F.make_date("year", F.lit(1), F.lit(1))),
                        ENTITY, "date")
