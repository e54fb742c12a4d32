"""Readers for the competition tables, each with a declared schema.

The export is read with the schema below and never inferred, so a file with a
drifted type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

MEET_ENTRIES_SCHEMA = T.StructType([
    T.StructField("entry_id", L, False),
    T.StructField("lifter_name", S),
    T.StructField("meet_date", S),
    T.StructField("sex", S),
    T.StructField("age", D),
    T.StructField("meet_name", S),
    T.StructField("federation", S),
    T.StructField("division", S),
    T.StructField("bodyweight_kg", D),
    T.StructField("weight_class_kg", S),
    T.StructField("best3_squat_kg", D),
    T.StructField("best3_bench_kg", D),
    T.StructField("best3_deadlift_kg", D),
    T.StructField("equipment", S),
    T.StructField("event_type", S),
    T.StructField("squat1_kg", D),
    T.StructField("squat2_kg", D),
    T.StructField("squat3_kg", D),
    T.StructField("bench1_kg", D),
    T.StructField("bench2_kg", D),
    T.StructField("bench3_kg", D),
    T.StructField("deadlift1_kg", D),
    T.StructField("deadlift2_kg", D),
    T.StructField("deadlift3_kg", D),
    T.StructField("total_kg", D),
    T.StructField("goodlift", D),
    T.StructField("sanctioned", S),
    T.StructField("loaded_at", T.TimestampType()),
])

RECORD_TOTALS_SCHEMA = T.StructType([
    T.StructField("sex", S),
    T.StructField("weight_class_kg", S),
    T.StructField("record_total_kg", D),
])

CLASS_RULES_SCHEMA = T.StructType([
    T.StructField("sex", S),
    T.StructField("weight_class_kg", S),
    T.StructField("from_year", I),
    T.StructField("to_year", I),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("o_orderkey", L),
    T.StructField("o_custkey", L),
    T.StructField("o_orderstatus", S),
    T.StructField("o_totalprice", D),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", S),
])


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")


def nan_to_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Missing numbers are SQL NULL: a NaN would compare greater than any value."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def read_meet_entries(spark: SparkSession, path: str) -> DataFrame:
    """Raw meet entries, one row per export row."""
    raw = spark.read.schema(MEET_ENTRIES_SCHEMA).parquet(path)
    return nan_to_null(raw, MEET_ENTRIES_SCHEMA)


def read_record_totals(spark: SparkSession, path: str) -> DataFrame:
    """Record total per sex and current weight class."""
    return spark.read.schema(RECORD_TOTALS_SCHEMA).parquet(path)


def read_class_rules(spark: SparkSession, path: str) -> DataFrame:
    """Weight classes with the first and last year each is valid in."""
    return spark.read.schema(CLASS_RULES_SCHEMA).parquet(path)


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Order history (customer, order date), used as a second event history."""
    return spark.read.schema(ORDERS_SCHEMA).parquet(path)


def meet_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_meet_entries(spark, table_path(source_dir, "meet_entries"))


def record_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_record_totals(spark, table_path(source_dir, "record_totals"))


def class_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_class_rules(spark, table_path(source_dir, "class_rules"))


def orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_orders(spark, table_path(source_dir, "orders"))
