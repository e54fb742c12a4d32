"""Small lookup tables: building them, checking their keys, broadcasting them.

A lookup is broadcast only after its size is checked against a bound; a lookup
over the bound is joined with a shuffle instead, so an unexpectedly large
table degrades to a slower plan rather than exhausting executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookups with at most this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


class DuplicateKeyError(ValueError):
    """A lookup that must be unique on its key repeats a key."""


def lookup_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A table from literal rows, such as the metrics of a few fitted models."""
    return spark.createDataFrame(list(rows), schema)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows, reading at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` as is."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value occurring more than once, with its row count.

    Null key values group like any other value.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def require_unique_keys(df: DataFrame, keys: Sequence[str], name: str = "lookup") -> DataFrame:
    """Return ``df`` if no key repeats; raise :class:`DuplicateKeyError` otherwise.

    Used before a many-to-one join so that a repeated key stops the job
    instead of silently multiplying the joined rows.
    """
    dupes = repeated_keys(df, keys).limit(5).collect()
    if dupes:
        shown = ", ".join(str(tuple(r)) for r in dupes)
        raise DuplicateKeyError(f"{name} repeats keys {list(keys)}: {shown}")
    return df
