"""CSV exchange: read an export with a declared schema, write a table with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a missing value in exported CSV files.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Rows per written file. A file is read by one task, since quoted values may hold line breaks.
ROWS_PER_FILE = 250_000


def inferred_schema(text: DataFrame) -> T.StructType:
    """Types of text columns whose missing values are NULL: bigint when every
    value is a whole number, double when every value is a number, else string."""
    checks = []
    for i, name in enumerate(text.columns):
        c = F.col(f"`{name}`")
        checks += [F.bool_and(c.rlike(r"^[+-]?\d{1,18}$")).alias(f"whole{i}"),
                   F.bool_and(c.try_cast("double").isNotNull() | c.isNull()).alias(f"number{i}"),
                   F.count(c).alias(f"n{i}")]
    found = text.agg(*checks).first()
    return T.StructType([
        T.StructField(name, T.StringType() if not found[f"n{i}"] or not found[f"number{i}"]
                      else T.LongType() if found[f"whole{i}"] else T.DoubleType())
        for i, name in enumerate(text.columns)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV export.

    Every column is read as text, missing-value tokens become NULL and each
    column is cast by name (a CSV reader schema would bind by position).
    Without a schema, :func:`inferred_schema` reads the data once more to find
    the types. Quoted values may hold line breaks, so one file is read by one
    task: export large tables as many files.
    """
    text = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .csv(path))
    text = text.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c)
                         for c in text.columns])
    schema = schema or inferred_schema(text)
    return text.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV files (one folder) of at most
    ``ROWS_PER_FILE`` rows. Texts keep their outer white space; NULLs are empty fields."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", ROWS_PER_FILE)
     .csv(path))
