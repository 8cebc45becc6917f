"""Readers and writers.

Tables live as ``<base_dir>/<name>.parquet``. Readers pass the declared schema
so Spark neither infers types nor scans footers to guess them, and Catalyst
still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema((SCHEMAS | OPTIONAL_SCHEMAS)[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several input tables; all six by default."""
    return {name: read_table(spark, base_dir, name) for name in (names or SCHEMAS)}


def csv_source(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read CSV files with a header row, with a declared schema or inferred types."""
    reader = (
        spark.read.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files by the names in their header row, in any case and order, with declared types.

    A field without anything is NULL and a quoted empty one is empty text.
    Quotes inside text are doubled. Files of tables with text columns may hold
    line breaks inside quotes, so each such file is read by one task; tables of
    numbers alone are split.
    """
    options = {
        "header": "true",
        "escape": '"',
        "nullValue": "\u0001",  # stands for a field without anything, so that "" stays text
        "multiLine": str(any(isinstance(f.dataType, T.StringType) for f in schema)).lower(),
        "mode": "FAILFAST",
    }
    found = {name.lower(): name for name in spark.read.options(**options).csv(path).columns}
    declared = {f.name.lower(): f for f in schema}
    missing = sorted(set(declared) - set(found))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    # Landing times are cast from text, which keeps their microseconds.
    times = {f.name for f in schema if isinstance(f.dataType, T.TimestampNTZType)}
    as_read = T.StructType(
        [
            T.StructField(name, T.StringType() if key not in declared or key in times else declared[key].dataType)
            for key, name in found.items()
        ]
    )
    rows = spark.read.options(**options).schema(as_read).csv(path)
    return rows.select(*[F.col(f"`{found[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema])


def load_csv_tables(spark: SparkSession, csv_dir: str, base_dir: str, names=None) -> None:
    """Load ``<csv_dir>/<name>.csv`` into the Parquet tables that every job reads from ``base_dir``."""
    for name in names or SCHEMAS:
        table = csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", (SCHEMAS | OPTIONAL_SCHEMAS)[name])
        table.write.mode("overwrite").parquet(table_path(base_dir, name))


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a CSV data set with a header, replacing earlier output.

    Executors write their parts in parallel; the folder is the data set.
    Text is written as stored: leading and trailing spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
