"""Readers, writers and versioned tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.plans.segments import segment_sizes
from cartwise.sources import csv_sink, csv_source, csv_table, load_csv_tables, read_table
from cartwise.sources.schemas import SCHEMAS


def test_declared_schemas_read_every_table(spark, sf001):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, sf001, name)
        assert [f.name for f in df.schema.fields] == schema.fieldNames()
        assert df.count() > 0


def test_csv_round_trip_with_declared_and_inferred_schema(spark, scratch):
    df = spark.createDataFrame(
        [(1, " padded ", Decimal("1.50")), (2, None, Decimal("-0.25"))],
        "k long, label string, amount decimal(18,2)",
    )
    path = f"{scratch}/csv"
    csv_sink(df, path)
    declared = csv_source(spark, path, df.schema)
    assert sorted(declared.collect()) == sorted(df.collect())
    inferred = csv_source(spark, path)
    assert inferred.columns == df.columns and inferred.count() == 2


def test_csv_tables_hold_the_same_rows(spark, scratch):
    # Made-up profiles with text that CSV files often spoil.
    texts = [None, "", " ", " padded ", 'say "hi"', "a,b", "two\nlines", "Éclair\\", "null"]
    rows = [(k, text, dt.datetime(2024, 1, 2, 3, 4, 5, k)) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "HOUSEHOLD_KEY long, age_desc string, Loaded_At timestamp_ntz")
    df.withColumn("Loaded_At", F.col("Loaded_At").cast("string")).select("Loaded_At", "age_desc", "HOUSEHOLD_KEY").write.csv(
        f"{scratch}/t.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    schema = T.StructType([f for f in SCHEMAS["demographics"] if f.name in ("household_key", "age_desc", "loaded_at")])
    assert sorted(map(tuple, csv_table(spark, f"{scratch}/t.csv", schema).collect())) == rows


def test_segments_from_csv_copies(spark, sf001, scratch):
    lines = read_table(spark, sf001, "basket_lines")
    lines.withColumn("loaded_at", F.col("loaded_at").cast("string")).write.csv(f"{scratch}/basket_lines.csv", header=True)
    load_csv_tables(spark, scratch, f"{scratch}/tables", ["basket_lines"])
    assert sorted(segment_sizes(spark, f"{scratch}/tables").collect()) == sorted(segment_sizes(spark, sf001).collect())
