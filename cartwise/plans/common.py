"""Inputs shared by the jobs: the raw tables and the scored household table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators.rfm import household_rfm_scores
from cartwise.sources import read_table


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "basket_lines")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored households with the default reference day."""
    return household_rfm_scores(lines(spark, base_dir))


def ratio_sql(num: str, den: str) -> str:
    """DuckDB text of num / den as a double, NULL when den is 0."""
    return f"(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0))"


def round_sql(expr: str, digits: int) -> str:
    """DuckDB text of half-to-even rounding at ``digits`` decimals."""
    scale = 10**digits
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"
