"""Household RFM metrics, scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.functions.segments import SEGMENT_CASE_SQL
from cartwise.operators import rfm as ops
from cartwise.sources import read_table


def household_rfm_metrics(
    spark: SparkSession, base_dir: str, reference_day: int | None = None
) -> DataFrame:
    """Recency, frequency and monetary value of every household that shops."""
    return ops.household_rfm_metrics(read_table(spark, base_dir, "basket_lines"), reference_day)


def household_rfm_scores(
    spark: SparkSession, base_dir: str, reference_day: int | None = None
) -> DataFrame:
    """Quintile R, F, M scores, their total and the segment of every household."""
    return ops.household_rfm_scores(read_table(spark, base_dir, "basket_lines"), reference_day)


HOUSEHOLD_RFM_METRICS_SQL = """
SELECT household_key,
       CAST((SELECT max(day) + 1 FROM basket_lines) - max(day) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT basket_id) AS BIGINT) AS frequency,
       CAST(coalesce(sum(CASE WHEN sales_value > 0 THEN sales_value END), 0) AS DECIMAL(18,2))
           AS monetary
FROM basket_lines
WHERE household_key IS NOT NULL
GROUP BY household_key
"""

# Scores from the interpolated quantile edges over ranks: bucket = 1 when
# n = 1, else max(1, ceil(5 (rank - 1) / (n - 1))), in integer arithmetic.
HOUSEHOLD_RFM_SCORES_SQL = f"""
WITH metrics AS ({HOUSEHOLD_RFM_METRICS_SQL}),
ranked AS (
    SELECT *,
           count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency_days, household_key) AS r_rank,
           row_number() OVER (ORDER BY frequency, household_key) AS f_rank,
           rank() OVER (ORDER BY monetary) AS m_rank
    FROM metrics
),
scored AS (
    SELECT household_key, recency_days, frequency, monetary,
           CAST(6 - CASE WHEN n = 1 THEN 1
                    ELSE greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) END AS INTEGER)
               AS r_score,
           CAST(CASE WHEN n = 1 THEN 1
                ELSE greatest(1, (5 * (f_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
           CAST(CASE WHEN n = 1 THEN 1
                ELSE greatest(1, (5 * (m_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
    FROM ranked
)
SELECT household_key, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
       {SEGMENT_CASE_SQL} AS segment
FROM scored
"""


def recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days since each household's last purchase, from the default reference day."""
    return ops.recency(read_table(spark, base_dir, "basket_lines"))


def frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct baskets of each household."""
    return ops.frequency(read_table(spark, base_dir, "basket_lines"))


def monetary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive spend of each household."""
    return ops.monetary(read_table(spark, base_dir, "basket_lines"))


RECENCY_SQL = f"SELECT household_key, recency_days FROM ({HOUSEHOLD_RFM_METRICS_SQL})"
FREQUENCY_SQL = f"SELECT household_key, frequency FROM ({HOUSEHOLD_RFM_METRICS_SQL})"
MONETARY_SQL = f"SELECT household_key, monetary FROM ({HOUSEHOLD_RFM_METRICS_SQL})"
