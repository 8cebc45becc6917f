"""Streaming jobs, each run over everything that has landed, returning its final table."""

from __future__ import annotations

from cartwise.plans.campaigns import CAMPAIGN_RESPONSE_FLAGS_SQL
from cartwise.plans.segments import SEGMENT_SIZES_SQL
from cartwise.streaming.campaign_response import streaming_campaign_response
from cartwise.streaming.daily_revenue import streaming_daily_revenue
from cartwise.streaming.household_metrics import streaming_household_metrics
from cartwise.streaming.segment_sizes import streaming_segment_sizes

__all__ = [
    "streaming_campaign_response",
    "streaming_daily_revenue",
    "streaming_household_metrics",
    "streaming_segment_sizes",
]

STREAMING_HOUSEHOLD_METRICS_SQL = """
SELECT household_key, max(day) AS last_day, count(DISTINCT basket_id) AS frequency,
       CAST(coalesce(sum(CASE WHEN sales_value > 0 THEN sales_value END), 0) AS DECIMAL(18,2))
           AS monetary
FROM basket_lines WHERE household_key IS NOT NULL GROUP BY household_key"""

STREAMING_DAILY_REVENUE_SQL = """
WITH t AS (
    SELECT *, loaded_at >= CAST(DATE '2022-03-07' + CAST(day - 1 + 4 AS INTEGER) AS TIMESTAMP)
               AS late
    FROM basket_lines
)
SELECT day, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS lines,
       count(DISTINCT basket_id) FILTER (WHERE NOT late) AS baskets,
       CAST(coalesce(sum(CASE WHEN sales_value > 0 AND NOT late THEN sales_value END), 0)
            AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines
FROM t GROUP BY day"""

STREAMING_CAMPAIGN_RESPONSE_SQL = CAMPAIGN_RESPONSE_FLAGS_SQL

STREAMING_SEGMENT_SIZES_SQL = SEGMENT_SIZES_SQL
