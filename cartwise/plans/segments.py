"""Segment reports: sizes, scores, revenue, baskets, discounts and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import segments as ops
from cartwise.plans.common import lines, ratio_sql, round_sql, scores, table
from cartwise.plans.rfm import HOUSEHOLD_RFM_SCORES_SQL


def segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many households are in each segment, and their share of all."""
    return ops.segment_sizes(scores(spark, base_dir))


def unsegmented_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households no segment rule caught (0 with the default rules)."""
    return ops.unsegmented_count(scores(spark, base_dir))


def segment_score_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean R, F and M score of each segment."""
    return ops.segment_score_profile(scores(spark, base_dir))


def revenue_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households and revenue of each segment and its share of all revenue."""
    return ops.revenue_by_segment(scores(spark, base_dir))


def basket_behaviour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per household and spend per trip in each segment."""
    return ops.basket_behaviour(scores(spark, base_dir))


def churn_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households showing churn signals (At Risk or Lost) and their share."""
    return ops.churn_share(scores(spark, base_dir))


def score_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range and mean of the total RFM score."""
    return ops.score_stats(scores(spark, base_dir))


def score_bucket_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households per score value for each of R, F and M."""
    return ops.score_bucket_sizes(scores(spark, base_dir))


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of the total RFM score."""
    return ops.score_distribution(scores(spark, base_dir))


def quintile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value range each score covers, per metric."""
    return ops.quintile_edges(scores(spark, base_dir))


def rfm_score_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households and revenue in each R, F, M score cell, with its segment."""
    return ops.rfm_score_grid(scores(spark, base_dir))


def coupon_value_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each segment's share of the money given away through coupons."""
    return ops.coupon_value_share(lines(spark, base_dir), scores(spark, base_dir))


def discount_spend_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shelf discounts, coupons and coupon matches each segment receives."""
    return ops.discount_spend_by_segment(lines(spark, base_dir), scores(spark, base_dir))


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-population totals for the top of the dashboard."""
    return ops.headline_kpis(lines(spark, base_dir))


def monthly_revenue(spark: SparkSession, base_dir: str, origin=None) -> DataFrame:
    """Revenue and baskets per calendar month and segment."""
    return ops.monthly_revenue(lines(spark, base_dir), scores(spark, base_dir), origin)


def weekly_visits_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly trips, active households and revenue per segment."""
    return ops.weekly_visits_by_segment(lines(spark, base_dir), scores(spark, base_dir))


def segment_top_products(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k products with the most revenue in each segment."""
    return ops.segment_top_products(lines(spark, base_dir), scores(spark, base_dir), k)


def department_mix_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each segment's revenue spent in each product department."""
    return ops.department_mix_by_segment(
        lines(spark, base_dir), scores(spark, base_dir), table(spark, base_dir, "products")
    )


_S = f"WITH scores AS ({HOUSEHOLD_RFM_SCORES_SQL})"

SEGMENT_SIZES_SQL = f"""{_S}
SELECT segment, count(*) AS households,
       {ratio_sql("count(*)", "sum(count(*)) OVER ()")} AS household_share
FROM scores GROUP BY segment"""

UNSEGMENTED_COUNT_SQL = f"""{_S}
SELECT CAST(count(*) FILTER (WHERE segment = 'Others') AS BIGINT) AS unsegmented FROM scores"""

SEGMENT_SCORE_PROFILE_SQL = f"""{_S}
SELECT segment, {round_sql("avg(r_score)", 2)} AS avg_r, {round_sql("avg(f_score)", 2)} AS avg_f,
       {round_sql("avg(m_score)", 2)} AS avg_m
FROM scores GROUP BY segment"""

REVENUE_BY_SEGMENT_SQL = f"""{_S}
SELECT segment, count(*) AS households, CAST(sum(monetary) AS DECIMAL(18,2)) AS revenue,
       {ratio_sql("sum(monetary)", "sum(sum(monetary)) OVER ()")} AS revenue_share
FROM scores GROUP BY segment"""

BASKET_BEHAVIOUR_SQL = f"""{_S}
SELECT segment, avg(CAST(frequency AS DOUBLE)) AS avg_visits,
       {ratio_sql("sum(monetary)", "sum(frequency)")} AS spend_per_trip
FROM scores GROUP BY segment"""

CHURN_SHARE_SQL = f"""{_S}
SELECT CAST(count(*) FILTER (WHERE segment IN ('At Risk', 'Lost')) AS BIGINT) AS churn_households,
       {ratio_sql("count(*) FILTER (WHERE segment IN ('At Risk', 'Lost'))", "count(*)")}
           AS churn_share
FROM scores"""

SCORE_STATS_SQL = f"""{_S}
SELECT min(rfm_score) AS min_score, max(rfm_score) AS max_score,
       avg(CAST(rfm_score AS DOUBLE)) AS mean_score
FROM scores"""

SCORE_BUCKET_SIZES_SQL = f"""{_S}
SELECT CAST(s.score AS INTEGER) AS score,
       (SELECT count(*) FROM scores WHERE r_score = s.score) AS r_count,
       (SELECT count(*) FROM scores WHERE f_score = s.score) AS f_count,
       (SELECT count(*) FROM scores WHERE m_score = s.score) AS m_count
FROM range(1, 6) AS s(score)"""

SCORE_DISTRIBUTION_SQL = f"""{_S}
SELECT rfm_score, count(*) AS households FROM scores GROUP BY rfm_score"""

QUINTILE_EDGES_SQL = f"""{_S}
SELECT 'recency_days' AS metric, r_score AS score, count(*) AS households,
       CAST(min(recency_days) AS DOUBLE) AS min_value, CAST(max(recency_days) AS DOUBLE) AS max_value
FROM scores GROUP BY r_score
UNION ALL
SELECT 'frequency', f_score, count(*), CAST(min(frequency) AS DOUBLE), CAST(max(frequency) AS DOUBLE)
FROM scores GROUP BY f_score
UNION ALL
SELECT 'monetary', m_score, count(*), CAST(min(monetary) AS DOUBLE), CAST(max(monetary) AS DOUBLE)
FROM scores GROUP BY m_score"""

RFM_SCORE_GRID_SQL = f"""{_S}
SELECT r_score, f_score, m_score, segment, count(*) AS households,
       CAST(sum(monetary) AS DECIMAL(18,2)) AS revenue
FROM scores GROUP BY r_score, f_score, m_score, segment"""

_SCORED_LINES = f"""{_S},
scored_lines AS (
    SELECT l.*, s.segment FROM basket_lines l JOIN scores s USING (household_key)
)"""

COUPON_VALUE_SHARE_SQL = f"""{_SCORED_LINES},
per_segment AS (
    SELECT s.segment, CAST(-coalesce(sum(l.coupon_disc), 0) AS DECIMAL(18,2)) AS coupon_value
    FROM scores s LEFT JOIN basket_lines l USING (household_key)
    GROUP BY s.segment
)
SELECT segment, coupon_value, {ratio_sql("coupon_value", "sum(coupon_value) OVER ()")} AS value_share
FROM per_segment"""

DISCOUNT_SPEND_BY_SEGMENT_SQL = f"""{_S},
per_segment AS (
    SELECT s.segment, count(DISTINCT s.household_key) AS households,
           CAST(-coalesce(sum(CASE WHEN l.retail_disc < 0 THEN l.retail_disc END), 0)
                AS DECIMAL(18,2)) AS retail_discount,
           CAST(-coalesce(sum(l.coupon_disc), 0) AS DECIMAL(18,2)) AS coupon_discount,
           CAST(-coalesce(sum(l.coupon_match_disc), 0) AS DECIMAL(18,2)) AS match_discount
    FROM scores s LEFT JOIN basket_lines l USING (household_key)
    GROUP BY s.segment
)
SELECT segment, retail_discount, coupon_discount, match_discount,
       {ratio_sql("retail_discount + coupon_discount + match_discount", "households")}
           AS discount_per_household
FROM per_segment"""

HEADLINE_KPIS_SQL = f"""
WITH t AS (
    SELECT count(DISTINCT household_key) AS households, count(DISTINCT basket_id) AS baskets,
           CAST(coalesce(sum(CASE WHEN sales_value > 0 THEN sales_value END), 0) AS DECIMAL(18,2))
               AS revenue
    FROM basket_lines WHERE household_key IS NOT NULL
)
SELECT households, baskets, revenue, {ratio_sql("revenue", "baskets")} AS spend_per_trip,
       {ratio_sql("revenue", "households")} AS revenue_per_household
FROM t"""

MONTHLY_REVENUE_SQL = f"""{_SCORED_LINES}
SELECT CAST(date_trunc('month', DATE '2022-03-07' + CAST(day - 1 AS INTEGER)) AS DATE) AS month,
       segment,
       CAST(coalesce(sum(CASE WHEN sales_value > 0 THEN sales_value END), 0) AS DECIMAL(18,2))
           AS revenue,
       count(DISTINCT basket_id) AS baskets
FROM scored_lines GROUP BY 1, 2"""

WEEKLY_VISITS_BY_SEGMENT_SQL = f"""{_SCORED_LINES}
SELECT week_no, segment, count(DISTINCT basket_id) AS baskets,
       count(DISTINCT household_key) AS active_households,
       CAST(coalesce(sum(CASE WHEN sales_value > 0 THEN sales_value END), 0) AS DECIMAL(18,2))
           AS revenue
FROM scored_lines GROUP BY week_no, segment"""

SEGMENT_TOP_PRODUCTS_SQL = f"""{_SCORED_LINES},
per_product AS (
    SELECT segment, product_id,
           CAST(coalesce(sum(CASE WHEN sales_value > 0 THEN sales_value END), 0) AS DECIMAL(18,2))
               AS revenue
    FROM scored_lines WHERE product_id IS NOT NULL GROUP BY segment, product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, product_id) AS rank
    FROM per_product
)
SELECT segment, product_id, revenue, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5"""

DEPARTMENT_MIX_BY_SEGMENT_SQL = f"""{_SCORED_LINES},
per_dept AS (
    SELECT segment,
           coalesce(nullif(upper(trim(p.department)), ''), 'UNKNOWN') AS department,
           CAST(sum(sales_value) AS DECIMAL(18,2)) AS revenue
    FROM scored_lines l LEFT JOIN products p USING (product_id)
    WHERE sales_value > 0
    GROUP BY 1, 2
)
SELECT segment, department, revenue,
       {ratio_sql("revenue", "sum(revenue) OVER (PARTITION BY segment)")} AS revenue_share
FROM per_dept"""



def store_segment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households and revenue of each segment in each store, with the store's revenue share."""
    return ops.store_segment_mix(lines(spark, base_dir), scores(spark, base_dir))


STORE_SEGMENT_MIX_SQL = f"""{_S},
per_pair AS (
    SELECT store_id, household_key,
           sum(CASE WHEN sales_value > 0 THEN sales_value END) AS revenue
    FROM basket_lines WHERE household_key IS NOT NULL AND store_id IS NOT NULL
    GROUP BY store_id, household_key
),
per_segment AS (
    SELECT p.store_id, s.segment, count(*) AS households,
           CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(18,2)) AS revenue
    FROM per_pair p JOIN scores s USING (household_key)
    GROUP BY p.store_id, s.segment
)
SELECT store_id, segment, households, revenue,
       {ratio_sql("revenue", "sum(revenue) OVER (PARTITION BY store_id)")} AS revenue_share
FROM per_segment"""
