"""Coupon redemption jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import coupons as ops
from cartwise.plans.common import ratio_sql, round_sql, scores, table
from cartwise.plans.rfm import HOUSEHOLD_RFM_SCORES_SQL


def _flags(spark, base_dir):
    return ops.household_redemptions(scores(spark, base_dir), table(spark, base_dir, "redemptions"))


def household_redemptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scored household with its segment, redemption count and flag."""
    return _flags(spark, base_dir)


def redemption_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of scored households that redeemed at least one coupon."""
    return ops.redemption_overall(_flags(spark, base_dir))


def redemption_concentration(
    spark: SparkSession, base_dir: str, segment: str = "Champions"
) -> DataFrame:
    """One segment's share of all redemptions against its share of households."""
    return ops.redemption_concentration(_flags(spark, base_dir), segment)


def coupon_redemption_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redemption rate and mean redemptions per household of each segment."""
    return ops.coupon_redemption_by_segment(_flags(spark, base_dir))


def redemptions_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redemptions, redeeming households and redeeming share of the targeted per campaign."""
    return ops.redemptions_by_campaign(
        table(spark, base_dir, "redemptions"),
        table(spark, base_dir, "assignments"),
        table(spark, base_dir, "campaigns"),
    )


HOUSEHOLD_REDEMPTIONS_SQL = f"""
WITH scores AS ({HOUSEHOLD_RFM_SCORES_SQL}),
c AS (SELECT household_key, count(coupon_upc) AS n FROM redemptions GROUP BY household_key)
SELECT s.household_key, s.segment, CAST(coalesce(c.n, 0) AS BIGINT) AS redemption_count,
       CAST(CASE WHEN coalesce(c.n, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS redeemed
FROM scores s LEFT JOIN c USING (household_key)"""

_F = f"WITH flags AS ({HOUSEHOLD_REDEMPTIONS_SQL})"

REDEMPTION_OVERALL_SQL = f"""{_F}
SELECT avg(CAST(redeemed AS DOUBLE)) AS redemption_rate FROM flags"""

REDEMPTION_CONCENTRATION_SQL = f"""{_F}
SELECT CAST(coalesce(sum(redemption_count) FILTER (WHERE segment = 'Champions'), 0) AS BIGINT)
           AS segment_redemptions,
       CAST(coalesce(sum(redemption_count) FILTER (WHERE segment <> 'Champions'), 0) AS BIGINT)
           AS other_redemptions,
       {ratio_sql("sum(redemption_count) FILTER (WHERE segment = 'Champions')", "sum(redemption_count)")}
           AS redemption_share,
       {ratio_sql("count(*) FILTER (WHERE segment = 'Champions')", "count(*)")} AS household_share
FROM flags"""

COUPON_REDEMPTION_BY_SEGMENT_SQL = f"""{_F}
SELECT segment, count(*) AS households, {round_sql("avg(redeemed)", 3)} AS redemption_rate,
       {round_sql("avg(redemption_count)", 2)} AS avg_redemptions
FROM flags GROUP BY segment"""

REDEMPTIONS_BY_CAMPAIGN_SQL = f"""
WITH r AS (SELECT * FROM redemptions WHERE campaign IS NOT NULL AND coupon_upc IS NOT NULL),
t AS (SELECT DISTINCT campaign, household_key FROM assignments)
SELECT c.campaign,
       (SELECT count(*) FROM r WHERE r.campaign = c.campaign) AS redemptions,
       (SELECT count(DISTINCT household_key) FROM r WHERE r.campaign = c.campaign)
           AS redeeming_households,
       (SELECT count(*) FROM t WHERE t.campaign = c.campaign) AS targeted_households,
       {ratio_sql("(SELECT count(*) FROM t WHERE t.campaign = c.campaign AND t.household_key IN (SELECT household_key FROM r WHERE r.campaign = c.campaign))", "(SELECT count(*) FROM t WHERE t.campaign = c.campaign)")}
           AS redeeming_targeted_share
FROM campaigns c"""


def redemption_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each segment's households that redeemed a coupon."""
    return ops.redemption_rate_by_segment(_flags(spark, base_dir))


def avg_redemptions_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean redemptions per household of each segment."""
    return ops.avg_redemptions_by_segment(_flags(spark, base_dir))


REDEMPTION_RATE_BY_SEGMENT_SQL = (
    f"SELECT segment, redemption_rate FROM ({COUPON_REDEMPTION_BY_SEGMENT_SQL})"
)

AVG_REDEMPTIONS_BY_SEGMENT_SQL = (
    f"SELECT segment, avg_redemptions FROM ({COUPON_REDEMPTION_BY_SEGMENT_SQL})"
)


def redemption_lag_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from campaign start to coupon redemption, per campaign type."""
    return ops.redemption_lag_by_type(
        table(spark, base_dir, "redemptions"), table(spark, base_dir, "campaigns")
    )


REDEMPTION_LAG_BY_TYPE_SQL = """
WITH l AS (
    SELECT c.description, CAST(r.day - c.start_day AS DOUBLE) AS lag_days
    FROM redemptions r JOIN campaigns c USING (campaign)
    WHERE r.coupon_upc IS NOT NULL
)
SELECT description, count(*) AS redemptions, avg(lag_days) AS mean_lag_days,
       quantile_cont(lag_days, 0.5) AS median_lag_days,
       CAST(min(lag_days) AS INTEGER) AS min_lag_days, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY description"""


def coupon_habit_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much redeemed coupon value goes to households that already bought the product, by segment."""
    return ops.coupon_habit_spend(
        *(table(spark, base_dir, name) for name in ("basket_lines", "redemptions", "coupons", "coupon_products")),
        scores(spark, base_dir),
    )


COUPON_HABIT_SPEND_SQL = f"""
WITH scores AS ({HOUSEHOLD_RFM_SCORES_SQL}),
r AS (
    SELECT segment, face_value, EXISTS (
        SELECT 1 FROM coupon_products p JOIN basket_lines l USING (product_id)
        WHERE p.coupon_upc = r.coupon_upc AND l.household_key = r.household_key AND l.day < r.day) AS habit
    FROM redemptions r JOIN coupons USING (coupon_upc) JOIN scores USING (household_key)
),
g AS (
    SELECT s.segment, (SELECT count(*) FROM r WHERE r.segment = s.segment) AS redemptions,
           (SELECT coalesce(sum(face_value), 0) FROM r WHERE r.segment = s.segment) AS value,
           (SELECT coalesce(sum(face_value), 0) FROM r WHERE r.segment = s.segment AND habit) AS habit_value
    FROM (SELECT DISTINCT segment FROM scores) s
)
SELECT segment, redemptions, value, {ratio_sql("value", "sum(value) OVER ()")}, habit_value,
       {ratio_sql("habit_value", "value")}
FROM g"""
