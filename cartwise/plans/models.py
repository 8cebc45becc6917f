"""Learned household scores, approximate answers and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import approx, models
from cartwise.operators.campaigns import campaign_response_flags
from cartwise.operators.rfm import household_rfm_metrics
from cartwise.plans.common import lines, scores, table


def rfm_kmeans_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """k-means clusters on scaled log recency, frequency and spend."""
    return models.rfm_kmeans_clusters(household_rfm_metrics(lines(spark, base_dir)), k)


def churn_propensity(spark: SparkSession, base_dir: str, cutoff: int = 621) -> DataFrame:
    """Probability that each household has stopped shopping after the cutoff."""
    return models.churn_propensity(lines(spark, base_dir), cutoff)


def future_spend_forecast(spark: SparkSession, base_dir: str, cutoff: int = 621) -> DataFrame:
    """Forecast of each household's spend over the 90 days after the cutoff."""
    return models.future_spend_forecast(lines(spark, base_dir), cutoff)


def campaign_response_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a targeted household shops inside the campaign window."""
    l, a, c = lines(spark, base_dir), table(spark, base_dir, "assignments"), table(spark, base_dir, "campaigns")
    return models.campaign_response_propensity(l, a, c, campaign_response_flags(a, c, l))


def redemption_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a targeted household redeems a coupon of the campaign."""
    return models.redemption_propensity(
        lines(spark, base_dir),
        table(spark, base_dir, "assignments"),
        table(spark, base_dir, "campaigns"),
        table(spark, base_dir, "redemptions"),
    )


def campaign_causal_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difference-in-differences spend uplift of each campaign on its targets."""
    return models.campaign_causal_uplift(
        lines(spark, base_dir),
        table(spark, base_dir, "assignments"),
        table(spark, base_dir, "campaigns"),
        table(spark, base_dir, "redemptions"),
    )


def approx_daily_active_households(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct shopping households per day."""
    return approx.approx_daily_active_households(lines(spark, base_dir))


def approx_sales_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of line sales values."""
    return approx.approx_quantiles(lines(spark, base_dir), "sales_value")


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 products bought on the most lines."""
    return approx.top_products_by_lines(lines(spark, base_dir), 100)


def approx_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores and segments from approximate quintile thresholds."""
    return approx.approx_rfm_scores(household_rfm_metrics(lines(spark, base_dir)))


def campaign_holdout_sample(
    spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """A random holdout group within each segment, for later campaign measurement."""
    return approx.holdout_sample(scores(spark, base_dir), fraction, seed)


EXACT_DAILY_ACTIVE_HOUSEHOLDS_SQL = """
SELECT day, count(DISTINCT household_key) AS active_households
FROM basket_lines WHERE household_key IS NOT NULL GROUP BY day"""


def segment_uplift_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difference-in-differences spend uplift of each campaign within each segment."""
    return models.segment_uplift_by_campaign(
        lines(spark, base_dir),
        table(spark, base_dir, "assignments"),
        table(spark, base_dir, "campaigns"),
        scores(spark, base_dir),
    )
