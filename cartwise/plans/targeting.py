"""Jobs that choose households and products for the next campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import recommendations, uplift
from cartwise.plans.common import lines, table


def product_recommendations(spark: SparkSession, base_dir: str, k: int = 10, cutoff: int = 621) -> DataFrame:
    """For each household, the products it has never bought but is most likely to start buying."""
    return recommendations.product_recommendations(lines(spark, base_dir), k, cutoff)


def campaign_uplift_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the next campaign would raise each household's spend."""
    return uplift.campaign_uplift_targets(
        lines(spark, base_dir), table(spark, base_dir, "campaigns"), table(spark, base_dir, "campaign_contacts")
    )


def campaign_uplift_by_fifth(spark: SparkSession, base_dir: str) -> DataFrame:
    """What past campaigns added among the households expected to be moved most, down to those moved least."""
    return uplift.campaign_uplift_by_fifth(
        lines(spark, base_dir), table(spark, base_dir, "campaigns"), table(spark, base_dir, "campaign_contacts")
    )
