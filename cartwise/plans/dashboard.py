"""The whole dashboard from one scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import campaigns as camp
from cartwise.operators import coupons as coup
from cartwise.operators import demographics as demo
from cartwise.operators import segments as seg
from cartwise.plans import campaigns, coupons, segments
from cartwise.plans.common import lines, scores, table
from cartwise.sources.versioned import scratch_table_path


def dashboard_refresh(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every report table of the dashboard and return its segment page.

    Households are scored once; the written export is read again as the scored
    table of all other reports. Tables go to ``<output_dir>/<name>`` and replace
    those of an earlier run; the default is a fresh folder in the shared
    checkpoint folder.
    """
    folder = (output_dir or scratch_table_path(spark, "dashboard")).rstrip("/")

    def written(name: str, report: DataFrame) -> DataFrame:
        report.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    purchases = lines(spark, base_dir)
    export = written(
        "rfm_segment_export", demo.segment_export(scores(spark, base_dir), table(spark, base_dir, "demographics"))
    )
    flags = camp.campaign_response_flags(
        table(spark, base_dir, "assignments"), table(spark, base_dir, "campaigns"), purchases
    )
    redeemed = coup.household_redemptions(export, table(spark, base_dir, "redemptions"))
    written("headline_kpis", seg.headline_kpis(purchases))
    written("monthly_revenue", seg.monthly_revenue(purchases, export))
    written("segment_mix_by_demographics", demo.segment_mix_by_demographics(export))
    response = written("campaign_response_by_segment", camp.campaign_response_by_segment(flags, export))
    redemption = written("coupon_redemption_by_segment", coup.coupon_redemption_by_segment(redeemed))
    products = written("segment_top_products", seg.segment_top_products(purchases, export))

    first = products.where("rank = 1").select("segment", F.col("product_id").alias("top_product_id"))
    return (
        seg.segment_sizes(export)
        .join(seg.revenue_by_segment(export).drop("households"), "segment")
        .join(seg.segment_score_profile(export), "segment")
        .join(seg.basket_behaviour(export), "segment")
        .join(first, "segment", "left")
        .join(response.drop("overall_rate"), "segment", "left")
        .join(redemption.select("segment", "redemption_rate", "avg_redemptions"), "segment", "left")
        .fillna(0, ["targeted_households"])
    )


DASHBOARD_REFRESH_SQL = f"""
SELECT segment, s.households, household_share, revenue, revenue_share, avg_r, avg_f, avg_m, avg_visits,
       spend_per_trip, product_id AS top_product_id, response_rate,
       coalesce(targeted_households, 0) AS targeted_households, redemption_rate, avg_redemptions
FROM ({segments.SEGMENT_SIZES_SQL}) s
JOIN ({segments.REVENUE_BY_SEGMENT_SQL}) USING (segment)
JOIN ({segments.SEGMENT_SCORE_PROFILE_SQL}) USING (segment)
JOIN ({segments.BASKET_BEHAVIOUR_SQL}) USING (segment)
LEFT JOIN (SELECT segment, product_id FROM ({segments.SEGMENT_TOP_PRODUCTS_SQL}) WHERE rank = 1) USING (segment)
LEFT JOIN ({campaigns.CAMPAIGN_RESPONSE_BY_SEGMENT_SQL}) USING (segment)
LEFT JOIN ({coupons.COUPON_REDEMPTION_BY_SEGMENT_SQL}) USING (segment)"""
