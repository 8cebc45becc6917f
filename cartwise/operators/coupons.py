"""Coupon redemption by household, segment and campaign.

Redemptions are reduced to one count per household (or per campaign) before
they meet the household table, so the join moves one row per household.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import ratio, round_half_even


def redemption_counts(redemptions: DataFrame) -> DataFrame:
    """Rows with a coupon per household; repeated rows count each time."""
    return redemptions.groupBy("household_key").agg(
        F.count("coupon_upc").alias("redemption_count")
    )


def household_redemptions(scores: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Every scored household with its segment, redemption count and 0/1 flag."""
    counts = redemption_counts(redemptions)
    joined = scores.select("household_key", "segment").join(counts, "household_key", "left")
    count = F.coalesce(F.col("redemption_count"), F.lit(0)).cast("long")
    return joined.select(
        "household_key",
        "segment",
        count.alias("redemption_count"),
        F.when(count > 0, 1).otherwise(0).cast("int").alias("redeemed"),
    )


def redemption_overall(flags: DataFrame) -> DataFrame:
    return flags.agg(F.avg(F.col("redeemed").cast("double")).alias("redemption_rate"))


def redemption_concentration(flags: DataFrame, segment: str = "Champions") -> DataFrame:
    """One segment's share of all redemptions against its share of households."""
    mine = F.col("segment") == F.lit(segment)
    totals = flags.agg(
        F.coalesce(F.sum(F.when(mine, F.col("redemption_count"))), F.lit(0)).cast("long").alias(
            "segment_redemptions"
        ),
        F.coalesce(F.sum(F.when(~mine, F.col("redemption_count"))), F.lit(0)).cast("long").alias(
            "other_redemptions"
        ),
        F.coalesce(F.sum("redemption_count"), F.lit(0)).alias("_all"),
        F.count_if(mine).alias("_mine"),
        F.count(F.lit(1)).alias("_households"),
    )
    return totals.select(
        "segment_redemptions",
        "other_redemptions",
        ratio("segment_redemptions", "_all").alias("redemption_share"),
        ratio("_mine", "_households").alias("household_share"),
    )


def coupon_redemption_by_segment(flags: DataFrame) -> DataFrame:
    return flags.groupBy("segment").agg(
        F.count(F.lit(1)).alias("households"),
        round_half_even(F.avg(F.col("redeemed").cast("double")), 3).alias("redemption_rate"),
        round_half_even(F.avg(F.col("redemption_count").cast("double")), 2).alias(
            "avg_redemptions"
        ),
    )


def redemptions_by_campaign(
    redemptions: DataFrame, assignments: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Redemptions, redeeming households and redeeming share of the targeted, per campaign."""
    redeemed = redemptions.where(F.col("campaign").isNotNull() & F.col("coupon_upc").isNotNull())
    per_household = redeemed.groupBy("campaign", "household_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    targeted = assignments.select("campaign", "household_key").distinct().withColumn(
        "_targeted", F.lit(1)
    )
    both = per_household.join(targeted, ["campaign", "household_key"], "full")
    per = both.groupBy("campaign").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("redemptions"),
        F.count("n").alias("redeeming_households"),
        F.count("_targeted").alias("targeted_households"),
        F.count_if(F.col("n").isNotNull() & F.col("_targeted").isNotNull()).alias("_both"),
    )
    return campaigns.select("campaign").join(per, "campaign", "left").select(
        "campaign",
        F.coalesce(F.col("redemptions"), F.lit(0)).cast("long").alias("redemptions"),
        F.coalesce(F.col("redeeming_households"), F.lit(0)).cast("long").alias(
            "redeeming_households"
        ),
        F.coalesce(F.col("targeted_households"), F.lit(0)).cast("long").alias(
            "targeted_households"
        ),
        ratio("_both", "targeted_households").alias("redeeming_targeted_share"),
    )


def redemption_rate_by_segment(flags: DataFrame) -> DataFrame:
    """Share of each segment's households that redeemed, 3 decimals."""
    return coupon_redemption_by_segment(flags).select("segment", "redemption_rate")


def avg_redemptions_by_segment(flags: DataFrame) -> DataFrame:
    """Mean redemptions per household of each segment, zeros included, 2 decimals."""
    return coupon_redemption_by_segment(flags).select("segment", "avg_redemptions")


def redemption_lag_by_type(redemptions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Days from a campaign's start to each coupon redemption, summarised per campaign type.

    Redemptions with a coupon and a catalogue campaign count, repeats
    included; the median is exact and interpolated.
    """
    from cartwise.operators.ranking import exact_percentiles

    lags = (
        redemptions.where(F.col("coupon_upc").isNotNull() & F.col("campaign").isNotNull())
        .join(campaigns.select("campaign", "description", "start_day"), "campaign")
        .select("description", (F.col("day") - F.col("start_day")).cast("double").alias("lag_days"))
    )
    summary = lags.groupBy("description").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.min("lag_days").cast("int").alias("min_lag_days"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )
    median = exact_percentiles(lags, "lag_days", (0.5,), ["description"]).select(
        "description", F.col("p0").alias("median_lag_days")
    )
    return summary.join(median, "description").select(
        "description", "redemptions", "mean_lag_days", "median_lag_days", "min_lag_days",
        "max_lag_days",
    )


def coupon_habit_spend(
    lines: DataFrame, redemptions: DataFrame, coupons: DataFrame, coupon_products: DataFrame, scores: DataFrame
) -> DataFrame:
    """Redeemed coupon value per segment, and how much of it went to products the household bought before.

    A household's first purchase day of each product settles every redemption,
    so no redemption is matched with single purchase lines.
    """
    values = coupons.groupBy("coupon_upc").agg(F.max("face_value").alias("face_value"))
    redeemed = redemptions.groupBy("household_key", "coupon_upc", "day").agg(F.count(F.lit(1)).alias("times"))
    redeemed = redeemed.join(values, "coupon_upc")
    first_bought = (
        lines.where(F.col("household_key").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("household_key", "product_id")
        .agg(F.min("day").alias("first_day"))
    )
    listed = coupon_products.select("coupon_upc", "product_id").distinct()
    known = (
        redeemed.select("household_key", "coupon_upc")
        .distinct()
        .join(listed, "coupon_upc")
        .join(first_bought, ["household_key", "product_id"])
        .groupBy("household_key", "coupon_upc")
        .agg(F.min("first_day").alias("first_day"))
    )
    value = F.col("times") * F.col("face_value")
    members = scores.select("household_key", "segment")
    per = (
        members.join(redeemed.join(known, ["household_key", "coupon_upc"], "left"), "household_key", "left")
        .groupBy("segment")
        .agg(
            F.coalesce(F.sum("times"), F.lit(0)).alias("redemptions"),
            F.coalesce(F.sum(value), F.lit(0)).cast("decimal(18,2)").alias("redeemed_value"),
            F.coalesce(F.sum(F.when(F.col("first_day") < F.col("day"), value)), F.lit(0))
            .cast("decimal(18,2)")
            .alias("habit_value"),
        )
    )
    total = F.sum("redeemed_value").over(Window.partitionBy())  # one row a segment
    return per.select(
        "segment",
        "redemptions",
        "redeemed_value",
        ratio("redeemed_value", total).alias("value_share"),
        "habit_value",
        ratio("habit_value", "redeemed_value").alias("habit_share"),
    )
