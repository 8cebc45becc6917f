"""Reports over the scored household table (one row per household).

The scored table is small next to the purchase lines, and every report here
is one aggregation of it, grouped by segment or by score. Shares use a total
computed from the same aggregated rows, so no report re-reads the lines.
Reports that also need the lines reduce them per household (or per household
and basket) before joining the segments, so the join moves aggregates, not
lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import ratio, round_half_even
from cartwise.functions.segments import OTHERS
from cartwise.operators.rfm import MONEY, money_sum, positive_sales

CHURN_SEGMENTS = ("At Risk", "Lost")


def _share_of_total(df: DataFrame, value: str, share: str, over: Sequence[str] = ()) -> DataFrame:
    """Add value / total of value (per ``over`` groups) on already aggregated rows."""
    if over:
        return df.withColumn(share, ratio(F.col(value), F.sum(value).over(Window.partitionBy(*over))))
    total = df.agg(F.sum(value).alias("_total"))
    return df.crossJoin(F.broadcast(total)).withColumn(
        share, ratio(F.col(value), F.col("_total"))
    ).drop("_total")


def segment_sizes(scores: DataFrame) -> DataFrame:
    counted = scores.groupBy("segment").agg(F.count(F.lit(1)).alias("households"))
    return _share_of_total(counted, "households", "household_share").select(
        "segment", "households", "household_share"
    )


def unsegmented_count(scores: DataFrame, default: str = OTHERS) -> DataFrame:
    return scores.agg(F.count_if(F.col("segment") == default).cast("long").alias("unsegmented"))


def segment_score_profile(scores: DataFrame) -> DataFrame:
    return scores.groupBy("segment").agg(
        round_half_even(F.avg("r_score"), 2).alias("avg_r"),
        round_half_even(F.avg("f_score"), 2).alias("avg_f"),
        round_half_even(F.avg("m_score"), 2).alias("avg_m"),
    )


def revenue_by_segment(scores: DataFrame) -> DataFrame:
    per = scores.groupBy("segment").agg(
        F.count(F.lit(1)).alias("households"), money_sum("monetary").alias("revenue")
    )
    return _share_of_total(per, "revenue", "revenue_share").select(
        "segment", "households", "revenue", "revenue_share"
    )


def basket_behaviour(scores: DataFrame) -> DataFrame:
    return scores.groupBy("segment").agg(
        F.avg(F.col("frequency").cast("double")).alias("avg_visits"),
        ratio(F.sum("monetary"), F.sum("frequency")).alias("spend_per_trip"),
    )


def churn_share(scores: DataFrame, churn_segments: Sequence[str] = CHURN_SEGMENTS) -> DataFrame:
    return scores.agg(
        F.count_if(F.col("segment").isin(*churn_segments)).cast("long").alias("churn_households"),
        ratio(F.count_if(F.col("segment").isin(*churn_segments)), F.count(F.lit(1))).alias(
            "churn_share"
        ),
    )


def score_stats(scores: DataFrame) -> DataFrame:
    return scores.agg(
        F.min("rfm_score").cast("int").alias("min_score"),
        F.max("rfm_score").cast("int").alias("max_score"),
        F.avg(F.col("rfm_score").cast("double")).alias("mean_score"),
    )


def score_bucket_sizes(scores: DataFrame, q: int = 5) -> DataFrame:
    """Households per score value for each of R, F, M; every score 1..q appears."""
    long = scores.select(
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("metric"), F.col("r_score").alias("score")),
                F.struct(F.lit("f").alias("metric"), F.col("f_score").alias("score")),
                F.struct(F.lit("m").alias("metric"), F.col("m_score").alias("score")),
            )
        ).alias("s")
    ).select("s.metric", "s.score")
    counts = long.groupBy("score").agg(
        *[F.count_if(F.col("metric") == m).cast("long").alias(f"{m}_count") for m in "rfm"]
    )
    grid = scores.sparkSession.range(1, q + 1).select(F.col("id").cast("int").alias("score"))
    return grid.join(counts, "score", "left").select(
        "score", *[F.coalesce(F.col(f"{m}_count"), F.lit(0)).alias(f"{m}_count") for m in "rfm"]
    )


def score_distribution(scores: DataFrame) -> DataFrame:
    return scores.groupBy("rfm_score").agg(F.count(F.lit(1)).alias("households"))


def quintile_edges(scores: DataFrame) -> DataFrame:
    """Value range each score covers, per metric."""
    long = scores.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(metric).alias("metric"),
                        F.col(score).alias("score"),
                        F.col(metric).cast("double").alias("value"),
                    )
                    for metric, score in (
                        ("recency_days", "r_score"),
                        ("frequency", "f_score"),
                        ("monetary", "m_score"),
                    )
                ]
            )
        ).alias("e")
    ).select("e.*")
    return long.groupBy("metric", "score").agg(
        F.count(F.lit(1)).alias("households"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def rfm_score_grid(scores: DataFrame) -> DataFrame:
    return scores.groupBy("r_score", "f_score", "m_score", "segment").agg(
        F.count(F.lit(1)).alias("households"), money_sum("monetary").alias("revenue")
    )


def _segments_of(scores: DataFrame) -> DataFrame:
    return scores.select("household_key", "segment")


def coupon_value_share(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Each segment's share of coupon money (minus the sum of coupon_disc)."""
    per_household = lines.where(F.col("household_key").isNotNull()).groupBy("household_key").agg(
        F.sum("coupon_disc").alias("coupon_disc")
    )
    per_segment = (
        _segments_of(scores)
        .join(per_household, "household_key", "left")
        .groupBy("segment")
        .agg((-money_sum("coupon_disc")).cast(MONEY).alias("coupon_value"))
    )
    return _share_of_total(per_segment, "coupon_value", "value_share").select(
        "segment", "coupon_value", "value_share"
    )


def discount_spend_by_segment(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Shelf discounts, coupons and coupon matches each segment receives."""
    per_household = lines.where(F.col("household_key").isNotNull()).groupBy("household_key").agg(
        F.sum(F.when(F.col("retail_disc") < 0, F.col("retail_disc"))).alias("retail"),
        F.sum("coupon_disc").alias("coupon"),
        F.sum("coupon_match_disc").alias("match"),
    )
    joined = _segments_of(scores).join(per_household, "household_key", "left")
    per_segment = joined.groupBy("segment").agg(
        (-money_sum("retail")).cast(MONEY).alias("retail_discount"),
        (-money_sum("coupon")).cast(MONEY).alias("coupon_discount"),
        (-money_sum("match")).cast(MONEY).alias("match_discount"),
        F.count(F.lit(1)).alias("_households"),
    )
    total = F.col("retail_discount") + F.col("coupon_discount") + F.col("match_discount")
    return per_segment.select(
        "segment",
        "retail_discount",
        "coupon_discount",
        "match_discount",
        ratio(total, F.col("_households")).alias("discount_per_household"),
    )


def headline_kpis(lines: DataFrame) -> DataFrame:
    """Whole-population totals over lines with a household."""
    per_basket = (
        lines.where(F.col("household_key").isNotNull())
        .groupBy("household_key", "basket_id")
        .agg(F.sum(positive_sales()).alias("revenue"))
    )
    totals = per_basket.agg(
        F.count_distinct("household_key").alias("households"),
        F.count_distinct("basket_id").alias("baskets"),
        money_sum("revenue").alias("revenue"),
    )
    return totals.select(
        "households",
        "baskets",
        "revenue",
        ratio("revenue", "baskets").alias("spend_per_trip"),
        ratio("revenue", "households").alias("revenue_per_household"),
    )


def _basket_rows_of_scored(lines: DataFrame, scores: DataFrame, period: str, spread: int = 16) -> DataFrame:
    """Revenue of each household, period and basket, with the household's segment.

    The baskets of one household are dealt over ``spread`` parts, each of which
    meets its own copy of the household's row, so a card that many people share
    does not land in one task.
    """
    reduced = (
        lines.where(F.col("household_key").isNotNull())
        .groupBy("household_key", period, "basket_id")
        .agg(F.sum(positive_sales()).alias("revenue"))
        .withColumn("part", F.pmod(F.xxhash64("basket_id"), F.lit(spread)))
    )
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("part")
    return reduced.join(_segments_of(scores).select("*", parts), ["household_key", "part"])


def monthly_revenue(lines: DataFrame, scores: DataFrame, origin=None) -> DataFrame:
    from cartwise.functions.bands import DAY_ONE, day_to_date

    dated = lines.withColumn("month", F.trunc(day_to_date("day", origin or DAY_ONE), "month"))
    rows = _basket_rows_of_scored(dated, scores, "month")
    return rows.groupBy("month", "segment").agg(
        money_sum("revenue").alias("revenue"), F.count_distinct("basket_id").alias("baskets")
    )


def weekly_visits_by_segment(lines: DataFrame, scores: DataFrame) -> DataFrame:
    rows = _basket_rows_of_scored(lines, scores, "week_no")
    return rows.groupBy("week_no", "segment").agg(
        F.count_distinct("basket_id").alias("baskets"),
        F.count_distinct("household_key").alias("active_households"),
        money_sum("revenue").alias("revenue"),
    )


def segment_top_products(
    lines: DataFrame, scores: DataFrame, k: int = 5, spread: int = 64
) -> DataFrame:
    """The k products with the most positive revenue in each segment.

    Ranking happens twice: first inside (segment, product hash bucket) so no
    single task ranks all products of a segment, then over the at most
    ``k * spread`` survivors of each segment. The global top k is always among
    the per-bucket top k, so the answer is exact.
    """
    per_product = (
        lines.where(F.col("household_key").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("household_key", "product_id")
        .agg(F.sum(positive_sales()).alias("revenue"))
        .join(_segments_of(scores), "household_key")
        .groupBy("segment", "product_id")
        .agg(money_sum("revenue").alias("revenue"))
    )
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    bucketed = per_product.withColumn("_bucket", F.pmod(F.xxhash64("product_id"), F.lit(spread)))
    first = bucketed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("segment", "_bucket").orderBy(*order))
    ).where(F.col("_r") <= k)
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy("segment").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("segment", "product_id", "revenue", F.col("rank").cast("int").alias("rank"))
    )


def clean_department(products: DataFrame) -> DataFrame:
    """Product departments trimmed and upper-cased; empty labels are NULL."""
    dept = F.upper(F.trim(F.col("department")))
    return products.select(
        "product_id", F.when(F.length(dept) > 0, dept).alias("department")
    )


def department_mix_by_segment(
    lines: DataFrame, scores: DataFrame, products: DataFrame
) -> DataFrame:
    """Share of each segment's positive revenue spent in each department."""
    per_product = (
        lines.where(F.col("household_key").isNotNull() & (F.col("sales_value") > 0))
        .groupBy("household_key", "product_id")
        .agg(F.sum("sales_value").alias("revenue"))
        .join(_segments_of(scores), "household_key")
        .groupBy("segment", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    with_dept = per_product.join(clean_department(products), "product_id", "left").withColumn(
        "department", F.coalesce(F.col("department"), F.lit("UNKNOWN"))
    )
    per_dept = with_dept.groupBy("segment", "department").agg(
        money_sum("revenue").alias("revenue")
    )
    return _share_of_total(per_dept, "revenue", "revenue_share", ["segment"]).select(
        "segment", "department", "revenue", "revenue_share"
    )


def revenue_pareto(metrics: DataFrame, percents: Sequence[int] = (1, 5, 10, 20, 50)) -> DataFrame:
    """Share of revenue held by the top p percent of households, for each p.

    Households are placed by descending monetary with an exact distributed
    sort; the top ceil(p n / 100) positions are summed for every p in one
    aggregation.
    """
    from cartwise.operators.ranking import with_ordinal_position

    placed = with_ordinal_position(
        metrics.select("household_key", "monetary", (-F.col("monetary")).alias("_neg")),
        ["_neg", "household_key"],
        position_col="_pos",
    )
    sizes = placed.agg(F.count(F.lit(1)).alias("_n"), F.sum("monetary").alias("_total"))
    cut = {p: F.floor((F.lit(p) * F.col("_n") + F.lit(99)) / F.lit(100)) for p in percents}
    sums = placed.crossJoin(F.broadcast(sizes)).agg(
        F.first("_n").alias("_n"),
        F.first("_total").alias("_total"),
        *[F.sum(F.when(F.col("_pos") <= cut[p], F.col("monetary"))).alias(f"_top{p}") for p in percents],
    )
    if not sums.columns:
        raise ValueError("no percents given")
    rows = sums.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(p).cast("int").alias("top_percent"),
                        F.floor((F.lit(p) * F.coalesce(F.col("_n"), F.lit(0)) + 99) / 100)
                        .cast("long")
                        .alias("top_households"),
                        F.coalesce(F.col(f"_top{p}"), F.lit(0)).cast(MONEY).alias("top_revenue"),
                        F.col("_total").alias("_total"),
                    )
                    for p in percents
                ]
            )
        ).alias("r")
    ).select("r.*")
    return rows.select(
        "top_percent", "top_households", "top_revenue", ratio("top_revenue", "_total").alias("revenue_share")
    )


def assign_segments(scores: DataFrame, rules=None, default: str = OTHERS) -> DataFrame:
    """Label each scored household with the first segment rule that holds."""
    from cartwise.functions.segments import DEFAULT_SEGMENT_RULES, segment_of

    label = segment_of(
        F.col("r_score"), F.col("f_score"), F.col("m_score"), rules or DEFAULT_SEGMENT_RULES, default
    )
    return scores.withColumn("segment", label)


def store_segment_mix(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Per store and segment: shopping households, positive revenue and its share of the store.

    Lines are reduced per (store, household) first, so a busy store or the
    shared house card is a handful of rows before the segments are joined.
    """
    per_pair = (
        lines.where(F.col("household_key").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id", "household_key")
        .agg(F.sum(positive_sales()).alias("revenue"))
    )
    per_segment = (
        per_pair.join(_segments_of(scores), "household_key")
        .groupBy("store_id", "segment")
        .agg(F.count(F.lit(1)).alias("households"), money_sum("revenue").alias("revenue"))
    )
    return _share_of_total(per_segment, "revenue", "revenue_share", ["store_id"]).select(
        "store_id", "segment", "households", "revenue", "revenue_share"
    )
