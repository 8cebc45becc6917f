"""Data profiling and quality checks over the raw tables.

Every check is an aggregation that Spark computes with map-side partial
aggregates; checks that compare tables use anti-joins against the distinct
keys of the other side, so orphans are counted without collecting keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.bands import DAY_ONE, day_to_date
from cartwise.functions.numeric import ratio, round_half_even
from cartwise.operators.ranking import exact_percentiles
from cartwise.operators.rfm import MONEY, money_sum
from cartwise.session import ensure_checkpoint_dir

DESCRIBE_COLUMNS = ("column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, width and comma-joined column list of each table."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(df.columns)).cast("int").alias("n_cols"),
                F.lit(",".join(df.columns)).alias("column_names"),
            )
            for name, df in tables.items()
        ]
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per column of every table, one aggregation per table."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns]
        )
        frames.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                            for c in df.columns
                        ]
                    )
                ).alias("c")
            ).select(F.lit(name).alias("table_name"), "c.column_name", "c.nulls")
        )
    return _union_all(frames)


def describe_numeric(
    df: DataFrame, cols: Sequence[str], scale: float | None = None, digits: int | None = None
) -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles and max of each column.

    NULLs are skipped; a column without any value has n 0 and no statistics.
    ``scale`` turns values into whole units for exact sums and percentiles (100
    for money in cents); without it they are used as they are. With ``digits`` every statistic
    except n is rounded half to even.
    """
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in cols
                ]
            )
        ).alias("x")
    ).select("x.column_name", "x.value").where(F.col("value").isNotNull())
    # Every statistic comes from stored (value, count) rows, so the input is read once.
    ensure_checkpoint_dir(df.sparkSession)
    distinct = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_w")).checkpoint()
    moments = _moments(distinct, scale)
    quartiles = exact_percentiles(
        distinct, "value", (0.25, 0.5, 0.75), ["column_name"], scale or 1.0, weight_col="_w"
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    joined = names.join(moments.join(quartiles, "column_name"), "column_name", "left").select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("p0").alias("p25"),
        F.col("p1").alias("p50"),
        F.col("p2").alias("p75"),
        "max",
    )
    if digits is None:
        return joined
    return joined.select(
        "column_name",
        "n",
        *[round_half_even(c, digits).alias(c) for c in DESCRIBE_COLUMNS[2:]],
    )


def _plain_moments(distinct: DataFrame) -> DataFrame:
    """n, mean, sample std, min and max per column, the deviation from the mean itself."""
    sums = distinct.groupBy("column_name").agg(
        F.sum("_w").alias("n"),
        (F.sum(F.col("value") * F.col("_w")) / F.sum("_w")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    off = F.col("value") - F.col("mean")
    spread = distinct.join(sums, "column_name").groupBy("column_name").agg(F.sum(off * off * F.col("_w")).alias("_s2"))
    std = F.when(F.col("n") >= 2, F.sqrt(F.col("_s2") / (F.col("n") - 1)))
    return sums.join(spread, "column_name").select("column_name", "n", "mean", std.alias("std"), "min", "max")


def _moments(distinct: DataFrame, scale: float | None) -> DataFrame:
    """n, mean, sample std, min and max per column from (value, count) rows.

    Sums of value x count are taken over ``value * scale`` as exact integers
    (DECIMAL), so the mean and the sum of squares do not depend on how rows
    fall into partitions; the deviation is formed in double at the end.
    """
    if scale is None:
        return _plain_moments(distinct)
    units = F.round(F.col("value") * F.lit(scale)).cast("decimal(20,0)")
    sums = distinct.groupBy("column_name").agg(
        F.sum("_w").alias("n"),
        F.sum(units * F.col("_w")).alias("_s1"),
        F.sum(units * units * F.col("_w")).alias("_s2"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    n = F.col("n").cast("double")
    s1 = F.col("_s1").cast("double")
    s2 = F.col("_s2").cast("double")
    variance = F.greatest((s2 - s1 * s1 / n) / (n - 1), F.lit(0.0))
    return sums.select(
        "column_name",
        "n",
        (s1 / n / F.lit(scale)).alias("mean"),
        F.when(F.col("n") >= 2, F.sqrt(variance) / F.lit(scale)).alias("std"),
        "min",
        "max",
    )


def basket_totals(lines: DataFrame) -> DataFrame:
    """Sum of non-NULL sales values of every basket (0 when all are NULL)."""
    return lines.groupBy("basket_id").agg(money_sum("sales_value").alias("basket_value"))


def basket_value_histogram(lines: DataFrame, width: int = 10) -> DataFrame:
    """Baskets per fixed-width money band: band_low = width * floor(value / width)."""
    totals = basket_totals(lines)
    band = (F.floor(F.col("basket_value") / F.lit(width)) * F.lit(width)).cast(MONEY)
    return (
        totals.withColumn("band_low", band)
        .groupBy("band_low")
        .agg(
            F.count(F.lit(1)).alias("baskets"),
            money_sum("basket_value").alias("value"),
            F.count_if(F.col("basket_value") == 0).cast("long").alias("zero_baskets"),
        )
    )


def data_quality_profile(lines: DataFrame, demographics: DataFrame) -> DataFrame:
    """One row of population, day range, zero-value and coverage figures.

    The lines are reduced once to (basket, household) rows; baskets and
    households are then counted from that reduced table.
    """
    per_pair = lines.groupBy("basket_id", "household_key").agg(
        F.sum("sales_value").alias("value"),
        F.count_if(F.col("sales_value") == 0).alias("zero_lines"),
        F.min("day").alias("min_day"),
        F.max("day").alias("max_day"),
        F.min("sales_value").alias("min_sales"),
    )
    per_basket = per_pair.groupBy("basket_id").agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"),
        F.sum("zero_lines").alias("zero_lines"),
        F.min("min_day").alias("min_day"),
        F.max("max_day").alias("max_day"),
        F.min("min_sales").alias("min_sales"),
    )
    basket_side = per_basket.agg(
        F.min("min_day").cast("int").alias("min_day"),
        F.max("max_day").cast("int").alias("max_day"),
        F.min("min_sales").cast(MONEY).alias("min_sales"),
        F.coalesce(F.sum("zero_lines"), F.lit(0)).cast("long").alias("zero_lines"),
        F.count_if(F.col("zero_lines") > 0).cast("long").alias("baskets_with_zero_line"),
        F.count(F.lit(1)).alias("baskets"),
        F.count_if(F.col("value") == 0).cast("long").alias("zero_baskets"),
    )
    households = (
        per_pair.where(F.col("household_key").isNotNull())
        .select("household_key")
        .distinct()
        .agg(F.count(F.lit(1)).alias("households"))
    )
    demo = (
        demographics.where(F.col("household_key").isNotNull())
        .select("household_key")
        .distinct()
        .agg(F.count(F.lit(1)).alias("demo_households"))
    )
    return (
        households.crossJoin(basket_side)
        .crossJoin(demo)
        .select(
            "households",
            "min_day",
            "max_day",
            "min_sales",
            "zero_lines",
            "baskets_with_zero_line",
            "baskets",
            "zero_baskets",
            ratio("zero_baskets", "baskets").alias("zero_share"),
            "demo_households",
            ratio("demo_households", "households").alias("coverage"),
        )
    )


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check_name"), "rows")


def referential_integrity_report(
    lines: DataFrame,
    demographics: DataFrame,
    assignments: DataFrame,
    campaigns: DataFrame,
    redemptions: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Rows whose keys point nowhere or break the one-record rules; nine checks."""
    # One pass over the lines: counts per (household, product) pair serve all
    # three line checks, and that reduced table is shared by them.
    pairs = lines.groupBy("household_key", "product_id").agg(F.count(F.lit(1)).alias("n"))
    shoppers = pairs.where(F.col("household_key").isNotNull()).select("household_key").distinct()
    known_products = products.select("product_id").distinct()
    known_campaigns = campaigns.select("campaign").distinct()
    line_products = (
        pairs.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("n").alias("n"))
        .join(known_products, "product_id", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("lines_unknown_product").alias("check_name"), "rows")
    )
    null_household = pairs.agg(
        F.coalesce(F.sum(F.when(F.col("household_key").isNull(), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("rows")
    ).select(F.lit("lines_null_household").alias("check_name"), "rows")
    records = demographics.distinct().groupBy("household_key").agg(F.count(F.lit(1)).alias("n"))
    checks = [
        null_household,
        line_products,
        _count(assignments.join(known_campaigns, "campaign", "left_anti"),
               "assignments_unknown_campaign"),
        _count(assignments.join(shoppers, "household_key", "left_anti"), "assignments_non_shopper"),
        _count(redemptions.join(shoppers, "household_key", "left_anti"), "redemptions_non_shopper"),
        _count(demographics.join(shoppers, "household_key", "left_anti"),
               "demographics_non_shopper"),
        redemptions.agg(F.count_if(F.col("coupon_upc").isNull()).cast("long").alias("rows")).select(
            F.lit("redemptions_null_coupon").alias("check_name"), "rows"
        ),
        _count(records.where(F.col("n") > 1), "demographics_multi_record"),
        assignments.agg(F.count(F.lit(1)).alias("all_rows"))
        .crossJoin(assignments.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")))
        .select(
            F.lit("assignments_repeated").alias("check_name"),
            (F.col("all_rows") - F.col("distinct_rows")).alias("rows"),
        ),
    ]
    return _union_all(checks)


def late_line_report(lines: DataFrame, origin=DAY_ONE) -> DataFrame:
    """Lines and baskets by whole days between a line's day and its landing date."""
    lateness = F.datediff(F.to_date(F.col("loaded_at")), day_to_date("day", origin))
    return (
        lines.withColumn("lateness_days", lateness.cast("int"))
        .groupBy("lateness_days")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("basket_id").alias("baskets"))
    )


def household_visit_gaps(lines: DataFrame) -> DataFrame:
    """First and last day, distinct shopping days, mean and longest gap per household.

    Lines are first reduced to distinct (household, day) pairs, so even a
    household holding a large share of all lines has at most one row per day
    when its gaps are measured with ``lag``.
    """
    from pyspark.sql import Window

    days = lines.where(F.col("household_key").isNotNull()).select("household_key", "day").distinct()
    gaps = days.withColumn(
        "_gap",
        F.col("day") - F.lag("day").over(Window.partitionBy("household_key").orderBy("day")),
    )
    return gaps.groupBy("household_key").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("shopping_days"),
        ratio(F.max("day") - F.min("day"), F.count(F.lit(1)) - 1).alias("mean_gap"),
        F.max("_gap").cast("int").alias("max_gap"),
    )


def median_of(df: DataFrame, value_col: str) -> DataFrame:
    """Exact median (mean of the two middle values for an even count)."""
    return exact_percentiles(df, value_col, (0.5,)).select(F.col("p0").alias("median"))


def transaction_profile(lines: DataFrame) -> DataFrame:
    """Population, day range and lowest sale of the purchase lines, one row."""
    households = (
        lines.where(F.col("household_key").isNotNull()).select("household_key").distinct()
        .agg(F.count(F.lit(1)).alias("households"))
    )
    ranges = lines.agg(
        F.min("day").cast("int").alias("min_day"),
        F.max("day").cast("int").alias("max_day"),
        F.min("sales_value").cast(MONEY).alias("min_sales"),
    )
    return households.crossJoin(ranges)


def zero_value_lines(lines: DataFrame) -> DataFrame:
    """Lines with sales value 0 and the distinct baskets holding one."""
    zero = lines.where(F.col("sales_value") == 0)
    per_basket = zero.groupBy("basket_id").agg(F.count(F.lit(1)).alias("n"))
    return per_basket.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("zero_lines"),
        F.count(F.lit(1)).alias("baskets_with_zero_line"),
    )


def zero_baskets(lines: DataFrame) -> DataFrame:
    """Baskets whose total sales value is 0, all baskets, and the share."""
    totals = basket_totals(lines)
    return totals.agg(
        F.count_if(F.col("basket_value") == 0).cast("long").alias("zero_baskets"),
        F.count(F.lit(1)).alias("baskets"),
    ).withColumn("zero_share", ratio("zero_baskets", "baskets"))


def demographic_coverage(lines: DataFrame, demographics: DataFrame) -> DataFrame:
    """Households with a profile against households that shop: a ratio of counts."""
    demo = (
        demographics.where(F.col("household_key").isNotNull()).select("household_key").distinct()
        .agg(F.count(F.lit(1)).alias("demo_households"))
    )
    shoppers = (
        lines.where(F.col("household_key").isNotNull()).select("household_key").distinct()
        .agg(F.count(F.lit(1)).alias("households"))
    )
    return demo.crossJoin(shoppers).withColumn(
        "coverage", ratio("demo_households", "households")
    )
