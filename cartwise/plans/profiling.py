"""Data profiling jobs: shapes, missing values, distributions and integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import profiling as ops
from cartwise.operators.rfm import household_rfm_metrics
from cartwise.operators.segments import revenue_pareto as pareto
from cartwise.plans.common import lines, ratio_sql, round_sql, table
from cartwise.plans.rfm import HOUSEHOLD_RFM_METRICS_SQL
from cartwise.session import ensure_checkpoint_dir
from cartwise.sources import read_tables

DISCOUNT_COLUMNS = ("retail_disc", "coupon_disc", "coupon_match_disc")
METRICS = ("recency_days", "frequency", "monetary")


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, width and column list of each input table."""
    return ops.table_shapes(read_tables(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values in every column of every input table."""
    return ops.null_counts(read_tables(spark, base_dir))


def sales_value_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution summary of line sales values (unrounded)."""
    return ops.describe_numeric(lines(spark, base_dir), ["sales_value"], scale=100.0)


def discount_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution summary of the three discount columns, 3 decimals."""
    return ops.describe_numeric(lines(spark, base_dir), DISCOUNT_COLUMNS, scale=100.0, digits=3)


def rfm_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution summary of the three household metrics, 2 decimals."""
    metrics = household_rfm_metrics(lines(spark, base_dir))
    return ops.describe_numeric(metrics, METRICS, scale=100.0, digits=2)


def basket_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales value of every basket."""
    return ops.basket_totals(lines(spark, base_dir))


def basket_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baskets and value per 10.00-wide band of basket value."""
    return ops.basket_value_histogram(lines(spark, base_dir))


def data_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data quality pass over purchase lines and demographic coverage, one row."""
    return ops.data_quality_profile(lines(spark, base_dir), table(spark, base_dir, "demographics"))


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose keys point nowhere or break the one-record rules."""
    t = read_tables(spark, base_dir)
    return ops.referential_integrity_report(
        t["basket_lines"], t["demographics"], t["assignments"], t["campaigns"],
        t["redemptions"], t["products"],
    )


def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days after their purchase day lines land."""
    return ops.late_line_report(lines(spark, base_dir))


def household_visit_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical and longest days between shopping visits of each household."""
    return ops.household_visit_gaps(lines(spark, base_dir))


def shopping_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean campaign window length beside the median household visit gap."""
    gaps = ops.household_visit_gaps(lines(spark, base_dir)).where(F.col("shopping_days") >= 2)
    windows = table(spark, base_dir, "campaigns").agg(
        F.avg((F.col("end_day") - F.col("start_day")).cast("double")).alias("avg_window_days")
    )
    median = ops.median_of(gaps, "mean_gap").select(F.col("median").alias("median_visit_gap"))
    return windows.crossJoin(median)


def revenue_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of revenue held by the top 1, 5, 10, 20 and 50 percent of households."""
    ensure_checkpoint_dir(spark)
    return pareto(household_rfm_metrics(lines(spark, base_dir)).checkpoint())


def _describe_sql(source: str, cols, digits=None, cents=True) -> str:
    parts = []
    for c in cols:
        v = f"CAST({c} AS DOUBLE)"
        q = (lambda p: f"quantile_cont({v} * 100, {p}) / 100") if cents else (
            lambda p: f"quantile_cont({v}, {p})")
        stats = {
            "mean": f"avg({v})",
            "std": f"CASE WHEN count({c}) >= 2 THEN stddev_samp({v}) END",
            "min": f"min({v})",
            "p25": q(0.25),
            "p50": q(0.5),
            "p75": q(0.75),
            "max": f"max({v})",
        }
        if digits is not None:
            stats = {k: round_sql(e, digits) for k, e in stats.items()}
        cols_sql = ", ".join(f"{e} AS {k}" for k, e in stats.items())
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS n, {cols_sql} FROM {source} "
            f"WHERE {c} IS NOT NULL"
        )
    return "\nUNION ALL\n".join(parts)


def _shapes_sql() -> str:
    from cartwise.sources.schemas import SCHEMAS

    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS n_rows, {len(s.fields)} AS n_cols, "
        f"'{','.join(s.fieldNames())}' AS column_names FROM {name}"
        for name, s in SCHEMAS.items()
    )


def _nulls_sql() -> str:
    from cartwise.sources.schemas import SCHEMAS

    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM {name}"
        for name, s in SCHEMAS.items()
        for c in s.fieldNames()
    )


TABLE_SHAPES_SQL = _shapes_sql()

NULL_COUNTS_SQL = _nulls_sql()

SALES_VALUE_SUMMARY_SQL = _describe_sql("basket_lines", ["sales_value"])

DISCOUNT_PROFILE_SQL = _describe_sql("basket_lines", DISCOUNT_COLUMNS, digits=3)

RFM_SUMMARY_SQL = (
    f"WITH metrics AS ({HOUSEHOLD_RFM_METRICS_SQL})\n" + _describe_sql("metrics", METRICS, 2)
)

BASKET_TOTALS_SQL = """
SELECT basket_id, CAST(coalesce(sum(sales_value), 0) AS DECIMAL(18,2)) AS basket_value
FROM basket_lines GROUP BY basket_id"""

BASKET_VALUE_HISTOGRAM_SQL = f"""
WITH t AS ({BASKET_TOTALS_SQL})
SELECT CAST(10 * floor(basket_value / 10) AS DECIMAL(18,2)) AS band_low, count(*) AS baskets,
       CAST(sum(basket_value) AS DECIMAL(18,2)) AS value,
       CAST(count(*) FILTER (WHERE basket_value = 0) AS BIGINT) AS zero_baskets
FROM t GROUP BY 1"""

DATA_QUALITY_PROFILE_SQL = f"""
WITH b AS ({BASKET_TOTALS_SQL}),
l AS (
    SELECT count(DISTINCT household_key) AS households, min(day) AS min_day, max(day) AS max_day,
           min(sales_value) AS min_sales,
           CAST(count(*) FILTER (WHERE sales_value = 0) AS BIGINT) AS zero_lines,
           count(DISTINCT basket_id) FILTER (WHERE sales_value = 0) AS baskets_with_zero_line,
           count(DISTINCT basket_id) AS baskets
    FROM basket_lines
),
z AS (SELECT CAST(count(*) FILTER (WHERE basket_value = 0) AS BIGINT) AS zero_baskets FROM b),
d AS (SELECT count(DISTINCT household_key) AS demo_households FROM demographics)
SELECT households, min_day, max_day, min_sales, zero_lines, baskets_with_zero_line, baskets,
       zero_baskets, {ratio_sql("zero_baskets", "baskets")} AS zero_share, demo_households,
       {ratio_sql("demo_households", "households")} AS coverage
FROM l, z, d"""

REFERENTIAL_INTEGRITY_REPORT_SQL = """
WITH shoppers AS (SELECT DISTINCT household_key FROM basket_lines WHERE household_key IS NOT NULL)
SELECT 'lines_null_household' AS check_name,
       CAST(count(*) FILTER (WHERE household_key IS NULL) AS BIGINT) AS rows FROM basket_lines
UNION ALL
SELECT 'lines_unknown_product', count(*) FROM basket_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'assignments_unknown_campaign', count(*) FROM assignments
WHERE campaign NOT IN (SELECT campaign FROM campaigns)
UNION ALL
SELECT 'assignments_non_shopper', count(*) FROM assignments
WHERE household_key NOT IN (SELECT household_key FROM shoppers)
UNION ALL
SELECT 'redemptions_non_shopper', count(*) FROM redemptions
WHERE household_key NOT IN (SELECT household_key FROM shoppers)
UNION ALL
SELECT 'demographics_non_shopper', count(*) FROM demographics
WHERE household_key NOT IN (SELECT household_key FROM shoppers)
UNION ALL
SELECT 'redemptions_null_coupon', CAST(count(*) FILTER (WHERE coupon_upc IS NULL) AS BIGINT)
FROM redemptions
UNION ALL
SELECT 'demographics_multi_record', count(*) FROM (
    SELECT household_key FROM (SELECT DISTINCT * FROM demographics)
    GROUP BY household_key HAVING count(*) > 1)
UNION ALL
SELECT 'assignments_repeated',
       (SELECT count(*) FROM assignments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assignments))
"""

LATE_LINE_REPORT_SQL = """
SELECT CAST(CAST(loaded_at AS DATE) - (DATE '2022-03-07' + CAST(day - 1 AS INTEGER)) AS INTEGER)
           AS lateness_days,
       count(*) AS lines, count(DISTINCT basket_id) AS baskets
FROM basket_lines GROUP BY 1"""

HOUSEHOLD_VISIT_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT household_key, day FROM basket_lines WHERE household_key IS NOT NULL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY household_key ORDER BY day) AS gap FROM d)
SELECT household_key, min(day) AS first_day, max(day) AS last_day, count(*) AS shopping_days,
       {ratio_sql("max(day) - min(day)", "count(*) - 1")} AS mean_gap,
       CAST(max(gap) AS INTEGER) AS max_gap
FROM g GROUP BY household_key"""

SHOPPING_BASELINE_SQL = f"""
WITH gaps AS ({HOUSEHOLD_VISIT_GAPS_SQL})
SELECT (SELECT avg(CAST(end_day - start_day AS DOUBLE)) FROM campaigns) AS avg_window_days,
       (SELECT quantile_cont(mean_gap, 0.5) FROM gaps WHERE shopping_days >= 2) AS median_visit_gap
"""

REVENUE_PARETO_SQL = f"""
WITH m AS ({HOUSEHOLD_RFM_METRICS_SQL}),
r AS (SELECT monetary, row_number() OVER (ORDER BY monetary DESC, household_key) AS pos FROM m),
n AS (SELECT count(*) AS n, sum(monetary) AS total FROM m),
p AS (SELECT * FROM (VALUES (1), (5), (10), (20), (50)) AS t(top_percent))
SELECT CAST(p.top_percent AS INTEGER) AS top_percent,
       CAST((p.top_percent * n.n + 99) // 100 AS BIGINT) AS top_households,
       CAST(coalesce((SELECT sum(monetary) FROM r
                      WHERE pos <= (p.top_percent * n.n + 99) // 100), 0) AS DECIMAL(18,2))
           AS top_revenue,
       {ratio_sql("coalesce((SELECT sum(monetary) FROM r WHERE pos <= (p.top_percent * n.n + 99) // 100), 0)", "n.total")}
           AS revenue_share
FROM p, n"""


def transaction_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households, day range and lowest sale of the purchase lines."""
    return ops.transaction_profile(lines(spark, base_dir))


def zero_value_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with sales value 0 and the baskets that hold one."""
    return ops.zero_value_lines(lines(spark, base_dir))


def zero_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baskets whose total is 0, all baskets, and their share."""
    return ops.zero_baskets(lines(spark, base_dir))


def demographic_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiled households against shopping households, as a ratio of counts."""
    return ops.demographic_coverage(lines(spark, base_dir), table(spark, base_dir, "demographics"))


TRANSACTION_PROFILE_SQL = """
SELECT count(DISTINCT household_key) AS households, min(day) AS min_day, max(day) AS max_day,
       min(sales_value) AS min_sales
FROM basket_lines"""

ZERO_VALUE_LINES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS zero_lines, count(DISTINCT basket_id) AS baskets_with_zero_line
FROM basket_lines WHERE sales_value = 0"""

ZERO_BASKETS_SQL = f"""
WITH t AS ({BASKET_TOTALS_SQL})
SELECT CAST(count(*) FILTER (WHERE basket_value = 0) AS BIGINT) AS zero_baskets, count(*) AS baskets,
       {ratio_sql("count(*) FILTER (WHERE basket_value = 0)", "count(*)")} AS zero_share
FROM t"""

DEMOGRAPHIC_COVERAGE_SQL = f"""
WITH d AS (SELECT count(DISTINCT household_key) AS demo_households FROM demographics),
h AS (SELECT count(DISTINCT household_key) AS households FROM basket_lines)
SELECT demo_households, households, {ratio_sql("demo_households", "households")} AS coverage
FROM d, h"""
