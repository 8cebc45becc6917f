"""Segment history jobs: snapshots at earlier cutoffs, migration and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.segments import SEGMENT_CASE_SQL
from cartwise.operators import history as ops
from cartwise.operators.rfm import household_rfm_scores, rfm_scores_at_cutoffs
from cartwise.plans.common import lines, ratio_sql
from cartwise.plans.rfm import HOUSEHOLD_RFM_SCORES_SQL
from cartwise.session import ensure_checkpoint_dir
from cartwise.sources.versioned import VersionedTable, scratch_table_path


def monthly_segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment sizes as they stood at every 30-day cutoff."""
    return ops.segment_sizes_at_cutoffs(lines(spark, base_dir), ops.MONTHLY_CUTOFFS)


def segment_migration(spark: SparkSession, base_dir: str, cutoff: int = 546) -> DataFrame:
    """How households moved between segments from a cutoff to now."""
    l = lines(spark, base_dir)
    earlier = rfm_scores_at_cutoffs(l, [cutoff])
    return ops.segment_migration(earlier, household_rfm_scores(l))


def merge_segment_history(
    spark: SparkSession, snapshots: DataFrame, table_path: str, cutoffs=ops.QUARTERLY_CUTOFFS
) -> DataFrame:
    """Merge each cutoff's snapshot into the history table at ``table_path``, in order.

    Every merge is committed with its cutoff. A restarted run reads the last
    committed cutoff and resumes after it, so no period is duplicated.
    """
    store = VersionedTable(spark, table_path)
    _, marker = store.latest()
    done = marker["cutoff"] if marker else None
    for cutoff in sorted(cutoffs):
        if done is not None and cutoff <= done:
            continue
        snap = snapshots.where(F.col("cutoff_day") == cutoff).select("household_key", "segment")
        store.commit(ops.merge_snapshot(store.read(), snap, cutoff), {"cutoff": cutoff})
    history = store.read()
    if history is None:
        raise ValueError("no cutoffs to merge")
    return history


def segment_history_merge(
    spark: SparkSession, base_dir: str, table_path: str | None = None
) -> DataFrame:
    """Segment every household at quarterly cutoffs and merge into a history of periods."""
    ensure_checkpoint_dir(spark)
    snapshots = (
        rfm_scores_at_cutoffs(lines(spark, base_dir), ops.QUARTERLY_CUTOFFS)
        .select("cutoff_day", "household_key", "segment")
        .checkpoint(eager=True)
    )
    path = table_path or scratch_table_path(spark, "segment_history")
    return merge_segment_history(spark, snapshots, path)


def scores_at_cutoffs_sql(cutoffs) -> str:
    """DuckDB text of the scored snapshots at each cutoff (lines up to it, reference c + 1)."""
    values = ", ".join(f"({c})" for c in cutoffs)
    return f"""
WITH cuts AS (SELECT * FROM (VALUES {values}) AS t(cutoff_day)),
metrics AS (
    SELECT c.cutoff_day, l.household_key,
           CAST(c.cutoff_day + 1 - max(l.day) AS INTEGER) AS recency_days,
           CAST(count(DISTINCT l.basket_id) AS BIGINT) AS frequency,
           CAST(coalesce(sum(CASE WHEN l.sales_value > 0 THEN l.sales_value END), 0)
                AS DECIMAL(18,2)) AS monetary
    FROM cuts c JOIN basket_lines l ON l.day <= c.cutoff_day
    WHERE l.household_key IS NOT NULL
    GROUP BY c.cutoff_day, l.household_key
),
ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY cutoff_day) AS n,
           row_number() OVER (PARTITION BY cutoff_day ORDER BY recency_days, household_key) AS r_rank,
           row_number() OVER (PARTITION BY cutoff_day ORDER BY frequency, household_key) AS f_rank,
           rank() OVER (PARTITION BY cutoff_day ORDER BY monetary) AS m_rank
    FROM metrics
),
scored AS (
    SELECT cutoff_day, household_key,
           6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) END
               AS r_score,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (f_rank - 1) + n - 2) // (n - 1)) END
               AS f_score,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (m_rank - 1) + n - 2) // (n - 1)) END
               AS m_score
    FROM ranked
)
SELECT cutoff_day, household_key, {SEGMENT_CASE_SQL} AS segment FROM scored"""


MONTHLY_SEGMENT_SIZES_SQL = f"""
WITH snaps AS ({scores_at_cutoffs_sql(ops.MONTHLY_CUTOFFS)})
SELECT CAST(cutoff_day AS INTEGER) AS cutoff_day, segment, count(*) AS households,
       {ratio_sql("count(*)", "sum(count(*)) OVER (PARTITION BY cutoff_day)")} AS household_share
FROM snaps GROUP BY cutoff_day, segment"""

SEGMENT_MIGRATION_SQL = f"""
WITH earlier AS ({scores_at_cutoffs_sql([546])}),
current AS ({HOUSEHOLD_RFM_SCORES_SQL})
SELECT coalesce(e.segment, 'New') AS from_segment, c.segment AS to_segment, count(*) AS households
FROM current c LEFT JOIN earlier e USING (household_key)
GROUP BY 1, 2"""

SEGMENT_HISTORY_MERGE_SQL = f"""
WITH snaps AS ({scores_at_cutoffs_sql(ops.QUARTERLY_CUTOFFS)}),
marked AS (
    SELECT *, lag(segment) OVER (PARTITION BY household_key ORDER BY cutoff_day) AS prev
    FROM snaps
),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev <> segment)
SELECT household_key, segment, CAST(cutoff_day AS INTEGER) AS valid_from_day,
       CAST(lead(cutoff_day) OVER (PARTITION BY household_key ORDER BY cutoff_day) AS INTEGER)
           AS valid_to_day
FROM starts"""


def segment_retention(
    spark: SparkSession, base_dir: str, cutoff: int = 621, horizon: int = 90
) -> DataFrame:
    """Share of each segment at the cutoff that shops again within the next 90 days."""
    l = lines(spark, base_dir)
    snapshot = rfm_scores_at_cutoffs(l, [cutoff])
    return ops.segment_retention(snapshot, l, cutoff, horizon)


SEGMENT_RETENTION_SQL = f"""
WITH snap AS ({scores_at_cutoffs_sql([621])}),
back AS (
    SELECT DISTINCT household_key FROM basket_lines
    WHERE household_key IS NOT NULL AND day > 621 AND day <= 711
)
SELECT s.segment, count(*) AS households, count(b.household_key) AS retained,
       {ratio_sql("count(b.household_key)", "count(*)")} AS retention_rate
FROM snap s LEFT JOIN back b USING (household_key)
GROUP BY s.segment"""


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many households of each starting month still shop in every later month."""
    return ops.cohort_retention(lines(spark, base_dir))


COHORT_RETENTION_SQL = f"""
WITH m AS (
    SELECT DISTINCT household_key, date_trunc('month', DATE '2022-03-07' + (day - 1)) AS month
    FROM basket_lines WHERE household_key IS NOT NULL AND day IS NOT NULL
),
f AS (SELECT household_key, min(month) AS cohort FROM m GROUP BY 1),
g AS (
    SELECT cohort, count(*) AS households,
           unnest(range(0, 1 + CAST(date_diff('month', cohort, (SELECT max(month) FROM m)) AS BIGINT))) AS since
    FROM f GROUP BY cohort
),
a AS (
    SELECT cohort, date_diff('month', cohort, month) AS since, count(*) AS active
    FROM m JOIN f USING (household_key) GROUP BY 1, 2
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(since AS INTEGER) AS months_since, households,
       coalesce(active, 0) AS active_households, {ratio_sql("coalesce(active, 0)", "households")} AS retention
FROM g LEFT JOIN a USING (cohort, since)"""


def store_churn(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """Share of each store's shopping households that stop shopping before the last 90 days."""
    return ops.store_churn(lines(spark, base_dir), days)


STORE_CHURN_SQL = f"""
WITH last AS (SELECT household_key, max(day) AS last_day FROM basket_lines GROUP BY 1),
s AS (SELECT DISTINCT household_key, store_id FROM basket_lines WHERE store_id IS NOT NULL)
SELECT store_id, count(*) AS households,
       count(*) FILTER (WHERE last_day <= (SELECT max(day) - 90 FROM basket_lines)) AS churned_households,
       {ratio_sql("count(*) FILTER (WHERE last_day <= (SELECT max(day) - 90 FROM basket_lines))", "count(*)")}
           AS churn_share
FROM s JOIN last USING (household_key) GROUP BY store_id"""
