"""Segments as they stood at earlier cutoff days.

All snapshots are scored together: ``rfm_scores_at_cutoffs`` reads the lines
once and ranks every cutoff's households in one sort, with the cutoff as the
group. Reports below are aggregations over those snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.bands import DAY_ONE, day_to_date
from cartwise.functions.numeric import ratio
from cartwise.operators.rfm import rfm_scores_at_cutoffs
from cartwise.session import ensure_checkpoint_dir

# Every 30th day up to 690, then the last day.
MONTHLY_CUTOFFS: tuple[int, ...] = (*range(30, 691, 30), 711)

# Quarter ends (every 91 days) up to 637, then the last day.
QUARTERLY_CUTOFFS: tuple[int, ...] = (91, 182, 273, 364, 455, 546, 637, 711)


def segment_sizes_at_cutoffs(lines: DataFrame, cutoffs: Sequence[int] = MONTHLY_CUTOFFS) -> DataFrame:
    snaps = rfm_scores_at_cutoffs(lines, cutoffs)
    counted = snaps.groupBy("cutoff_day", "segment").agg(F.count(F.lit(1)).alias("households"))
    w = Window.partitionBy("cutoff_day")
    return counted.withColumn(
        "household_share", ratio(F.col("households"), F.sum("households").over(w))
    )


def segment_migration(earlier: DataFrame, current: DataFrame, new_label: str = "New") -> DataFrame:
    """(from_segment, to_segment, households) between two scored tables.

    Every currently scored household counts once; one absent earlier comes
    from ``new_label``.
    """
    before = earlier.select("household_key", F.col("segment").alias("_from"))
    return (
        current.select("household_key", F.col("segment").alias("to_segment"))
        .join(before, "household_key", "left")
        .select(F.coalesce(F.col("_from"), F.lit(new_label)).alias("from_segment"), "to_segment")
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("households"))
    )


def segment_periods(snapshots: DataFrame, last_cutoff: int) -> DataFrame:
    """Collapse per-cutoff segments into periods of unchanged segment.

    ``snapshots`` holds (cutoff_day, household_key, segment). A period starts
    at a household's first snapshot and wherever its segment changes; it ends
    at the next change (``valid_to_day``) or stays open (NULL) when it runs to
    the last cutoff. A household has one row per cutoff, so each window
    partition is as small as the number of cutoffs.
    """
    w = Window.partitionBy("household_key").orderBy("cutoff_day")
    marked = snapshots.withColumn("_prev", F.lag("segment").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("segment"))
    )
    return marked.select(
        "household_key",
        "segment",
        F.col("cutoff_day").cast("int").alias("valid_from_day"),
        F.lead("cutoff_day").over(w).cast("int").alias("valid_to_day"),
    )


def merge_snapshot(history: DataFrame | None, snapshot: DataFrame, cutoff: int) -> DataFrame:
    """Merge one cutoff's (household_key, segment) snapshot into a history of periods.

    The open period of a household whose segment changed is closed at
    ``cutoff`` and a new open period starts there; a household seen for the
    first time opens its first period. Closed periods never change.
    """
    snap = snapshot.select("household_key", F.col("segment").alias("_seg"))
    opened = snap.select(
        "household_key",
        F.col("_seg").alias("segment"),
        F.lit(int(cutoff)).cast("int").alias("valid_from_day"),
        F.lit(None).cast("int").alias("valid_to_day"),
    )
    if history is None:
        return opened
    closed = history.where(F.col("valid_to_day").isNotNull())
    current = history.where(F.col("valid_to_day").isNull())
    joined = current.join(snap, "household_key", "full")
    changed = F.col("_seg").isNotNull() & (F.col("segment") != F.col("_seg"))
    updated = joined.where(F.col("valid_from_day").isNotNull()).select(
        "household_key",
        "segment",
        "valid_from_day",
        F.when(changed, F.lit(int(cutoff))).otherwise(F.col("valid_to_day")).cast("int").alias(
            "valid_to_day"
        ),
    )
    starting = joined.where(
        F.col("_seg").isNotNull() & (F.col("segment").isNull() | (F.col("segment") != F.col("_seg")))
    ).select(
        "household_key",
        F.col("_seg").alias("segment"),
        F.lit(int(cutoff)).cast("int").alias("valid_from_day"),
        F.lit(None).cast("int").alias("valid_to_day"),
    )
    return closed.unionByName(updated).unionByName(starting)


def segment_retention(snapshot: DataFrame, lines: DataFrame, cutoff: int, horizon: int = 90) -> DataFrame:
    """Share of each segment (as scored at ``cutoff``) that shops again within ``horizon`` days.

    ``snapshot`` holds the households scored at the cutoff. Activity after
    the cutoff is reduced to distinct households before it meets them.
    """
    later = (
        lines.where(
            F.col("household_key").isNotNull()
            & (F.col("day") > cutoff)
            & (F.col("day") <= cutoff + horizon)
        )
        .select("household_key")
        .distinct()
        .withColumn("_back", F.lit(1))
    )
    joined = snapshot.select("household_key", "segment").join(later, "household_key", "left")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("households"),
        F.count("_back").alias("retained"),
    ).withColumn("retention_rate", ratio("retained", "households"))


def cohort_retention(lines: DataFrame, origin=DAY_ONE) -> DataFrame:
    """Households of each starting month that shop in every later month.

    Lines shrink to one row per household and month before anything is
    counted, and the monthly counts are kept, so the lines are read once.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    months = (
        lines.where(F.col("household_key").isNotNull() & F.col("day").isNotNull())
        .select("household_key", F.trunc(day_to_date("day", origin), "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("household_key"))
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_households"))
        .checkpoint()
    )
    last = active.agg(F.max("month").alias("last"))
    starts = active.where("month = cohort_month").select("cohort_month", F.col("active_households").alias("households"))
    grid = starts.crossJoin(F.broadcast(last)).select(
        "cohort_month", "households", F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month")
    )
    seen = F.coalesce(F.col("active_households"), F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "households",
        seen.alias("active_households"),
        ratio(seen, "households").alias("retention"),
    )


def store_churn(lines: DataFrame, days: int = 90) -> DataFrame:
    """Share of each store's households without any purchase in the last ``days`` days.

    A household's last day counts purchases at every store, so one that only
    moved to another store has not churned.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    visits = lines.groupBy("household_key", "store_id").agg(F.max("day").alias("last_day")).checkpoint()
    cutoff = visits.agg((F.max("last_day") - days).alias("cutoff"))
    known = visits.where(F.col("household_key").isNotNull())
    last = known.groupBy("household_key").agg(F.max("last_day").alias("last_day"))
    churned = last.crossJoin(F.broadcast(cutoff)).select(
        "household_key", F.coalesce(F.col("last_day") <= F.col("cutoff"), F.lit(True)).alias("churned")
    )
    return (
        known.where(F.col("store_id").isNotNull())
        .join(churned, "household_key")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("households"), F.count_if("churned").alias("churned_households"))
        .withColumn("churn_share", ratio("churned_households", "households"))
    )
