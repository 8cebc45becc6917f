"""Household recency, frequency and monetary metrics, and their quintile scores.

* recency_days = reference day minus the household's last purchase day;
* frequency    = distinct baskets, whatever their value;
* monetary     = sum of positive sales values (0 when there is none).

Lines without a household are ignored, but their days still count towards
the default reference day, ``1 + max(day)`` over all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.segments import DEFAULT_SEGMENT_RULES, OTHERS, Rule, segment_of
from cartwise.operators.ranking import bucket_by_thresholds, multi_quantile_thresholds
from cartwise.session import ensure_checkpoint_dir

MONEY = "decimal(18,2)"
METRIC_COLUMNS = ("household_key", "recency_days", "frequency", "monetary")
SCORE_COLUMNS = (*METRIC_COLUMNS, "r_score", "f_score", "m_score", "rfm_score", "segment")


def positive_sales(col: str = "sales_value"):
    """Sales value of a line when positive, else NULL (so sums skip it)."""
    return F.when(F.col(col) > 0, F.col(col))


def money_sum(c):
    """Sum of a money column, 0 when empty, as DECIMAL(18,2)."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def household_rfm_metrics(lines: DataFrame, reference_day: int | None = None) -> DataFrame:
    """One row per non-NULL household: recency_days, frequency, monetary.

    One aggregation over the lines computes all three metrics; the default
    reference day is a one-row maximum over the day column alone, joined as a
    broadcast. The distinct basket count is planned
    as a two-level aggregate keyed first by (household, basket), so a household
    holding a large share of all lines does not end up in one task.
    """
    per_household = (
        lines.where(F.col("household_key").isNotNull())
        .groupBy("household_key")
        .agg(
            F.max("day").alias("last_day"),
            F.count_distinct("basket_id").alias("frequency"),
            money_sum(positive_sales()).alias("monetary"),
        )
    )
    if reference_day is None:
        ref = lines.agg((F.max("day") + F.lit(1)).alias("_reference_day"))
        with_ref = per_household.crossJoin(F.broadcast(ref))
    else:
        with_ref = per_household.withColumn("_reference_day", F.lit(int(reference_day)))
    return with_ref.select(
        "household_key",
        (F.col("_reference_day") - F.col("last_day")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary"),
    )


def household_rfm_metrics_at_cutoffs(lines: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Metrics as they stood at each cutoff day c: lines with day <= c, reference day c + 1.

    One row per ``(cutoff_day, household_key)`` for households with a line by
    the cutoff. Lines are first reduced to per-basket events (a basket event
    on its first day, spend events per day), summed into the interval between
    consecutive cutoffs, and each interval total is then added to every later
    cutoff. The lines are read once whatever the number of cutoffs.
    """
    cuts = sorted({int(c) for c in cutoffs})
    if not cuts:
        raise ValueError("at least one cutoff is needed")
    shoppers = lines.where(
        F.col("household_key").isNotNull() & (F.col("day") <= F.lit(cuts[-1]))
    )
    interval = None
    for i, c in enumerate(cuts):
        interval = (F.when(F.col("day") <= c, F.lit(i)) if interval is None
                    else interval.when(F.col("day") <= c, F.lit(i)))
    # One chain over the lines: per (household, basket) its first day and its
    # spend per day (a basket spans one day, or very few), turned into events:
    # one basket event on the first day and one spend event per day.
    per_basket = (
        shoppers.groupBy("household_key", "basket_id", "day")
        .agg(F.sum(positive_sales()).cast(MONEY).alias("spend"))
        .groupBy("household_key", "basket_id")
        .agg(
            F.min("day").alias("first_day"),
            F.collect_list(F.struct("day", "spend")).alias("parts"),
        )
    )
    event = "struct<day:int,baskets:bigint,spend:decimal(18,2)>"
    events = per_basket.select(
        "household_key",
        F.explode(
            F.concat(
                F.array(
                    F.struct(
                        F.col("first_day").alias("day"),
                        F.lit(1).cast("long").alias("baskets"),
                        F.lit(None).cast(MONEY).alias("spend"),
                    ).cast(event)
                ),
                F.transform(
                    "parts",
                    lambda p: F.struct(
                        p["day"].alias("day"), F.lit(0).cast("long").alias("baskets"), p["spend"].alias("spend")
                    ).cast(event),
                ),
            )
        ).alias("e"),
    ).select("household_key", "e.day", "e.baskets", "e.spend")
    per_interval = (
        events.withColumn("_interval", interval)
        .groupBy("household_key", "_interval")
        .agg(
            F.max("day").alias("last_day"),
            F.sum("baskets").alias("baskets"),
            F.sum("spend").alias("spend"),
        )
    )
    cut_array = F.array(*[F.lit(c) for c in cuts])
    spread = per_interval.select(
        "household_key",
        "last_day",
        "baskets",
        "spend",
        F.explode(F.sequence(F.col("_interval"), F.lit(len(cuts) - 1))).alias("_at"),
    ).withColumn("cutoff_day", F.element_at(cut_array, F.col("_at") + 1))
    return (
        spread.groupBy("cutoff_day", "household_key")
        .agg(
            F.max("last_day").alias("last_day"),
            F.sum("baskets").alias("frequency"),
            money_sum("spend").alias("monetary"),
        )
        .select(
            F.col("cutoff_day").cast("int").alias("cutoff_day"),
            "household_key",
            (F.col("cutoff_day") + 1 - F.col("last_day")).cast("int").alias("recency_days"),
            F.col("frequency").cast("long").alias("frequency"),
            "monetary",
        )
    )


def rfm_scores(
    metrics: DataFrame,
    group_cols: Sequence[str] = (),
    q: int = 5,
    rules: Sequence[Rule] = DEFAULT_SEGMENT_RULES,
    default_segment: str = OTHERS,
    checkpoint: bool = True,
) -> DataFrame:
    """Quintile scores, their total and the segment of every household.

    * R: unique rank by (recency_days, household_key); r_score = q + 1 - bucket.
    * F: unique rank by (frequency, household_key); f_score = bucket.
    * M: rank = 1 + households with smaller monetary, so ties share a score.

    Scores are computed per ``group_cols`` (for example one snapshot per
    cutoff). The metrics are checkpointed first so that the threshold search
    and the final projection read them without recomputing the aggregation
    over the lines; the thresholds themselves are a few values per group.
    """
    group_cols = list(group_cols)
    if checkpoint:
        ensure_checkpoint_dir(metrics.sparkSession)
        metrics = metrics.checkpoint(eager=True)
    found = multi_quantile_thresholds(
        metrics,
        [("_r", "recency_days", "first"), ("_f", "frequency", "first"), ("_m", "monetary", "min")],
        "household_key",
        group_cols,
        q,
    )
    # One row per group (snapshot) of 3 * (q - 1) sort keys: a bounded handful
    # of values, fetched once so every later use of the scores is a projection.
    thresholds = metrics.sparkSession.createDataFrame(found.collect(), found.schema)
    if group_cols:
        scored = metrics.join(F.broadcast(thresholds), group_cols, "left")
    else:
        scored = metrics.crossJoin(F.broadcast(thresholds))
    r = (F.lit(q + 1) - bucket_by_thresholds("recency_days", "household_key", q, "first", "_r")).cast("int")
    f = bucket_by_thresholds("frequency", "household_key", q, "first", "_f")
    m = bucket_by_thresholds("monetary", "household_key", q, "min", "_m")
    scored = scored.select(
        *group_cols,
        *METRIC_COLUMNS,
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
    )
    return scored.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    ).withColumn(
        "segment",
        segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"), rules, default_segment),
    )


def household_rfm_scores(lines: DataFrame, reference_day: int | None = None, q: int = 5) -> DataFrame:
    """Metrics, scores and segment of every household that shops.

    The lines are aggregated once per household, the group of lines without
    a household included, and checkpointed; the default reference day is
    then the largest last day in that small table, so the lines are scanned
    a single time.
    """
    if reference_day is not None:
        return rfm_scores(household_rfm_metrics(lines, reference_day), q=q)
    ensure_checkpoint_dir(lines.sparkSession)
    groups = (
        lines.groupBy("household_key")
        .agg(
            F.max("day").alias("last_day"),
            F.count_distinct("basket_id").alias("frequency"),
            money_sum(positive_sales()).alias("monetary"),
        )
        .checkpoint(eager=True)
    )
    ref = groups.agg((F.max("last_day") + F.lit(1)).alias("_reference_day"))
    metrics = (
        groups.where(F.col("household_key").isNotNull())
        .crossJoin(F.broadcast(ref))
        .select(
            "household_key",
            (F.col("_reference_day") - F.col("last_day")).cast("int").alias("recency_days"),
            F.col("frequency").cast("long").alias("frequency"),
            F.col("monetary"),
        )
    )
    return rfm_scores(metrics, q=q, checkpoint=False)


def rfm_scores_at_cutoffs(lines: DataFrame, cutoffs: Sequence[int], q: int = 5) -> DataFrame:
    """Scores and segments of each snapshot, one per cutoff day, in one pass."""
    return rfm_scores(household_rfm_metrics_at_cutoffs(lines, cutoffs), ["cutoff_day"], q=q)


def recency(lines: DataFrame, reference_day: int | None = None) -> DataFrame:
    """(household_key, recency_days) of every household that shops."""
    return household_rfm_metrics(lines, reference_day).select("household_key", "recency_days")


def frequency(lines: DataFrame) -> DataFrame:
    """(household_key, frequency): distinct baskets of every household that shops."""
    return household_rfm_metrics(lines).select("household_key", "frequency")


def monetary(lines: DataFrame) -> DataFrame:
    """(household_key, monetary): positive spend of every household that shops."""
    return household_rfm_metrics(lines).select("household_key", "monetary")
