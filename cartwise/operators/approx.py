"""Approximate answers from mergeable sketches, for very large inputs.

These trade a bounded error for one streaming pass with fixed memory per
task: HyperLogLog++ for distinct counts, Greenwald-Khanna summaries
(``percentile_approx``) for quantiles. Sketches are combined map-side, so no
task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.segments import DEFAULT_SEGMENT_RULES, OTHERS, segment_of
from cartwise.operators.ranking import bucket_by_thresholds
from cartwise.operators.rfm import METRIC_COLUMNS
from cartwise.session import ensure_checkpoint_dir

SALES_LEVELS: tuple[float, ...] = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def approx_daily_active_households(lines: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct shopping households per day.

    By default the count is exact: lines are first reduced to distinct
    (day, household) pairs, map-side, and the pairs are counted per day, so
    no task holds a day's households. A HyperLogLog++ sketch (relative
    deviation ``rsd``) moves less data, but on days with few households a
    single register collision already costs several percent, so it is only
    used when ``rsd`` is given.
    """
    shoppers = lines.where(F.col("household_key").isNotNull())
    if rsd is not None:
        return shoppers.groupBy("day").agg(
            F.approx_count_distinct("household_key", rsd).cast("long").alias("active_households")
        )
    return (
        shoppers.select("day", "household_key")
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("active_households"))
    )


def approx_quantiles(
    df: DataFrame, value_col: str, levels: Sequence[float] = SALES_LEVELS, accuracy: int = 10000
) -> DataFrame:
    """One row per level with a value of the column whose rank is within n / accuracy."""
    dtype = df.schema[value_col].dataType.simpleString()
    picked = df.where(F.col(value_col).isNotNull()).agg(
        F.percentile_approx(value_col, list(levels), accuracy).alias("_values")
    )
    return picked.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(x)) for x in levels]).alias("q"), F.col("_values"))
        ).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z._values").cast(dtype).alias("value"))


def top_products_by_lines(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k products on the most lines.

    Counts are exact (a partial-aggregated count per product), which is
    within any error allowance; the top k is taken per partition and merged,
    so no task sorts all products.
    """
    counts = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(k)


def _first_rank(n: int, s: int, q: int) -> int:
    return (s - 1) * (n - 1) // q + 2


def approx_rfm_scores(metrics: DataFrame, q: int = 5, accuracy: int = 10000) -> DataFrame:
    """R, F, M scores from approximate quintile thresholds.

    Three aggregation passes over the household metrics find, for each metric
    and bucket step, an approximate threshold: the value at the target rank
    (``percentile_approx``), the exact number of households below and at
    that value, and for R and F, whose ranks break ties by household key,
    the approximate key at the residual rank inside the tied group. Scoring
    is then a projection with those few literals; there is no sort.
    """
    spark = metrics.sparkSession
    ensure_checkpoint_dir(spark)
    metrics = metrics.checkpoint(eager=True)
    n = metrics.count()
    specs = (("_r", "recency_days", True), ("_f", "frequency", True), ("_m", "monetary", False))
    steps = range(2, q + 1)
    targets = {
        (p, s): (_first_rank(n, s, q) if tie_by_key else _first_rank(n, s, q) - 1)
        for p, _, tie_by_key in specs
        for s in steps
    }
    values: dict[tuple[str, int], object] = {}
    if n >= 2:
        row = metrics.agg(
            *[
                F.percentile_approx(
                    col, [min(1.0, max(0.0, (targets[(p, s)] - 0.5) / n)) for s in steps], accuracy
                ).alias(p)
                for p, col, _ in specs
            ]
        ).collect()[0]
        for p, _, _ in specs:
            for s, v in zip(steps, row[p]):
                values[(p, s)] = v
    keys: dict[tuple[str, int], int] = {}
    ranked = [(p, col) for p, col, tie in specs if tie]
    if values and ranked:
        counts = metrics.agg(
            *[
                F.count_if(F.col(col) < F.lit(values[(p, s)])).alias(f"{p}{s}_below")
                for p, col in ranked
                for s in steps
            ],
            *[
                F.count_if(F.col(col) == F.lit(values[(p, s)])).alias(f"{p}{s}_at")
                for p, col in ranked
                for s in steps
            ],
        ).collect()[0]
        inside = {}
        for p, col in ranked:
            for s in steps:
                residual = targets[(p, s)] - counts[f"{p}{s}_below"]
                tied = counts[f"{p}{s}_at"]
                if residual <= 0:
                    keys[(p, s)] = LONG_MIN
                elif residual > tied:
                    keys[(p, s)] = LONG_MAX
                else:
                    inside[(p, s, col)] = (residual - 0.5) / tied
        if inside:
            picked = metrics.agg(
                *[
                    F.percentile_approx(
                        F.when(F.col(col) == F.lit(values[(p, s)]), F.col("household_key")),
                        frac,
                        accuracy,
                    ).alias(f"{p}{s}")
                    for (p, s, col), frac in inside.items()
                ]
            ).collect()[0]
            for (p, s, _), _ in inside.items():
                keys[(p, s)] = int(picked[f"{p}{s}"])
    columns = []
    for p, col, tie_by_key in specs:
        dtype = metrics.schema[col].dataType
        for s in steps:
            v = values.get((p, s))
            lit_v = F.lit(v).cast(dtype) if v is not None else F.lit(None).cast(dtype)
            if tie_by_key:
                key = F.lit(keys.get((p, s))).cast("long")
                columns.append(F.struct(lit_v.alias("v"), key.alias("k")).alias(f"{p}{s}"))
            else:
                columns.append(lit_v.alias(f"{p}{s}"))
    scored = metrics.select(*METRIC_COLUMNS, *columns)
    r = (F.lit(q + 1) - bucket_by_thresholds("recency_days", "household_key", q, "first", "_r")).cast(
        "int"
    )
    f = bucket_by_thresholds("frequency", "household_key", q, "first", "_f")
    m = bucket_by_thresholds("monetary", "household_key", q, "min", "_m")
    out = scored.select(*METRIC_COLUMNS, r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return out.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    ).withColumn(
        "segment",
        segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"), DEFAULT_SEGMENT_RULES, OTHERS),
    )


def holdout_sample(scores: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Mark each household held out with probability ``fraction``.

    The draw is a hash of (seed, household_key) mapped to [0, 1), so it is
    independent of metrics, other households, partitioning and row order,
    and the same seed always draws the same sample.
    """
    u = F.xxhash64(F.lit(int(seed)), F.col("household_key")).bitwiseAND(
        F.lit((1 << 53) - 1)
    ).cast("double") / F.lit(float(1 << 53))
    return scores.select("household_key", "segment", (u < F.lit(float(fraction))).alias("holdout"))
