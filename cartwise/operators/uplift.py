"""Whose spend a campaign raises, learned from contacted households and held-out controls.

Held-out households were picked by the same rule as the contacted ones and kept
back at random, so what sets the two groups apart is the campaign alone. One
linear model explains the spend of both by earlier shopping, and lets the effect
of a contact depend on earlier shopping too. That effect is the uplift.

Households are dealt into folds, and each is scored by a model that has not seen
it. The scores can therefore be held against what campaigns really added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.operators.campaigns import contact_outcomes
from cartwise.operators.models import HISTORY_FEATURES, daily_activity, history_features, logged, pre_campaign_features
from cartwise.operators.ranking import rank_quantile_score
from cartwise.session import ensure_checkpoint_dir

FOLDS = 5


def _fold() -> Column:
    return F.pmod(F.xxhash64(F.lit(23), F.col("household_key")), F.lit(FOLDS))


def contact_history(lines: DataFrame, campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """Households picked for a campaign with their shopping before it and their daily spend in it.

    One row a household and campaign: ``contacted`` is 1 or 0, ``daily_spend`` the
    spend a day of its window. Households that never shopped before the campaign
    and those whose window is empty are left out.
    """
    days = (F.col("end_day") - F.col("first_day") + 1).cast("double")
    outcomes = contact_outcomes(lines, campaigns, contacts).where("first_day <= end_day").select(
        "household_key",
        "campaign",
        (~F.col("held_out")).cast("double").alias("contacted"),
        (F.col("spend").cast("double") / days).alias("daily_spend"),
    )
    features = pre_campaign_features(lines, contacts, campaigns).select("household_key", "campaign", *HISTORY_FEATURES)
    return outcomes.join(logged(features, HISTORY_FEATURES), ["household_key", "campaign"])


def _fit(history: DataFrame) -> PipelineModel:
    """Spend explained by earlier shopping, and by a contact in a way that depends on it.

    Spend varies more where there is more of it, so large shoppers weigh less:
    one card with a third of all purchases does not decide the result.
    """
    weighted = history.withColumn("weight", 1 / F.pow(1 + F.col("monetary") / F.greatest("tenure", F.lit(1.0)), 2))
    before = [f"log_{c}" for c in HISTORY_FEATURES]
    stages = [
        VectorAssembler(inputCols=[*before, "lift", *(f"lift_{c}" for c in before)], outputCol="_features"),
        LinearRegression(
            featuresCol="_features", labelCol="daily_spend", weightCol="weight", regParam=0.05, elasticNetParam=0.0, solver="normal"
        ),
    ]
    return Pipeline(stages=stages).fit(_lifted(weighted, F.col("lift")))


def _lifted(households: DataFrame, lift: Column) -> DataFrame:
    """Add ``lift``, how far a household is contacted, alone and times each feature of its earlier shopping."""
    by_feature = {f"lift_log_{c}": lift * F.col(f"log_{c}") for c in HISTORY_FEATURES}
    return households.withColumns({"lift": lift, **by_feature})


def _with_uplift(model: PipelineModel, households: DataFrame) -> DataFrame:
    """Add ``expected_uplift``: predicted daily spend with a contact less that without one."""
    without = model.transform(_lifted(households, F.lit(0.0))).select(*households.columns, F.col("prediction").alias("_without"))
    both = model.transform(_lifted(without, F.lit(1.0)))
    return both.select(*households.columns, (F.col("prediction") - F.col("_without")).alias("expected_uplift"))


def _scored(history: DataFrame, households: DataFrame) -> DataFrame:
    """Expected uplift of ``households``, each by the model of the folds that it is not in."""
    shares = history.groupBy("campaign").agg(F.avg("contacted").alias("share"))
    # Centred on the campaign's share of contacts, the effect does not mix with that of earlier shopping.
    history = history.join(shares, "campaign").withColumn("lift", F.col("contacted") - F.col("share")).checkpoint()
    households = households.checkpoint()
    parts = (
        _with_uplift(_fit(history.where(_fold() != fold)), households.where(_fold() == fold)) for fold in range(FOLDS)
    )
    return reduce(DataFrame.union, parts)


def campaign_uplift_targets(lines: DataFrame, campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """How much a campaign would raise each household's spend if it started after the last day of the lines.

    Returns household_key, expected_uplift (extra spend a day of the campaign) and
    target_fifth: 5 for the fifth of households with the largest uplift, 1 for
    those to leave alone. :func:`campaign_uplift_by_fifth` tells how far to trust it.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    daily = daily_activity(lines)
    last = daily.agg(F.max("day")).first()[0] or 0
    now = history_features(daily.withColumn("_cut", F.lit(last)), F.col("_cut"), ["household_key"])
    scored = _scored(contact_history(lines, campaigns, contacts), logged(now, HISTORY_FEATURES))
    ranked = rank_quantile_score(scored.select("household_key", "expected_uplift"), "expected_uplift", "household_key", "target_fifth")
    return ranked.select("household_key", "expected_uplift", "target_fifth")


def campaign_uplift_by_fifth(lines: DataFrame, campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """What past campaigns really added in each fifth of expected uplift.

    Returns a row for each target_fifth: contacted and held-out pairs of household
    and campaign, their spend a day, the difference and its 95 % interval. If the
    intervals of the fifths overlap widely, the contacts do not show whom a
    campaign moves, and targeting by it gains nothing.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    history = contact_history(lines, campaigns, contacts).checkpoint()
    scored = _scored(history, history).withColumn("pair", F.concat_ws(":", "household_key", "campaign"))
    ranked = rank_quantile_score(scored, "expected_uplift", "pair", "target_fifth")
    groups = {"contacted": F.col("contacted") == 1, "control": F.col("contacted") == 0}
    spend = {name: F.when(mine, F.col("daily_spend")) for name, mine in groups.items()}
    measured = ranked.groupBy("target_fifth").agg(
        F.avg("expected_uplift").alias("expected_uplift"),
        *(F.count(x).alias(f"{name}_pairs") for name, x in spend.items()),
        *(F.avg(x).alias(f"{name}_spend") for name, x in spend.items()),
        F.sqrt(sum(F.var_samp(x) / F.count(x) for x in spend.values())).alias("error"),
    )
    uplift = F.col("contacted_spend") - F.col("control_spend")
    return measured.select(
        *measured.drop("error").columns,
        uplift.alias("uplift"),
        (uplift - 1.96 * F.col("error")).alias("uplift_low"),
        (uplift + 1.96 * F.col("error")).alias("uplift_high"),
    )
