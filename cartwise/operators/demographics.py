"""Demographic profiles and the household segment export.

A household's current profile is its record with the greatest ``loaded_at``.
Picking it is an aggregation by household (``max_by``), which Spark combines
map-side, rather than a sort of every household's records.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.bands import DEMOGRAPHIC_ATTRIBUTES, HOUSEHOLD_SIZES, INCOME_BANDS
from cartwise.functions.numeric import ratio
from cartwise.functions.segments import SEGMENT_NAMES
from cartwise.operators.rfm import SCORE_COLUMNS, money_sum

PROFILE_COLUMNS = (
    "household_key",
    "age_desc",
    "marital_status_code",
    "income_desc",
    "homeowner_desc",
    "hh_comp_desc",
    "household_size_desc",
    "kid_category_desc",
    "loaded_at",
)

EXPORT_COLUMNS = (*SCORE_COLUMNS, *DEMOGRAPHIC_ATTRIBUTES)


def latest_records(demographics: DataFrame) -> DataFrame:
    """One row per household: its record with the greatest loaded_at, as stored.

    Records equal in household and loaded_at are copies, so the pick is unique.
    """
    others = [c for c in PROFILE_COLUMNS if c != "household_key"]
    latest = (
        demographics.where(F.col("household_key").isNotNull())
        .groupBy("household_key")
        .agg(F.max_by(F.struct(*others), F.col("loaded_at")).alias("r"))
    )
    return latest.select("household_key", *[F.col(f"r.{c}").alias(c) for c in others])


def segment_export(scores: DataFrame, demographics: DataFrame) -> DataFrame:
    """The 15-column household file: nine score columns and six demographics.

    Every scored household appears once; one without a profile gets NULLs.
    """
    profile = latest_records(demographics).select("household_key", *DEMOGRAPHIC_ATTRIBUTES)
    return scores.join(profile, "household_key", "left").select(*EXPORT_COLUMNS)


def demographic_overlay(scores: DataFrame, demographics: DataFrame) -> DataFrame:
    """Every scored household with its current profile columns; NULL where it has none."""
    profile = latest_records(demographics).drop("loaded_at")
    return scores.join(profile, "household_key", "left")


def known_demographics(overlay: DataFrame) -> DataFrame:
    """Overlay rows whose income band is present."""
    return overlay.where(F.col("income_desc").isNotNull())


def _band_table(spark, dimension: str, bands: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        [(dimension, b, i + 1) for i, b in enumerate(bands)],
        "dimension string, band string, band_order int",
    )


def segment_mix_by_demographics(export: DataFrame) -> DataFrame:
    """Segment mix inside each listed income band and household size.

    Known rows are those with an income band. Within each dimension every
    listed band is paired with every segment seen among known rows with a
    value there; shares divide by the band's known rows (NULL for an empty
    band). Labels match exactly as stored.
    """
    known = known_demographics(export)
    return segment_mix(known, "income", "income_desc", INCOME_BANDS).unionByName(
        segment_mix(known, "household_size", "household_size_desc", HOUSEHOLD_SIZES)
    )


def segment_mix(known: DataFrame, dimension: str, col: str, bands: Sequence[str]) -> DataFrame:
    """Row-normalised segment mix over the listed, ordered bands of one column.

    The grid pairs the listed bands (a fixed, short list) with the segments
    seen; a band with no known rows keeps its rows with a NULL share.
    """
    spark = known.sparkSession
    counts = (
        known.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("band"), "segment")
        .agg(F.count(F.lit(1)).alias("households"))
    )
    segments = counts.select("segment").distinct()
    grid = F.broadcast(_band_table(spark, dimension, bands)).crossJoin(segments)
    band_totals = counts.groupBy("band").agg(F.sum("households").alias("_band_total"))
    households = F.coalesce(F.col("households"), F.lit(0))
    return (
        grid.join(counts, ["band", "segment"], "left")
        .join(band_totals, "band", "left")
        .select(
            "dimension",
            "band",
            "band_order",
            "segment",
            households.cast("long").alias("households"),
            ratio(households, F.col("_band_total")).alias("share"),
        )
    )


def segment_mix_matrix(export: DataFrame, segments: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """The segment mix in wide form: one row per band, one column with the share of each segment.

    Both dimensions are counted in one aggregation. All shares of a band without
    known rows are NULL.
    """
    bands = _band_table(export.sparkSession, "income", INCOME_BANDS).union(
        _band_table(export.sparkSession, "household_size", HOUSEHOLD_SIZES)
    )
    columns = {name: re.sub(r"\W+", "_", name.lower()) for name in segments}
    stacked = known_demographics(export).select(
        "segment",
        F.inline(
            F.array(
                F.struct(F.lit("income").alias("dimension"), F.col("income_desc").alias("band")),
                F.struct(F.lit("household_size").alias("dimension"), F.col("household_size_desc").alias("band")),
            )
        ),
    )
    counts = stacked.groupBy("dimension", "band").agg(
        F.count(F.lit(1)).alias("known"),
        *[F.count_if(F.col("segment") == name).alias(column) for name, column in columns.items()],
    )
    return bands.join(counts, ["dimension", "band"], "left").select(
        "dimension", "band", "band_order", *[ratio(column, "known").alias(column) for column in columns.values()]
    )


def segment_demographics(
    export: DataFrame, attributes: Sequence[str] = DEMOGRAPHIC_ATTRIBUTES
) -> DataFrame:
    """Make-up of each segment by every demographic attribute's stored values."""
    long = export.select(
        "segment",
        F.explode(
            F.array(
                *[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]
            )
        ).alias("a"),
    ).select("segment", "a.attribute", "a.value").where(F.col("value").isNotNull())
    counted = long.groupBy("segment", "attribute", "value").agg(
        F.count(F.lit(1)).alias("households")
    )
    w = Window.partitionBy("segment", "attribute")
    return counted.withColumn("share", ratio(F.col("households"), F.sum("households").over(w)))


def income_band_kpis(export: DataFrame) -> DataFrame:
    """Revenue per household and Champions' share in each income band.

    A label that is not exactly one of the listed bands (NULL, missing
    profile, other spelling) falls in 'Not known', ordered last.
    """
    spark = export.sparkSession
    bands = F.broadcast(
        spark.createDataFrame(
            [(b, i + 1) for i, b in enumerate(INCOME_BANDS)], "income_desc string, band_order int"
        )
    )
    labelled = export.join(bands, "income_desc", "left").select(
        F.when(F.col("band_order").isNotNull(), F.col("income_desc"))
        .otherwise(F.lit("Not known"))
        .alias("band"),
        F.coalesce(F.col("band_order"), F.lit(len(INCOME_BANDS) + 1)).cast("int").alias(
            "band_order"
        ),
        "segment",
        "monetary",
    )
    per = labelled.groupBy("band", "band_order").agg(
        F.count(F.lit(1)).alias("households"),
        money_sum("monetary").alias("revenue"),
        F.count_if(F.col("segment") == "Champions").alias("_champions"),
    )
    return per.select(
        "band",
        "band_order",
        "households",
        "revenue",
        ratio("revenue", "households").alias("revenue_per_household"),
        ratio("_champions", "households").alias("champion_share"),
    )


def household_profile(
    export: DataFrame, flags: DataFrame, redemptions: DataFrame, lines: DataFrame
) -> DataFrame:
    """One wide row per exported household for drill-down reports."""
    campaigns = flags.groupBy("household_key").agg(
        F.count(F.lit(1)).alias("campaigns_assigned"),
        F.sum("responded").alias("campaigns_responded"),
    )
    redeemed = redemptions.groupBy("household_key").agg(
        F.count("coupon_upc").alias("redemption_count")
    )
    coupons = (
        lines.where(F.col("household_key").isNotNull())
        .groupBy("household_key")
        .agg(F.sum("coupon_disc").alias("coupon_disc"))
    )
    joined = (
        export.select("household_key", "segment", "rfm_score", "monetary", "frequency", "income_desc")
        .join(campaigns, "household_key", "left")
        .join(redeemed, "household_key", "left")
        .join(coupons, "household_key", "left")
    )
    zero = F.lit(0)
    return joined.select(
        "household_key",
        "segment",
        "rfm_score",
        "monetary",
        "income_desc",
        F.coalesce(F.col("campaigns_assigned"), zero).cast("long").alias("campaigns_assigned"),
        F.coalesce(F.col("campaigns_responded"), zero).cast("long").alias("campaigns_responded"),
        F.coalesce(F.col("redemption_count"), zero).cast("long").alias("redemption_count"),
        (-F.coalesce(F.col("coupon_disc"), zero)).cast("decimal(18,2)").alias("coupon_value"),
        ratio("monetary", "frequency").alias("spend_per_trip"),
    )
