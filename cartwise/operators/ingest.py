"""Cleaning of landed purchase lines and merging of landed demographic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.operators.demographics import PROFILE_COLUMNS, latest_records
from cartwise.sources.schemas import BASKET_LINES
from cartwise.sources.versioned import upsert

LINE_COLUMNS = tuple(BASKET_LINES.fieldNames())
FIRST_DAY, LAST_DAY = 1, 711


def failed_rule(first_day: int = FIRST_DAY, last_day: int = LAST_DAY) -> Column:
    """Name of the first rule a line breaks, or NULL for a usable line."""
    return (
        F.when(F.col("household_key").isNull(), F.lit("null_household_key"))
        .when(F.col("sales_value").isNull(), F.lit("null_sales_value"))
        .when(~F.col("day").between(first_day, last_day), F.lit("day_out_of_range"))
    )


def split_lines(
    raw: DataFrame, first_day: int = FIRST_DAY, last_day: int = LAST_DAY
) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) from raw landed lines.

    Quarantine holds the unusable rows with the rule they failed. Clean holds
    one row per set of usable rows that agree in every column but
    ``loaded_at`` (exact repeats and re-sent copies), the one that landed
    first. The de-duplication is an aggregation on the twelve content
    columns, so repeated copies meet map-side and a hot key never sorts in
    one task.
    """
    tagged = raw.withColumn("failed_rule", failed_rule(first_day, last_day))
    quarantine = tagged.where(F.col("failed_rule").isNotNull())
    content = [c for c in LINE_COLUMNS if c != "loaded_at"]
    clean = (
        tagged.where(F.col("failed_rule").isNull())
        .groupBy(*content)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .select(*LINE_COLUMNS)
    )
    return clean, quarantine


def merge_profiles(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-profile table after merging a batch of landed records.

    For each household the record with the greatest ``loaded_at`` wins: a
    newer record replaces the stored one and an older one never does, so
    batches may arrive in any order or size and give the same final table.
    Only the households named in the batch are recomputed.
    """
    records = batch.select(*PROFILE_COLUMNS)
    if current is None:
        return latest_records(records).select(*PROFILE_COLUMNS)
    touched = current.select(*PROFILE_COLUMNS).join(
        records.select("household_key").distinct(), "household_key", "left_semi"
    )
    merged = latest_records(touched.unionByName(records)).select(*PROFILE_COLUMNS)
    return upsert(current.select(*PROFILE_COLUMNS), merged, ["household_key"])
