"""Campaign response flags that turn on as in-window lines land.

The flag table starts with every distinct assignment at 0. Each micro-batch
is reduced to distinct (household, day) rows and semi-joined with the
assignments' windows; matched pairs are upserted with flag 1. A flag is only
ever set, never cleared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators.campaigns import assignment_pairs
from cartwise.sources.tables import read_table
from cartwise.sources.versioned import VersionedTable, scratch_table_path, upsert
from cartwise.streaming.runner import final_table, line_stream_of, merging_batches, run_to_end

FLAG_COLUMNS = ("household_key", "campaign", "description", "responded")
FLAG_SCHEMA = "household_key bigint, campaign int, description string, responded int"


def initial_flags(assignments: DataFrame) -> DataFrame:
    return assignment_pairs(assignments).select(
        "household_key", "campaign", "description", F.lit(0).cast("int").alias("responded")
    )


def merge_flags(
    current: DataFrame, batch: DataFrame, campaigns: DataFrame
) -> DataFrame:
    windows = current.where(F.col("responded") == 0).join(
        campaigns.select("campaign", "start_day", "end_day"), "campaign"
    )
    days = batch.where(F.col("household_key").isNotNull()).select("household_key", "day").distinct()
    w, d = windows.alias("w"), days.alias("d")
    hits = w.join(
        d,
        (F.col("w.household_key") == F.col("d.household_key"))
        & F.col("d.day").between(F.col("w.start_day"), F.col("w.end_day")),
        "left_semi",
    ).select("household_key", "campaign", "description", F.lit(1).cast("int").alias("responded"))
    return upsert(current.select(*FLAG_COLUMNS), hits, ["household_key", "campaign"])


def campaign_response_handler(
    spark: SparkSession, table_path: str, assignments: DataFrame, campaigns: DataFrame
):
    store = VersionedTable(spark, table_path)

    def merge(batch, batch_id, marker):
        current = store.read()
        if current is None:
            current = initial_flags(assignments)
        return merge_flags(current, batch, campaigns), {}

    return store, merging_batches(store, merge)


def streaming_campaign_response(
    spark: SparkSession, base_dir: str, table_path: str | None = None
) -> DataFrame:
    """Stream the purchase lines and keep the campaign response flags current."""
    path = table_path or scratch_table_path(spark, "campaign_response")
    assignments = read_table(spark, base_dir, "assignments")
    campaigns = read_table(spark, base_dir, "campaigns")
    store, handler = campaign_response_handler(spark, path, assignments, campaigns)
    run_to_end(line_stream_of(spark, base_dir), handler, f"{path}/_stream")
    if store.read() is None:
        return initial_flags(assignments)
    return final_table(spark, store, FLAG_SCHEMA)
