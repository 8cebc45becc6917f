"""Household last day, basket count and spend, kept current as lines land.

The stream carries every landed line plus, from Spark's stateful
``dropDuplicates`` on (household, basket), one marker row the first time a
basket is seen; the state store remembers seen baskets across micro-batches
and restarts. Each micro-batch is reduced per household and upserted into
the metrics table; households the batch does not touch keep their row. The
largest day on any line, with or without a household, is kept in the commit
record, since the reference day derives from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators.rfm import MONEY, money_sum, positive_sales
from cartwise.sources.versioned import VersionedTable, scratch_table_path, upsert
from cartwise.streaming.runner import final_table, line_stream_of, merging_batches, run_to_end

METRICS_COLUMNS = ("household_key", "last_day", "frequency", "monetary")
METRICS_SCHEMA = "household_key bigint, last_day int, frequency bigint, monetary decimal(18,2)"


def household_metrics_stream(lines: DataFrame) -> DataFrame:
    """Landed lines, each with ``_first = false``, plus a ``_first = true`` row per new basket."""
    raw = lines.select(
        "household_key", "day", positive_sales().alias("spend"), F.lit(False).alias("_first")
    )
    firsts = (
        lines.where(F.col("household_key").isNotNull())
        .dropDuplicates(["household_key", "basket_id"])
        .select(
            "household_key",
            F.lit(None).cast("int").alias("day"),
            F.lit(None).cast(MONEY).alias("spend"),
            F.lit(True).alias("_first"),
        )
    )
    return raw.unionByName(firsts)


def merge_lines(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The household metrics table after one micro-batch of ``household_metrics_stream``."""
    delta = (
        batch.where(F.col("household_key").isNotNull())
        .groupBy("household_key")
        .agg(
            F.max("day").alias("_day"),
            money_sum("spend").alias("_spend"),
            F.count_if(F.col("_first")).alias("_new"),
        )
    )
    if current is None:
        return delta.select(
            "household_key",
            F.col("_day").cast("int").alias("last_day"),
            F.col("_new").cast("long").alias("frequency"),
            F.col("_spend").cast(MONEY).alias("monetary"),
        )
    before = current.join(delta.select("household_key"), "household_key", "left_semi")
    changed = delta.join(before, "household_key", "left").select(
        "household_key",
        F.greatest(F.col("last_day"), F.col("_day")).cast("int").alias("last_day"),
        (F.coalesce(F.col("frequency"), F.lit(0)) + F.col("_new")).cast("long").alias("frequency"),
        (F.coalesce(F.col("monetary"), F.lit(0)) + F.col("_spend")).cast(MONEY).alias("monetary"),
    )
    return upsert(current.select(*METRICS_COLUMNS), changed, ["household_key"])


def household_metrics_handler(spark: SparkSession, table_path: str):
    """(store, foreachBatch handler) for batches of ``household_metrics_stream``."""
    store = VersionedTable(spark, table_path)

    def merge(batch, batch_id, marker):
        table = merge_lines(store.read(), batch)
        batch_max = batch.agg(F.max("day")).collect()[0][0]
        known = marker.get("max_day") if marker else None
        days = [d for d in (known, batch_max) if d is not None]
        return table, {"max_day": max(days) if days else None}

    return store, merging_batches(store, merge)


def streaming_household_metrics(
    spark: SparkSession, base_dir: str, table_path: str | None = None
) -> DataFrame:
    """Stream the purchase lines into the household metrics table; return its final state."""
    path = table_path or scratch_table_path(spark, "household_metrics")
    store, handler = household_metrics_handler(spark, path)
    source = household_metrics_stream(line_stream_of(spark, base_dir))
    run_to_end(source, handler, f"{path}/_stream")
    return final_table(spark, store, METRICS_SCHEMA)
