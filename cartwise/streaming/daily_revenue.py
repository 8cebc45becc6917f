"""Daily lines, baskets and revenue kept current as lines land.

A line is too late when it lands four or more days after midnight of its
purchase date. Too-late lines go to a side table (one folder per merged
batch) and only add to the day's ``late_lines``; on-time lines add to lines
and revenue. Baskets count once per day: Spark's stateful
``dropDuplicates`` on (day, basket) over the on-time lines adds one marker
row the first time a basket is seen on a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.bands import DAY_ONE, day_to_date
from cartwise.operators.rfm import MONEY, money_sum, positive_sales
from cartwise.sources.schemas import BASKET_LINES
from cartwise.sources.versioned import VersionedTable, scratch_table_path, upsert
from cartwise.streaming.runner import (
    final_table,
    line_stream_of,
    merging_batches,
    read_parts,
    run_to_end,
    write_part,
)

DAILY_COLUMNS = ("day", "lines", "baskets", "revenue", "late_lines")
DAILY_SCHEMA = "day int, lines bigint, baskets bigint, revenue decimal(18,2), late_lines bigint"
LATE_AFTER_DAYS = 4
LINE_COLUMNS = tuple(BASKET_LINES.fieldNames())


def is_too_late(origin: dt.date = DAY_ONE, after_days: int = LATE_AFTER_DAYS) -> Column:
    """True when a line lands ``after_days`` days or more after its day's midnight."""
    deadline = F.date_add(day_to_date("day", origin), after_days).cast("timestamp_ntz")
    return F.col("loaded_at") >= deadline


def daily_revenue_stream(lines: DataFrame) -> DataFrame:
    """Landed lines tagged ``_late``, plus a ``_first`` marker row per new on-time (day, basket)."""
    tagged = lines.withColumn("_late", is_too_late())
    raw = tagged.withColumn("_first", F.lit(False))
    firsts = (
        tagged.where(~F.col("_late"))
        .dropDuplicates(["day", "basket_id"])
        .withColumn("_first", F.lit(True))
    )
    return raw.unionByName(firsts)


def merge_daily(
    current: DataFrame | None, batch: DataFrame, batch_id: int, base: str
) -> DataFrame:
    lines = batch.where(~F.col("_first"))
    write_part(lines.where(F.col("_late")).select(*LINE_COLUMNS), f"{base}/_late_lines", batch_id)
    on_time = ~F.col("_late") & ~F.col("_first")
    per_day = batch.groupBy("day").agg(
        F.count_if(on_time).alias("_lines"),
        money_sum(F.when(on_time, positive_sales())).alias("_revenue"),
        F.count_if(F.col("_late") & ~F.col("_first")).alias("_late"),
        F.count_if(F.col("_first")).alias("_new"),
    )
    if current is None:
        return per_day.select(
            "day",
            F.col("_lines").cast("long").alias("lines"),
            F.col("_new").cast("long").alias("baskets"),
            F.col("_revenue").cast(MONEY).alias("revenue"),
            F.col("_late").cast("long").alias("late_lines"),
        )
    zero = F.lit(0)
    before = current.join(per_day.select("day"), "day", "left_semi")
    changed = per_day.join(before, "day", "left").select(
        "day",
        (F.coalesce(F.col("lines"), zero) + F.col("_lines")).cast("long").alias("lines"),
        (F.coalesce(F.col("baskets"), zero) + F.col("_new")).cast("long").alias("baskets"),
        (F.coalesce(F.col("revenue"), zero) + F.col("_revenue")).cast(MONEY).alias("revenue"),
        (F.coalesce(F.col("late_lines"), zero) + F.col("_late")).cast("long").alias("late_lines"),
    )
    return upsert(current.select(*DAILY_COLUMNS), changed, ["day"])


def daily_revenue_handler(spark: SparkSession, table_path: str):
    """(store, foreachBatch handler) for batches of ``daily_revenue_stream``."""
    store = VersionedTable(spark, table_path)
    base = table_path.rstrip("/")

    def merge(batch, batch_id, marker):
        return merge_daily(store.read(), batch, batch_id, base), {}

    return store, merging_batches(store, merge)


def late_lines(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The side table of too-late lines of every merged batch."""
    store = VersionedTable(spark, table_path)
    _, marker = store.latest()
    if marker is None:
        return None
    return read_parts(spark, f"{table_path.rstrip('/')}/_late_lines", marker["batch_id"] + 1)


def streaming_daily_revenue(
    spark: SparkSession, base_dir: str, table_path: str | None = None
) -> DataFrame:
    """Stream the purchase lines into the daily revenue table; return its final state."""
    path = table_path or scratch_table_path(spark, "daily_revenue")
    store, handler = daily_revenue_handler(spark, path)
    run_to_end(daily_revenue_stream(line_stream_of(spark, base_dir)), handler, f"{path}/_stream")
    return final_table(spark, store, DAILY_SCHEMA)
