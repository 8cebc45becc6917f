"""Segment sizes refreshed after every micro-batch of landed lines.

The stream is that of ``household_metrics``, whose table is merged first;
the whole scored population is then re-ranked from that table, because one
household's new purchase can move every quintile edge. The segment size
table is replaced after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators.rfm import rfm_scores
from cartwise.operators.segments import segment_sizes
from cartwise.sources.versioned import VersionedTable, scratch_table_path
from cartwise.streaming.household_metrics import (
    household_metrics_handler,
    household_metrics_stream,
)
from cartwise.streaming.runner import final_table, line_stream_of, run_to_end

SIZES_SCHEMA = "segment string, households bigint, household_share double"


def scores_from_metrics(metrics: DataFrame, max_day: int) -> DataFrame:
    """Scores of a household metrics table, with reference day ``max_day + 1``."""
    return rfm_scores(
        metrics.select(
            "household_key",
            (F.lit(int(max_day) + 1) - F.col("last_day")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def segment_sizes_handler(spark: SparkSession, table_path: str):
    base = table_path.rstrip("/")
    metrics_store, merge_metrics = household_metrics_handler(spark, f"{base}/_household_metrics")
    sizes_store = VersionedTable(spark, base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_metrics(batch, batch_id)
        _, marker = sizes_store.latest()
        if marker is not None and batch_id <= marker["batch_id"]:
            return
        _, metrics_marker = metrics_store.latest()
        metrics = metrics_store.read()
        if metrics is None or metrics_marker.get("max_day") is None:
            return
        sizes = segment_sizes(scores_from_metrics(metrics, metrics_marker["max_day"]))
        sizes_store.commit(sizes, {"batch_id": batch_id})

    return sizes_store, handle


def streaming_segment_sizes(
    spark: SparkSession, base_dir: str, table_path: str | None = None
) -> DataFrame:
    """Stream the purchase lines and keep the segment size table current."""
    path = table_path or scratch_table_path(spark, "segment_sizes")
    store, handler = segment_sizes_handler(spark, path)
    source = household_metrics_stream(line_stream_of(spark, base_dir))
    run_to_end(source, handler, f"{path}/_stream")
    return final_table(spark, store, SIZES_SCHEMA)
