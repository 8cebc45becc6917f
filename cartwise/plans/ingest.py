"""Landing jobs: clean the purchase lines and keep the current demographic profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import ingest as ops
from cartwise.plans.common import table
from cartwise.sources.versioned import VersionedTable, scratch_table_path


def run_line_ingest(spark: SparkSession, raw: DataFrame, output_dir: str) -> DataFrame:
    """Write ``output_dir/quarantine`` and ``output_dir/clean`` from raw lines.

    Both tables are replaced as a whole, so a rerun on the same input leaves
    the same tables and never doubles rows. Returns the clean table as written.
    """
    clean, quarantine = ops.split_lines(raw)
    out = output_dir.rstrip("/")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def ingest_basket_lines(
    spark: SparkSession, base_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw purchase lines, quarantine unusable rows, drop copies, write the clean table."""
    raw = table(spark, base_dir, "basket_lines")
    return run_line_ingest(spark, raw, output_dir or scratch_table_path(spark, "lines"))


def merge_demographic_batch(
    spark: SparkSession, table_path: str, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Merge one batch of landed records into the profile table at ``table_path``.

    Batches are committed with their id; a batch at or below the last
    committed id was already merged and is skipped, so a restart neither loses
    nor re-applies one.
    """
    store = VersionedTable(spark, table_path)
    _, marker = store.latest()
    if marker is None or batch_id > marker["batch_id"]:
        store.commit(ops.merge_profiles(store.read(), batch), {"batch_id": batch_id})
    return store.read()


def demographics_upsert(
    spark: SparkSession, base_dir: str, table_path: str | None = None
) -> DataFrame:
    """Merge the landed demographic records into the current profile table.

    Every run merges all records it finds as a new batch. The merge keeps the
    latest record of a household, so records that were merged before change
    nothing and those that have landed since are never missed.
    """
    path = table_path or scratch_table_path(spark, "demographics_profile")
    _, marker = VersionedTable(spark, path).latest()
    batch_id = 0 if marker is None else marker["batch_id"] + 1
    return merge_demographic_batch(spark, path, table(spark, base_dir, "demographics"), batch_id)


INGEST_BASKET_LINES_SQL = """
SELECT household_key, basket_id, day, product_id, quantity, sales_value, store_id, retail_disc,
       trans_time, week_no, coupon_disc, coupon_match_disc, min(loaded_at) AS loaded_at
FROM basket_lines
WHERE household_key IS NOT NULL AND sales_value IS NOT NULL AND day BETWEEN 1 AND 711
GROUP BY ALL"""

DEMOGRAPHICS_UPSERT_SQL = """
SELECT household_key, age_desc, marital_status_code, income_desc, homeowner_desc, hh_comp_desc,
       household_size_desc, kid_category_desc, loaded_at
FROM demographics
QUALIFY row_number() OVER (PARTITION BY household_key ORDER BY loaded_at DESC) = 1"""
