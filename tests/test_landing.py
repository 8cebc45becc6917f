"""Line ingestion, profile merges and the segment history merge."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwise.operators.history import QUARTERLY_CUTOFFS, segment_periods
from cartwise.operators.ingest import merge_profiles, split_lines
from cartwise.operators.rfm import rfm_scores_at_cutoffs
from cartwise.plans import demographics, history, ingest
from cartwise.sources import read_table
from cartwise.sources.schemas import BASKET_LINES, DEMOGRAPHICS
from tests.oracle import assert_same, duck, spark_rows

T0 = dt.datetime(2022, 3, 8, 9, 0)


def _line(hh, basket, day, value, landed):
    money = Decimal(value) if value is not None else None
    return (hh, basket, day, 7, 1, money, 3, Decimal("0.00"), 930, (day - 1) // 7 + 1,
            Decimal("0.00"), Decimal("0.00"), landed)


def test_split_quarantines_and_keeps_first_copy(spark):
    # made-up landed lines: copies, a missing household, a missing value, bad days
    rows = [
        _line(1, 10, 2, "1.00", T0),
        _line(1, 10, 2, "1.00", T0),  # exact repeat
        _line(1, 10, 2, "1.00", T0 + dt.timedelta(days=3)),  # re-sent copy
        _line(None, 11, 2, "1.00", T0),
        _line(2, 12, 2, None, T0),
        _line(2, 12, 0, "1.00", T0),
        _line(2, 12, 712, "1.00", T0),
        _line(2, 13, 5, "2.00", T0),
    ]
    clean, quarantine = split_lines(spark.createDataFrame(rows, BASKET_LINES))
    kept = clean.collect()
    assert len(kept) == 2
    assert {r["basket_id"]: r["loaded_at"] for r in kept} == {10: T0, 13: T0}
    rules = sorted(r["failed_rule"] for r in quarantine.collect())
    assert rules == ["day_out_of_range", "day_out_of_range", "null_household_key", "null_sales_value"]


def test_ingest_rerun_leaves_same_tables(spark, sf001, scratch):
    first = spark_rows(ingest.ingest_basket_lines(spark, sf001, scratch))
    again = spark_rows(ingest.ingest_basket_lines(spark, sf001, scratch))
    assert first == again
    assert_same(spark.read.parquet(f"{scratch}/clean"), duck(sf001), ingest.INGEST_BASKET_LINES_SQL)
    raw = read_table(spark, sf001, "basket_lines").count()
    kept = spark.read.parquet(f"{scratch}/clean").count()
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert kept + quarantined <= raw


def test_profile_merge_in_any_batches_and_order(spark, odd_dir):
    records = read_table(spark, odd_dir, "demographics")
    whole = spark_rows(merge_profiles(None, records))
    early = records.where(F.col("loaded_at") < F.lit("2023-01-01").cast("timestamp_ntz"))
    late = records.where(F.col("loaded_at") >= F.lit("2023-01-01").cast("timestamp_ntz"))
    forward = spark_rows(merge_profiles(merge_profiles(None, early), late))
    backward = spark_rows(merge_profiles(merge_profiles(None, late), early))
    assert whole == forward == backward


def test_profile_batches_are_applied_once(spark, odd_dir, scratch):
    records = read_table(spark, odd_dir, "demographics")
    path = f"{scratch}/profiles"
    ingest.merge_demographic_batch(spark, path, records, 0)
    # made-up older record for an existing household: it must not replace the stored one
    key = records.select("household_key").first()[0]
    old = spark.createDataFrame(
        [(key, "x", "x", "x", "x", "x", "x", "x", dt.datetime(2000, 1, 1))], DEMOGRAPHICS
    )
    ingest.merge_demographic_batch(spark, path, old, 1)
    final = ingest.merge_demographic_batch(spark, path, records, 1)
    assert_same(final, duck(odd_dir), ingest.DEMOGRAPHICS_UPSERT_SQL)


def test_history_merge_resumes_without_duplicates(spark, sf001, scratch):
    lines = read_table(spark, sf001, "basket_lines")
    snaps = (
        rfm_scores_at_cutoffs(lines, QUARTERLY_CUTOFFS)
        .select("cutoff_day", "household_key", "segment")
        .checkpoint()
    )
    path = f"{scratch}/history"
    history.merge_segment_history(spark, snaps, path, QUARTERLY_CUTOFFS[:3])
    resumed = history.merge_segment_history(spark, snaps, path, QUARTERLY_CUTOFFS)
    expected = segment_periods(snaps, QUARTERLY_CUTOFFS[-1])
    assert spark_rows(resumed) == spark_rows(expected)


def test_export_survives_csv_round_trip(spark, sf001, scratch):
    out = f"{scratch}/export"
    written = demographics.write_segment_export(spark, sf001, out)
    assert len(written.columns) == 15
    assert spark_rows(written) == spark_rows(demographics.segment_export_rows(spark, sf001))
    rows = written.count()
    again = demographics.write_segment_export(spark, sf001, out)
    assert again.count() == rows


def test_a_second_upsert_takes_what_has_landed_since(spark, tmp_path):
    # made-up profile records: one newer, one older and one of a new household land after the first run
    def record(household, income, day):
        return (household, "35-44", "M", income, "Owner", "label", "2", "0", T0 + dt.timedelta(days=day))

    first = [record(1, "50-74K", 5), record(2, "15-24K", 5)]
    later = [record(1, "75-99K", 6), record(2, "250K+", 1), record(3, "35-49K", 1)]
    base, profile = str(tmp_path / "in"), str(tmp_path / "profile")
    for rows in (first, later):
        landed = spark.createDataFrame(rows, DEMOGRAPHICS)
        landed.write.mode("append").parquet(f"{base}/demographics.parquet")
        result = ingest.demographics_upsert(spark, base, profile)
    assert {r["household_key"]: r["income_desc"] for r in result.collect()} == {1: "75-99K", 2: "15-24K", 3: "35-49K"}
