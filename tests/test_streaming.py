"""Streaming jobs over several landed files, with a restart part-way."""

import duckdb
import pytest

from cartwise.plans import campaigns, segments, streaming as plans
from cartwise.sources.tables import read_table
from cartwise.streaming import campaign_response, daily_revenue, household_metrics, segment_sizes
from cartwise.streaming.runner import line_stream, run_to_end
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def _land_in_three_files(source: str, folder: str) -> list[str]:
    """Split the lines by landing time into three Parquet files, in landing order."""
    con = duckdb.connect()
    lo, hi = con.sql(f"SELECT min(loaded_at), max(loaded_at) FROM '{source}'").fetchall()[0]
    step = (hi - lo) / 3
    edges = [lo, lo + step, lo + 2 * step, None]
    paths = []
    for i in range(3):
        cond = f"loaded_at >= TIMESTAMP '{edges[i]}'"
        if edges[i + 1] is not None:
            cond += f" AND loaded_at < TIMESTAMP '{edges[i + 1]}'"
        path = f"{folder}/landed-{i}.parquet"
        con.execute(f"COPY (SELECT * FROM '{source}' WHERE {cond}) TO '{path}' (FORMAT parquet)")
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    base = f"{data_root()}/odd"
    staging = str(tmp_path_factory.mktemp("staging"))
    return base, _land_in_three_files(f"{base}/basket_lines.parquet", staging)


def _stream_dir(tmp_path, files):
    folder = tmp_path / "incoming"
    folder.mkdir(exist_ok=True)
    for f in files:
        target = folder / f.rsplit("/", 1)[-1]
        if not target.exists():
            target.write_bytes(open(f, "rb").read())
    return str(folder)


def _metrics_run(spark, incoming, table):
    store, handler = household_metrics.household_metrics_handler(spark, table)
    source = household_metrics.household_metrics_stream(line_stream(spark, incoming, 1))
    run_to_end(source, handler, f"{table}/_stream")
    return store, handler


def test_household_metrics_resume_after_stop(spark, landed, tmp_path):
    base, files = landed
    table = str(tmp_path / "metrics")
    incoming = _stream_dir(tmp_path, files[:2])
    store, _ = _metrics_run(spark, incoming, table)
    assert store.latest()[0] == 2
    _stream_dir(tmp_path, files)
    store, _ = _metrics_run(spark, incoming, table)
    assert store.latest()[0] == 3
    assert_same(store.read(), duck(base), plans.STREAMING_HOUSEHOLD_METRICS_SQL)


def test_replayed_batch_is_not_counted_twice(spark, landed, tmp_path):
    base, files = landed
    table = str(tmp_path / "metrics")
    store, handler = _metrics_run(spark, _stream_dir(tmp_path, files), table)
    version = store.latest()[0]
    # a batch id already committed is skipped, whatever it holds
    handler(household_metrics.household_metrics_stream(spark.read.parquet(files[0])), 0)
    assert store.latest()[0] == version
    assert_same(store.read(), duck(base), plans.STREAMING_HOUSEHOLD_METRICS_SQL)


def test_daily_revenue_over_batches(spark, landed, tmp_path):
    base, files = landed
    table = str(tmp_path / "daily")
    store, handler = daily_revenue.daily_revenue_handler(spark, table)
    source = daily_revenue.daily_revenue_stream(line_stream(spark, _stream_dir(tmp_path, files), 1))
    run_to_end(source, handler, f"{table}/_stream")
    assert store.latest()[0] == 3
    assert_same(store.read(), duck(base), plans.STREAMING_DAILY_REVENUE_SQL)
    late = daily_revenue.late_lines(spark, table)
    total_late = store.read().groupBy().sum("late_lines").collect()[0][0]
    assert late.count() == total_late


def test_campaign_flags_over_batches(spark, landed, tmp_path):
    base, files = landed
    table = str(tmp_path / "flags")
    store, handler = campaign_response.campaign_response_handler(
        spark, table, read_table(spark, base, "assignments"), read_table(spark, base, "campaigns")
    )
    run_to_end(line_stream(spark, _stream_dir(tmp_path, files), 1), handler, f"{table}/_stream")
    assert_same(store.read(), duck(base), campaigns.CAMPAIGN_RESPONSE_FLAGS_SQL)


def test_segment_sizes_over_batches(spark, landed, tmp_path):
    base, files = landed
    table = str(tmp_path / "sizes")
    store, handler = segment_sizes.segment_sizes_handler(spark, table)
    source = household_metrics.household_metrics_stream(line_stream(spark, _stream_dir(tmp_path, files), 1))
    run_to_end(source, handler, f"{table}/_stream")
    assert store.latest()[0] == 3
    assert_same(store.read(), duck(base), segments.SEGMENT_SIZES_SQL)


@pytest.mark.parametrize(
    "handler_of, stream_of, sql",
    [
        (household_metrics.household_metrics_handler, household_metrics.household_metrics_stream,
         plans.STREAMING_HOUSEHOLD_METRICS_SQL),
        (segment_sizes.segment_sizes_handler, household_metrics.household_metrics_stream, segments.SEGMENT_SIZES_SQL),
    ],
)
def test_restart_after_a_stop_between_table_commit_and_batch_record(
    spark, landed, tmp_path, handler_of, stream_of, sql
):
    base, files = landed
    table = str(tmp_path / "table")
    incoming = _stream_dir(tmp_path, files)
    store, handler = handler_of(spark, table)
    run_to_end(stream_of(line_stream(spark, incoming, 1)), handler, f"{table}/_stream")
    # what a stop leaves behind: the table has the last batch, the stream's own record does not
    for name in ("2", ".2.crc"):
        (tmp_path / "table/_stream/commits" / name).unlink(missing_ok=True)
    store, handler = handler_of(spark, table)
    run_to_end(stream_of(line_stream(spark, incoming, 1)), handler, f"{table}/_stream")
    assert store.latest()[0] == 3
    assert_same(store.read(), duck(base), sql)
