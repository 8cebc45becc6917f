"""Physical plans: pushdown, no Python UDFs, no single-partition windows or nested loops."""

import re

import pytest

from cartwise.operators import campaigns
from cartwise.operators.rfm import household_rfm_metrics, household_rfm_scores
from cartwise.plans.campaigns import campaign_window_overlaps, targeted_vs_untargeted_response
from cartwise.plans.models import campaign_causal_uplift, segment_uplift_by_campaign
from cartwise.sources import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_scan_reads_only_needed_columns(spark, sf001):
    text = household_rfm_metrics(read_table(spark, sf001, "basket_lines"))._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(household_key)]" in text
    assert "ReadSchema: struct<household_key:bigint,basket_id:bigint,day:int,sales_value:decimal(18,2)>" in text


def test_scores_run_without_python_or_global_window(spark, sf001):
    text = plan_of(household_rfm_scores(read_table(spark, sf001, "basket_lines")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "Window", "CartesianProduct"):
        assert banned not in text


def test_response_interval_join_is_an_equi_join(spark, sf001):
    flags = campaigns.campaign_response_flags(
        read_table(spark, sf001, "assignments"),
        read_table(spark, sf001, "campaigns"),
        read_table(spark, sf001, "basket_lines"),
    )
    text = plan_of(flags)
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "LeftSemi" in text


@pytest.mark.parametrize(
    "job",
    [campaign_window_overlaps, targeted_vs_untargeted_response, campaign_causal_uplift, segment_uplift_by_campaign],
)
def test_days_and_windows_join_on_the_day(spark, sf001, job):
    text = plan_of(job(spark, sf001))
    # Joins with one-row totals have no condition.
    assert not re.search(r"(NestedLoopJoin Build\w+|CartesianProduct)[^\n]*\(", text)
