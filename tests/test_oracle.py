"""Each job against an independent DuckDB statement of its answer."""

import pytest

from cartwise.plans import (
    baskets,
    campaigns,
    coupons,
    dashboard,
    demographics,
    history,
    ingest,
    profiling,
    rfm,
    segments,
    streaming,
)
from tests.oracle import assert_same, duck

def _cases(module, names):
    return {name: (getattr(module, name), getattr(module, f"{name.upper()}_SQL")) for name in names}


CASES = {
    **_cases(rfm, ["household_rfm_metrics", "household_rfm_scores"]),
    **_cases(
        segments,
        [
            "segment_sizes", "unsegmented_count", "segment_score_profile", "revenue_by_segment",
            "basket_behaviour", "churn_share", "score_stats", "score_bucket_sizes",
            "score_distribution", "quintile_edges", "rfm_score_grid", "coupon_value_share",
            "discount_spend_by_segment", "headline_kpis", "monthly_revenue",
            "weekly_visits_by_segment", "segment_top_products", "department_mix_by_segment",
        ],
    ),
    **_cases(
        profiling,
        [
            "table_shapes", "null_counts", "sales_value_summary", "discount_profile",
            "rfm_summary", "basket_totals", "basket_value_histogram", "data_quality_profile",
            "referential_integrity_report", "late_line_report", "household_visit_gaps",
            "shopping_baseline", "revenue_pareto",
        ],
    ),
    **_cases(
        campaigns,
        [
            "in_window_summary", "campaign_responders", "campaign_response_flags",
            "response_overall", "campaign_response_by_segment", "targeting_gap",
            "campaign_type_reach", "response_by_campaign", "response_by_segment_and_type",
            "targeted_vs_untargeted_response", "unreached_at_risk_households",
            "campaign_window_overlaps",
        ],
    ),
    **_cases(
        coupons,
        [
            "household_redemptions", "redemption_overall", "redemption_concentration",
            "coupon_redemption_by_segment", "redemptions_by_campaign",
        ],
    ),
    **_cases(
        demographics,
        [
            "rfm_segment_export", "segment_mix_by_demographics", "segment_demographics",
            "income_band_kpis", "household_profile",
        ],
    ),
    **_cases(
        history,
        ["monthly_segment_sizes", "segment_migration", "segment_history_merge", "segment_retention"],
    ),
    **_cases(history, ["cohort_retention", "store_churn"]),
    **_cases(campaigns, ["campaign_control_test"]),
    **_cases(coupons, ["coupon_habit_spend"]),
    **_cases(demographics, ["segment_mix_matrix"]),
    **_cases(baskets, ["product_affinity"]),
    **_cases(dashboard, ["dashboard_refresh"]),
    **_cases(ingest, ["ingest_basket_lines", "demographics_upsert"]),
    **_cases(segments, ["store_segment_mix"]),
    "segment_export_rows": (demographics.segment_export_rows, demographics.RFM_SEGMENT_EXPORT_SQL),
    **_cases(coupons, ["redemption_lag_by_type"]),
    **_cases(profiling, ['transaction_profile', 'zero_value_lines', 'zero_baskets', 'demographic_coverage']),
    **_cases(rfm, ['recency', 'frequency', 'monetary']),
    **_cases(campaigns, ['in_window_transactions', 'response_by_segment', 'targeted_by_segment']),
    **_cases(coupons, ['redemption_rate_by_segment', 'avg_redemptions_by_segment']),
    **_cases(demographics, ['demographic_overlay', 'known_demographics', 'segment_mix_by_income', 'segment_mix_by_size']),
    **_cases(
        streaming,
        [
            "streaming_household_metrics", "streaming_daily_revenue",
            "streaming_campaign_response", "streaming_segment_sizes",
        ],
    ),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), con, sql)
