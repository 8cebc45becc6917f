"""Hand-computed campaign, coupon and demographic cases on seven households."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwise.operators import campaigns as camp
from cartwise.operators import coupons
from cartwise.operators import demographics as demo
from cartwise.operators.rfm import household_rfm_scores
from cartwise.sources.schemas import ASSIGNMENTS, CAMPAIGNS, DEMOGRAPHICS, REDEMPTIONS
from tests.test_scoring_cases import SEVEN, make_lines

# Made-up campaigns, assignments, redemptions and profiles for the seven households.
# Campaign 1 runs over days 50-60, campaign 2 over 91-100; campaign 3 is not in the catalogue.
CATALOGUE = [(1, "Mailer", 50, 60), (2, "Display", 91, 100)]
ASSIGNED = [(1, 1, "Mailer"), (1, 2, "Display"), (2, 1, "Mailer"), (4, 1, "Mailer"),
            (6, 1, "Mailer"), (7, 3, "Targeted"), (99, 1, "Mailer")]
REDEEMED = [(1, 55, 11, 1), (1, 55, 11, 1), (1, 95, 12, 2), (4, 52, 11, 1), (5, 53, None, 1),
            (99, 54, 11, 1)]
LANDED = dt.datetime(2022, 6, 1)
PROFILES = [
    (1, "35-44", "M", "50-74K", "Owner", "2 Adults", "2", "0", LANDED),
    (4, "45-54", "S", "50-74K", "Renter", "Single", "5+", "3+", LANDED),
    (6, "25-34", "U", "Under 15K", "Owner", "Single", "1", "0", LANDED),
    (7, "65+", "M", None, "Owner", "2 Adults", "2", "0", LANDED),
]


@pytest.fixture(scope="module")
def case(spark):
    lines = make_lines(spark, SEVEN)
    return {
        "lines": lines,
        "scores": household_rfm_scores(lines),
        "campaigns": spark.createDataFrame(CATALOGUE, CAMPAIGNS),
        "assignments": spark.createDataFrame(ASSIGNED, ASSIGNMENTS),
        "redemptions": spark.createDataFrame(REDEEMED, REDEMPTIONS),
        "demographics": spark.createDataFrame(PROFILES, DEMOGRAPHICS),
    }


def test_response_flags(case):
    flags = camp.campaign_response_flags(case["assignments"], case["campaigns"], case["lines"])
    got = {(r["household_key"], r["campaign"]): r["responded"] for r in flags.collect()}
    assert got == {(1, 1): 0, (1, 2): 1, (2, 1): 1, (4, 1): 1, (6, 1): 0, (7, 3): 0, (99, 1): 0}
    overall = camp.response_overall(flags).collect()[0]
    assert (overall["pairs"], overall["responded"], overall["response_rate"]) == (7, 3, 3 / 7)


def test_responders_count_lines(case):
    rows = camp.campaign_responders(case["assignments"], case["campaigns"], case["lines"]).collect()
    assert {(r["household_key"], r["campaign"]): r["txn_count"] for r in rows} == {
        (1, 2): 3, (2, 1): 1, (4, 1): 1,
    }


def test_repeated_assignment_doubles_matches_but_not_flags(case, spark):
    doubled = case["assignments"].unionByName(spark.createDataFrame([(1, 2, "Display")], ASSIGNMENTS))
    rows = camp.campaign_responders(doubled, case["campaigns"], case["lines"]).collect()
    assert {(r["household_key"], r["campaign"]): r["txn_count"] for r in rows}[(1, 2)] == 6
    flags = camp.campaign_response_flags(doubled, case["campaigns"], case["lines"])
    assert flags.count() == 7


def test_response_by_segment(case):
    flags = camp.campaign_response_flags(case["assignments"], case["campaigns"], case["lines"])
    rows = camp.campaign_response_by_segment(flags, case["scores"]).collect()
    assert {r["segment"]: r["response_rate"] for r in rows} == {
        "Loyal": 1.0, "Potential Loyalists": 1.0, "Champions": 0.5, "Lost": 0.0,
    }
    assert {r["overall_rate"] for r in rows} == {3 / 7}


def test_redemptions(case):
    flags = coupons.household_redemptions(case["scores"], case["redemptions"])
    counts = {r["household_key"]: r["redemption_count"] for r in flags.collect()}
    assert counts == {1: 3, 2: 0, 3: 0, 4: 1, 5: 0, 6: 0, 7: 0}
    assert coupons.redemption_overall(flags).collect()[0][0] == 2 / 7
    conc = coupons.redemption_concentration(flags).collect()[0]
    assert (conc["segment_redemptions"], conc["other_redemptions"]) == (3, 1)
    assert (conc["redemption_share"], conc["household_share"]) == (0.75, 1 / 7)


def test_no_redemptions_gives_null_share(case, spark):
    empty = spark.createDataFrame([], REDEMPTIONS)
    flags = coupons.household_redemptions(case["scores"], empty)
    conc = coupons.redemption_concentration(flags).collect()[0]
    assert conc["redemption_share"] is None and conc["segment_redemptions"] == 0


def test_demographic_mix(case):
    export = demo.segment_export(case["scores"], case["demographics"])
    assert export.count() == 7 and len(export.columns) == 15
    mix = demo.segment_mix_by_demographics(export)
    rows = {(r["dimension"], r["band"], r["segment"]): r["share"] for r in mix.collect()}
    assert rows[("income", "50-74K", "Champions")] == 0.5
    assert rows[("income", "50-74K", "Loyal")] == 0.5
    assert rows[("household_size", "2", "Champions")] == 1.0
    assert rows[("income", "250K+", "Champions")] is None


def test_latest_record_wins(case, spark):
    later = spark.createDataFrame(
        [(1, "35-44", "M", "75-99K", "Owner", "2 Adults", "3", "1", dt.datetime(2022, 7, 1))],
        DEMOGRAPHICS,
    )
    latest = demo.latest_records(case["demographics"].unionByName(later))
    row = latest.where(F.col("household_key") == 1).collect()[0]
    assert (row["income_desc"], row["household_size_desc"]) == ("75-99K", "3")


def test_line_level_matches_agree_with_summary(case):
    windows = camp.campaign_windows(case["assignments"], case["campaigns"])
    matches = camp.in_window_transactions(windows, case["lines"])
    summary = camp.in_window_summary(case["assignments"], case["campaigns"], case["lines"]).collect()[0]
    assert matches.count() == summary["matched_lines"] == 5
    assert matches.select("household_key").distinct().count() == summary["responding_households"] == 3


def test_window_overlaps(spark):
    # made-up catalogue: 1 and 2 share days 5..10, 3 touches 2 on day 20 only
    cat = spark.createDataFrame(
        [(1, "Mailer", 1, 10), (2, "Display", 5, 20), (3, "Mailer", 20, 30), (4, "Mailer", 40, 41)],
        CAMPAIGNS,
    )
    got = {(r["campaign_a"], r["campaign_b"]): r["overlap_days"] for r in camp.campaign_window_overlaps(cat).collect()}
    assert got == {(1, 2): 6, (2, 3): 1}
