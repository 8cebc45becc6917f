"""Campaign response and targeting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import campaigns as ops
from cartwise.plans.common import lines, ratio_sql, round_sql, scores, table
from cartwise.plans.rfm import HOUSEHOLD_RFM_SCORES_SQL


def _inputs(spark, base_dir):
    return table(spark, base_dir, "assignments"), table(spark, base_dir, "campaigns"), lines(
        spark, base_dir
    )


def _response_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.campaign_response_flags(*_inputs(spark, base_dir))


def in_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of the match between assignments and in-window purchase lines."""
    return ops.in_window_summary(*_inputs(spark, base_dir))


def campaign_responders(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-window purchase lines per responding household and campaign."""
    return ops.campaign_responders(*_inputs(spark, base_dir))


def campaign_response_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 0/1 response flag per household-campaign assignment."""
    return _response_flags(spark, base_dir)


def response_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall response counts and rate over all assignments."""
    return ops.response_overall(_response_flags(spark, base_dir))


def campaign_response_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response rate and targeting volume per segment beside the overall rate."""
    return ops.campaign_response_by_segment(_response_flags(spark, base_dir), scores(spark, base_dir))


def targeting_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment, households any campaign reached and households it missed."""
    return ops.targeting_gap(scores(spark, base_dir), table(spark, base_dir, "assignments"))


def campaign_type_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaigns, assignments and households reached per campaign type."""
    return ops.campaign_type_reach(
        table(spark, base_dir, "assignments"), table(spark, base_dir, "campaigns")
    )


def response_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response rate and size of every campaign."""
    return ops.response_by_campaign(_response_flags(spark, base_dir), table(spark, base_dir, "campaigns"))


def response_by_segment_and_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response rate of each segment to each campaign type."""
    return ops.response_by_segment_and_type(
        _response_flags(spark, base_dir), table(spark, base_dir, "campaigns"), scores(spark, base_dir)
    )


def targeted_vs_untargeted_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign, in-window shopping of targeted against untargeted households."""
    a, c, l = _inputs(spark, base_dir)
    return ops.targeted_vs_untargeted_response(scores(spark, base_dir), a, c, l)


def unreached_at_risk_households(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target list: At Risk and Lost households no campaign has reached."""
    return ops.unreached_at_risk_households(scores(spark, base_dir), table(spark, base_dir, "assignments"))


def campaign_window_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of campaigns running at the same time."""
    return ops.campaign_window_overlaps(table(spark, base_dir, "campaigns"))


_S = f"WITH scores AS ({HOUSEHOLD_RFM_SCORES_SQL})"

_MATCHES = """
SELECT a.household_key, a.campaign, l.basket_id
FROM assignments a
JOIN campaigns c ON a.campaign = c.campaign
JOIN basket_lines l ON l.household_key = a.household_key
     AND l.day BETWEEN c.start_day AND c.end_day
"""

IN_WINDOW_SUMMARY_SQL = f"""
WITH m AS ({_MATCHES})
SELECT CAST(count(*) AS BIGINT) AS matched_lines, count(DISTINCT household_key) AS responding_households
FROM m"""

CAMPAIGN_RESPONDERS_SQL = f"""
WITH m AS ({_MATCHES})
SELECT household_key, campaign, CAST(count(*) AS BIGINT) AS txn_count FROM m
GROUP BY household_key, campaign"""

CAMPAIGN_RESPONSE_FLAGS_SQL = """
WITH pairs AS (
    SELECT household_key, campaign, max(description) AS description
    FROM assignments GROUP BY household_key, campaign
)
SELECT p.household_key, p.campaign, p.description,
       CAST(CASE WHEN EXISTS (
           SELECT 1 FROM campaigns c JOIN basket_lines l
             ON l.day BETWEEN c.start_day AND c.end_day
           WHERE c.campaign = p.campaign AND l.household_key = p.household_key
       ) THEN 1 ELSE 0 END AS INTEGER) AS responded
FROM pairs p"""

_FLAGS = f"flags AS ({CAMPAIGN_RESPONSE_FLAGS_SQL})"

RESPONSE_OVERALL_SQL = f"""
WITH {_FLAGS}
SELECT count(*) AS pairs, CAST(coalesce(sum(responded), 0) AS BIGINT) AS responded,
       CAST(count(*) - coalesce(sum(responded), 0) AS BIGINT) AS not_responded,
       {ratio_sql("sum(responded)", "count(*)")} AS response_rate
FROM flags"""

CAMPAIGN_RESPONSE_BY_SEGMENT_SQL = f"""{_S}, {_FLAGS}
SELECT s.segment, {round_sql("avg(f.responded)", 3)} AS response_rate,
       count(DISTINCT f.household_key) AS targeted_households,
       (SELECT avg(CAST(responded AS DOUBLE)) FROM flags) AS overall_rate
FROM flags f JOIN scores s USING (household_key)
GROUP BY s.segment"""

TARGETING_GAP_SQL = f"""{_S}
SELECT segment, count(*) AS households,
       count(*) FILTER (WHERE household_key IN (SELECT household_key FROM assignments)) AS targeted,
       count(*) FILTER (WHERE household_key NOT IN (SELECT household_key FROM assignments))
           AS unreached,
       {ratio_sql("count(*) FILTER (WHERE household_key IN (SELECT household_key FROM assignments))", "count(*)")}
           AS targeted_share
FROM scores GROUP BY segment"""

CAMPAIGN_TYPE_REACH_SQL = """
WITH p AS (
    SELECT DISTINCT a.household_key, a.campaign, c.description
    FROM assignments a JOIN campaigns c USING (campaign)
)
SELECT description, count(DISTINCT campaign) AS campaigns, count(*) AS assignments,
       count(DISTINCT household_key) AS households
FROM p GROUP BY description"""

RESPONSE_BY_CAMPAIGN_SQL = f"""
WITH {_FLAGS}
SELECT c.campaign, c.description, c.start_day, c.end_day,
       count(f.campaign) AS pairs, CAST(coalesce(sum(f.responded), 0) AS BIGINT) AS responded_pairs,
       {ratio_sql("sum(f.responded)", "count(f.campaign)")} AS response_rate
FROM campaigns c LEFT JOIN flags f USING (campaign)
GROUP BY c.campaign, c.description, c.start_day, c.end_day"""

RESPONSE_BY_SEGMENT_AND_TYPE_SQL = f"""{_S}, {_FLAGS}
SELECT s.segment, c.description, count(*) AS pairs, avg(CAST(f.responded AS DOUBLE)) AS response_rate
FROM flags f JOIN campaigns c USING (campaign) JOIN scores s USING (household_key)
GROUP BY s.segment, c.description"""

TARGETED_VS_UNTARGETED_RESPONSE_SQL = f"""{_S},
pop AS (SELECT household_key FROM scores),
grid AS (
    SELECT c.campaign, p.household_key,
           EXISTS (SELECT 1 FROM assignments a
                   WHERE a.campaign = c.campaign AND a.household_key = p.household_key) AS t,
           EXISTS (SELECT 1 FROM basket_lines l
                   WHERE l.household_key = p.household_key
                     AND l.day BETWEEN c.start_day AND c.end_day) AS act
    FROM campaigns c, pop p
),
agg AS (
    SELECT c.campaign,
           count(g.household_key) FILTER (WHERE g.t) AS targeted_households,
           {ratio_sql("count(g.household_key) FILTER (WHERE g.t AND g.act)", "count(g.household_key) FILTER (WHERE g.t)")}
               AS targeted_rate,
           count(g.household_key) FILTER (WHERE NOT g.t) AS untargeted_households,
           {ratio_sql("count(g.household_key) FILTER (WHERE NOT g.t AND g.act)", "count(g.household_key) FILTER (WHERE NOT g.t)")}
               AS untargeted_rate
    FROM campaigns c LEFT JOIN grid g USING (campaign)
    GROUP BY c.campaign
)
SELECT campaign, targeted_households, targeted_rate, untargeted_households, untargeted_rate,
       targeted_rate - untargeted_rate AS rate_gap
FROM agg"""

UNREACHED_AT_RISK_HOUSEHOLDS_SQL = f"""{_S}
SELECT household_key, segment, recency_days, frequency, monetary FROM scores
WHERE segment IN ('At Risk', 'Lost')
  AND household_key NOT IN (SELECT household_key FROM assignments)"""

CAMPAIGN_WINDOW_OVERLAPS_SQL = """
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b,
       CAST(least(a.end_day, b.end_day) - greatest(a.start_day, b.start_day) + 1 AS INTEGER)
           AS overlap_days
FROM campaigns a JOIN campaigns b ON a.campaign < b.campaign
WHERE least(a.end_day, b.end_day) >= greatest(a.start_day, b.start_day)"""


def in_window_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every assignment row matched with each purchase line inside its campaign window."""
    a, c, l = _inputs(spark, base_dir)
    return ops.in_window_transactions(ops.campaign_windows(a, c), l)


def response_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response rate of each segment's household-campaign pairs."""
    return ops.response_by_segment(_response_flags(spark, base_dir), scores(spark, base_dir))


def targeted_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct households of each segment that some campaign targeted."""
    return ops.targeted_by_segment(_response_flags(spark, base_dir), scores(spark, base_dir))


IN_WINDOW_TRANSACTIONS_SQL = """
SELECT a.household_key, a.campaign, c.start_day, c.end_day, l.basket_id, l.day
FROM assignments a
JOIN campaigns c ON a.campaign = c.campaign
JOIN basket_lines l ON l.household_key = a.household_key
     AND l.day BETWEEN c.start_day AND c.end_day"""

RESPONSE_BY_SEGMENT_SQL = (
    f"SELECT segment, response_rate FROM ({CAMPAIGN_RESPONSE_BY_SEGMENT_SQL})"
)

TARGETED_BY_SEGMENT_SQL = (
    f"SELECT segment, targeted_households FROM ({CAMPAIGN_RESPONSE_BY_SEGMENT_SQL})"
)


def campaign_control_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each campaign added: contacted households against its held-out control group."""
    return ops.campaign_control_test(
        lines(spark, base_dir), table(spark, base_dir, "campaigns"), table(spark, base_dir, "campaign_contacts")
    )


CAMPAIGN_CONTROL_TEST_SQL = """
WITH p AS (
    SELECT DISTINCT ON (household_key, campaign) household_key, campaign, held_out,
           coalesce(contact_day, start_day) AS first_day, end_day
    FROM campaign_contacts JOIN campaigns USING (campaign)
),
s AS (
    SELECT p.campaign, p.household_key, held_out, CAST(count(l.day) > 0 AS INTEGER) AS active,
           CAST(coalesce(sum(sales_value) FILTER (WHERE sales_value > 0), 0) AS DOUBLE) AS spend
    FROM p LEFT JOIN basket_lines l ON l.household_key = p.household_key AND l.day BETWEEN first_day AND end_day
    GROUP BY ALL
),
g AS (
    SELECT campaign, count(*) FILTER (WHERE NOT held_out) AS n1, count(*) FILTER (WHERE held_out) AS n0,
           avg(active) FILTER (WHERE NOT held_out) AS r1, avg(active) FILTER (WHERE held_out) AS r0,
           avg(spend) FILTER (WHERE NOT held_out) AS s1, avg(spend) FILTER (WHERE held_out) AS s0,
           var_samp(spend) FILTER (WHERE NOT held_out) AS v1, var_samp(spend) FILTER (WHERE held_out) AS v0
    FROM s GROUP BY campaign
)
SELECT campaign, coalesce(n1, 0), coalesce(n0, 0), r1, r0, s1, s0, s1 - s0,
       s1 - s0 - 1.96 * sqrt(v1 / n1 + v0 / n0), s1 - s0 + 1.96 * sqrt(v1 / n1 + v0 / n0)
FROM campaigns LEFT JOIN g USING (campaign)"""
