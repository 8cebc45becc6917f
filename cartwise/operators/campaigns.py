"""Campaign targeting and response.

A household responded to a campaign it was assigned when it has any purchase
line inside the campaign's inclusive window ``start_day..end_day``. Response
is an interval join between assignments and lines on the household. To keep
that join cheap at scale the lines are first reduced to one row per
(household, day) with its line count, so a household with a large share of
all lines contributes at most one row per day, and the join's range condition
runs as a residual of the household equi-join (never a nested loop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.numeric import ratio, round_half_even


def daily_lines(lines: DataFrame) -> DataFrame:
    """(household_key, day, lines): purchase lines per household and day."""
    return (
        lines.where(F.col("household_key").isNotNull())
        .groupBy("household_key", "day")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def campaign_windows(assignments: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every assignment row (repeats kept) with its campaign's window.

    Assignments of campaigns missing from the catalogue keep NULL windows.
    """
    windows = campaigns.select("campaign", "start_day", "end_day")
    return assignments.where(F.col("household_key").isNotNull()).join(windows, "campaign", "left")


def campaign_days(campaigns: DataFrame) -> DataFrame:
    """(campaign, day): every day of every campaign's window, to join on the day itself."""
    windows = campaigns.where(F.col("start_day") <= F.col("end_day"))
    return windows.select("campaign", F.explode(F.sequence("start_day", "end_day")).alias("day"))


def _in_window(windows: DataFrame, days: DataFrame) -> DataFrame:
    w, d = windows.alias("w"), days.alias("d")
    return w.join(
        d,
        (F.col("w.household_key") == F.col("d.household_key"))
        & F.col("d.day").between(F.col("w.start_day"), F.col("w.end_day")),
    )


def in_window_matches(assignments: DataFrame, campaigns: DataFrame, lines: DataFrame) -> DataFrame:
    """(household_key, campaign, lines): matches of assignment rows with in-window lines.

    Each row carries how many (assignment row, line) matches one household
    day contributes, so repeated assignments and lines multiply as they do in
    a line-level join.
    """
    matched = _in_window(campaign_windows(assignments, campaigns), daily_lines(lines))
    return matched.select(
        F.col("w.household_key").alias("household_key"),
        F.col("w.campaign").alias("campaign"),
        F.col("d.lines").alias("lines"),
    )


def in_window_summary(assignments: DataFrame, campaigns: DataFrame, lines: DataFrame) -> DataFrame:
    matches = in_window_matches(assignments, campaigns, lines)
    per_household = matches.groupBy("household_key").agg(F.sum("lines").alias("lines"))
    return per_household.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("matched_lines"),
        F.count(F.lit(1)).alias("responding_households"),
    )


def campaign_responders(assignments: DataFrame, campaigns: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        in_window_matches(assignments, campaigns, lines)
        .groupBy("household_key", "campaign")
        .agg(F.sum("lines").cast("long").alias("txn_count"))
    )


def assignment_pairs(assignments: DataFrame) -> DataFrame:
    """Distinct (household_key, campaign) assignments with their stored description."""
    return (
        assignments.where(F.col("household_key").isNotNull())
        .groupBy("household_key", "campaign")
        .agg(F.max("description").alias("description"))
    )


def campaign_response_flags(
    assignments: DataFrame, campaigns: DataFrame, lines: DataFrame
) -> DataFrame:
    """One 0/1 flag per distinct assignment: did the household shop in the window?

    The window test is a semi-join of the distinct pairs against distinct
    (household, day) rows; it answers existence without counting matches.
    """
    pairs = assignment_pairs(assignments)
    windows = pairs.join(
        campaigns.select("campaign", "start_day", "end_day"), "campaign"
    )
    days = lines.where(F.col("household_key").isNotNull()).select("household_key", "day").distinct()
    w, d = windows.alias("w"), days.alias("d")
    responded = w.join(
        d,
        (F.col("w.household_key") == F.col("d.household_key"))
        & F.col("d.day").between(F.col("w.start_day"), F.col("w.end_day")),
        "left_semi",
    ).select("household_key", "campaign", F.lit(1).alias("_hit"))
    return pairs.join(responded, ["household_key", "campaign"], "left").select(
        "household_key",
        "campaign",
        "description",
        F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("responded"),
    )


def response_overall(flags: DataFrame) -> DataFrame:
    return flags.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.coalesce(F.sum("responded"), F.lit(0)).cast("long").alias("responded"),
    ).select(
        "pairs",
        "responded",
        (F.col("pairs") - F.col("responded")).alias("not_responded"),
        ratio("responded", "pairs").alias("response_rate"),
    )


def campaign_response_by_segment(flags: DataFrame, scores: DataFrame) -> DataFrame:
    """Response rate and targeted households per segment beside the overall rate."""
    overall = flags.agg(F.avg(F.col("responded").cast("double")).alias("overall_rate"))
    per_segment = (
        flags.join(scores.select("household_key", "segment"), "household_key")
        .groupBy("segment")
        .agg(
            round_half_even(F.avg(F.col("responded").cast("double")), 3).alias("response_rate"),
            F.count_distinct("household_key").alias("targeted_households"),
        )
    )
    return per_segment.crossJoin(F.broadcast(overall)).select(
        "segment", "response_rate", "targeted_households", "overall_rate"
    )


def targeting_gap(scores: DataFrame, assignments: DataFrame) -> DataFrame:
    targeted = (
        assignments.where(F.col("household_key").isNotNull())
        .select("household_key")
        .distinct()
        .withColumn("_targeted", F.lit(1))
    )
    joined = scores.select("household_key", "segment").join(targeted, "household_key", "left")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("households"),
        F.count(F.col("_targeted")).alias("targeted"),
    ).select(
        "segment",
        "households",
        "targeted",
        (F.col("households") - F.col("targeted")).alias("unreached"),
        ratio("targeted", "households").alias("targeted_share"),
    )


def campaign_type_reach(assignments: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaigns, distinct assignments and households of each campaign type."""
    pairs = (
        assignments.where(F.col("household_key").isNotNull())
        .select("household_key", "campaign")
        .distinct()
        .join(campaigns.select("campaign", "description"), "campaign")
    )
    return pairs.groupBy("description").agg(
        F.count_distinct("campaign").alias("campaigns"),
        F.count(F.lit(1)).alias("assignments"),
        F.count_distinct("household_key").alias("households"),
    )


def response_by_campaign(flags: DataFrame, campaigns: DataFrame) -> DataFrame:
    per = flags.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("responded").alias("responded_pairs")
    )
    return campaigns.join(per, "campaign", "left").select(
        "campaign",
        "description",
        "start_day",
        "end_day",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.col("responded_pairs"), F.lit(0)).cast("long").alias("responded_pairs"),
        ratio("responded_pairs", "pairs").alias("response_rate"),
    )


def response_by_segment_and_type(
    flags: DataFrame, campaigns: DataFrame, scores: DataFrame
) -> DataFrame:
    typed = flags.drop("description").join(
        campaigns.select("campaign", "description"), "campaign"
    )
    return (
        typed.join(scores.select("household_key", "segment"), "household_key")
        .groupBy("segment", "description")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg(F.col("responded").cast("double")).alias("response_rate"),
        )
    )


def targeted_vs_untargeted_response(
    scores: DataFrame, assignments: DataFrame, campaigns: DataFrame, lines: DataFrame
) -> DataFrame:
    """Per campaign: share of targeted and of untargeted scored households that
    shopped inside the window, and the gap between the two rates.

    Activity is found by joining distinct (household, day) rows with the days of
    each campaign.
    """
    population = scores.select("household_key")
    days = lines.where(F.col("household_key").isNotNull()).select("household_key", "day").distinct()
    active = (
        days.join(campaign_days(campaigns), "day")
        .select("household_key", "campaign")
        .distinct()
        .join(population, "household_key")
        .withColumn("_active", F.lit(1))
    )
    targeted = (
        assignments.select("household_key", "campaign")
        .distinct()
        .join(population, "household_key")
        .withColumn("_targeted", F.lit(1))
    )
    both = targeted.join(active, ["household_key", "campaign"], "full")
    per = both.groupBy("campaign").agg(
        F.count(F.col("_targeted")).alias("targeted_households"),
        F.count_if(F.col("_targeted").isNotNull() & F.col("_active").isNotNull()).alias("t_active"),
        F.count_if(F.col("_targeted").isNull() & F.col("_active").isNotNull()).alias("u_active"),
    )
    size = population.agg(F.count(F.lit(1)).alias("_population"))
    out = campaigns.select("campaign").join(per, "campaign", "left").crossJoin(F.broadcast(size))
    t = F.coalesce(F.col("targeted_households"), F.lit(0))
    u = F.col("_population") - t
    t_rate = ratio(F.coalesce(F.col("t_active"), F.lit(0)), t)
    u_rate = ratio(F.coalesce(F.col("u_active"), F.lit(0)), u)
    return out.select(
        "campaign",
        t.cast("long").alias("targeted_households"),
        t_rate.alias("targeted_rate"),
        u.cast("long").alias("untargeted_households"),
        u_rate.alias("untargeted_rate"),
        (t_rate - u_rate).alias("rate_gap"),
    )


def unreached_at_risk_households(scores: DataFrame, assignments: DataFrame) -> DataFrame:
    at_risk = scores.where(F.col("segment").isin("At Risk", "Lost"))
    reached = assignments.where(F.col("household_key").isNotNull()).select("household_key")
    return at_risk.join(reached, "household_key", "left_anti").select(
        "household_key", "segment", "recency_days", "frequency", "monetary"
    )


def campaign_window_overlaps(campaigns: DataFrame) -> DataFrame:
    """Pairs of catalogue campaigns whose inclusive windows share a day, and how many days they share."""
    days = campaign_days(campaigns)
    return (
        days.toDF("campaign_a", "day")
        .join(days.toDF("campaign_b", "day"), "day")
        .where("campaign_a < campaign_b")
        .groupBy("campaign_a", "campaign_b")
        .agg(F.count(F.lit(1)).cast("int").alias("overlap_days"))
    )


def in_window_transactions(windows: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (assignment row, purchase line) match inside the campaign window.

    ``windows`` is the output of ``campaign_windows``. This is the line-level
    interval join; reports that only need counts or flags use the reduced
    (household, day) forms above instead.
    """
    w = windows.where(F.col("start_day").isNotNull()).alias("w")
    l = lines.where(F.col("household_key").isNotNull()).alias("l")
    return w.join(
        l,
        (F.col("w.household_key") == F.col("l.household_key"))
        & F.col("l.day").between(F.col("w.start_day"), F.col("w.end_day")),
    ).select(
        F.col("w.household_key").alias("household_key"),
        F.col("w.campaign").alias("campaign"),
        F.col("w.start_day").alias("start_day"),
        F.col("w.end_day").alias("end_day"),
        F.col("l.basket_id").alias("basket_id"),
        F.col("l.day").alias("day"),
    )


def response_by_segment(flags: DataFrame, scores: DataFrame) -> DataFrame:
    """Share of a segment's household-campaign pairs that responded, 3 decimals."""
    return campaign_response_by_segment(flags, scores).select("segment", "response_rate")


def targeted_by_segment(flags: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct households of each segment that some campaign targeted."""
    return campaign_response_by_segment(flags, scores).select("segment", "targeted_households")


def contact_outcomes(lines: DataFrame, campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """Spend of each household picked for a campaign, contacted or held out as a control.

    A household's window runs from its contact day, or the campaign's start, to
    the campaign's end. Returns campaign, household_key, held_out, first_day,
    end_day, spend and days (on which it shopped). Lines are summed per household
    and day first, so a heavy household joins a row a day.
    """
    daily = (
        lines.where(F.col("household_key").isNotNull())
        .groupBy("household_key", "day")
        .agg(F.sum(F.when(F.col("sales_value") > 0, F.col("sales_value"))).alias("spend"))
    )
    picked = (
        contacts.where(F.col("household_key").isNotNull())
        .groupBy("household_key", "campaign")
        .agg(F.min(F.struct("held_out", "contact_day")).alias("c"))
        .join(campaigns.select("campaign", "start_day", "end_day"), "campaign")
        .select(
            "household_key",
            "campaign",
            F.col("c.held_out").alias("held_out"),
            F.coalesce("c.contact_day", "start_day").alias("first_day"),
            "end_day",
        )
    )
    p, d = picked.alias("p"), daily.alias("d")
    return (
        p.join(
            d,
            (F.col("p.household_key") == F.col("d.household_key"))
            & F.col("d.day").between(F.col("p.first_day"), F.col("p.end_day")),
            "left",
        )
        .groupBy("p.campaign", "p.household_key", "p.held_out", "p.first_day", "p.end_day")
        .agg(F.coalesce(F.sum("d.spend"), F.lit(0)).alias("spend"), F.count("d.day").alias("days"))
    )


def campaign_control_test(lines: DataFrame, campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """Spend and activity of contacted households against each campaign's held-out control group.

    Windows are those of :func:`contact_outcomes`; the uplift comes with its 95 % interval.
    """
    shopped = contact_outcomes(lines, campaigns, contacts)
    measures = []
    for group, held_out in (("contacted", False), ("control", True)):
        mine = F.col("held_out") == held_out
        spend = F.when(mine, F.col("spend").cast("double"))
        measures += [
            F.count_if(mine).alias(f"{group}_households"),
            F.avg(F.when(mine, (F.col("days") > 0).cast("double"))).alias(f"{group}_rate"),
            ratio(F.sum(F.when(mine, F.col("spend"))), F.count_if(mine)).alias(f"{group}_spend"),
            (F.var_samp(spend) / F.count(spend)).alias(f"{group}_error"),
        ]
    per = shopped.groupBy("campaign").agg(*measures)
    uplift = F.col("contacted_spend") - F.col("control_spend")
    margin = 1.96 * F.sqrt(F.col("contacted_error") + F.col("control_error"))
    return campaigns.select("campaign").join(per, "campaign", "left").select(
        "campaign",
        *[F.coalesce(F.col(f"{g}_households"), F.lit(0)).alias(f"{g}_households") for g in ("contacted", "control")],
        "contacted_rate",
        "control_rate",
        "contacted_spend",
        "control_spend",
        uplift.alias("spend_uplift"),
        (uplift - margin).alias("uplift_low"),
        (uplift + margin).alias("uplift_high"),
    )
