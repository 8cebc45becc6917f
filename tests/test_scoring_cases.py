"""Hand-computed scoring cases that the generated tables cannot show."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import round_half_even
from cartwise.functions.segments import SEGMENT_NAMES, segment_of
from cartwise.operators.profiling import describe_numeric
from cartwise.operators.ranking import bucket_of_rank, with_ordinal_position
from cartwise.operators.rfm import household_rfm_metrics, rfm_scores
from cartwise.sources.schemas import BASKET_LINES

# Made-up purchase lines of seven households over days up to 100: n mod 5 = 2,
# ties in every metric, zero-value baskets and a negative line.
SEVEN = [
    (1, 101, 100, "50.00"), (1, 101, 100, "10.00"), (1, 102, 95, "30.00"), (1, 103, 90, "30.00"),
    (1, 104, 80, "20.00"), (2, 201, 100, "20.00"), (2, 202, 60, "0.00"), (3, 301, 98, "5.00"),
    (4, 401, 90, "40.00"), (4, 402, 50, "40.00"), (4, 403, 49, "-5.00"), (5, 501, 70, "20.00"),
    (5, 502, 40, "0.00"), (6, 601, 61, "60.00"), (7, 701, 10, "100.00"), (7, 702, 5, "100.00"),
]

SEVEN_EXPECTED = {
    1: (1, 4, "140.00", 5, 5, 5, "Champions"),
    2: (1, 2, "20.00", 5, 2, 1, "Potential Loyalists"),
    3: (3, 1, "5.00", 4, 1, 1, "One-time Buyers"),
    4: (11, 3, "80.00", 3, 5, 4, "Loyal"),
    5: (31, 2, "20.00", 2, 3, 1, "Low Value"),
    6: (40, 1, "60.00", 1, 1, 3, "Lost"),
    7: (91, 2, "200.00", 1, 4, 5, "Lost"),
}


def make_lines(spark, rows):
    data = [
        (hh, basket, day, None, 1, Decimal(v) if v is not None else None, None,
         Decimal("0.00"), None, (day - 1) // 7 + 1, Decimal("0.00"), Decimal("0.00"), None)
        for hh, basket, day, v in rows
    ]
    return spark.createDataFrame(data, BASKET_LINES)


def test_seven_household_case(spark):
    lines = make_lines(spark, SEVEN)
    got = {
        r["household_key"]: (
            r["recency_days"], r["frequency"], str(r["monetary"]), r["r_score"], r["f_score"],
            r["m_score"], r["segment"],
        )
        for r in rfm_scores(household_rfm_metrics(lines, reference_day=101)).collect()
    }
    assert got == SEVEN_EXPECTED


def test_default_reference_day_is_one_after_last_day(spark):
    lines = make_lines(spark, SEVEN + [(None, 999, 120, "1.00")])
    metrics = {r["household_key"]: r["recency_days"] for r in household_rfm_metrics(lines).collect()}
    assert None not in metrics
    assert metrics[1] == 121 - 100


def _buckets(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("household_key"), F.col("id").alias("v"))
    scored = rfm_scores(
        df.select(
            "household_key",
            F.col("v").cast("int").alias("recency_days"),
            F.col("v").alias("frequency"),
            F.col("v").cast("decimal(18,2)").alias("monetary"),
        )
    )
    return [r["f_score"] for r in scored.orderBy("household_key").collect()], scored


@pytest.mark.parametrize(
    "n, expected",
    [(8, [1, 1, 2, 3, 3, 4, 5, 5]), (9, [1, 1, 2, 2, 3, 4, 4, 5, 5]), (7, [1, 1, 2, 3, 4, 5, 5])],
)
def test_quintiles_follow_interpolated_edges(spark, n, expected):
    assert _buckets(spark, n)[0] == expected


def test_single_household(spark):
    row = rfm_scores(household_rfm_metrics(make_lines(spark, [(9, 1, 5, "3.00")]))).collect()[0]
    assert (row["r_score"], row["f_score"], row["m_score"]) == (5, 1, 1)


def test_equal_monetary_all_score_one_and_zero_spend_is_scored(spark):
    rows = [(h, h * 10, h, "0.00") for h in range(1, 8)]
    scored = rfm_scores(household_rfm_metrics(make_lines(spark, rows))).collect()
    assert len(scored) == 7
    assert {r["m_score"] for r in scored} == {1}
    assert {str(r["monetary"]) for r in scored} == {"0.00"}


def test_every_score_triple_has_a_segment(spark):
    grid = (
        spark.range(1, 6).select(F.col("id").cast("int").alias("r"))
        .crossJoin(spark.range(1, 6).select(F.col("id").cast("int").alias("f")))
        .crossJoin(spark.range(1, 6).select(F.col("id").cast("int").alias("m")))
    )
    labelled = grid.select(segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s"))
    counts = {r["s"]: r["count"] for r in labelled.groupBy("s").count().collect()}
    assert counts == {
        "Champions": 8, "Loyal": 22, "Potential Loyalists": 20, "At Risk": 24,
        "New Customers": 5, "Lost": 25, "One-time Buyers": 15, "Low Value": 6,
    }
    assert set(counts) == set(SEGMENT_NAMES)


def test_half_even_rounding(spark):
    row = spark.range(1).select(
        round_half_even(F.lit(0.125), 2).alias("a"), round_half_even(F.lit(2.5), 0).alias("b")
    ).collect()[0]
    assert (row["a"], row["b"]) == (0.12, 2.0)


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    row = describe_numeric(df, ["x"]).collect()[0]
    assert (row["n"], row["p25"], row["p50"], row["p75"]) == (4, 1.75, 2.5, 3.25)
    assert row["min"] == 1.0 and row["max"] == 4.0


def test_fractions_and_columns_without_values(spark):
    df = spark.createDataFrame([(0.40, None), (0.30, None), (1.20, None)], "x double, y double")
    rows = {r["column_name"]: r for r in describe_numeric(df, ["x", "y"]).collect()}
    assert abs(rows["x"]["mean"] - 1.9 / 3) < 1e-12
    assert abs(rows["x"]["std"] - 0.4932882862) < 1e-9
    assert rows["y"]["n"] == 0 and rows["y"]["mean"] is None


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=60),
    parts=st.integers(min_value=1, max_value=7),
)
def test_position_equals_global_row_number(spark, values, parts):
    df = spark.createDataFrame(list(enumerate(values)), "k long, v int").repartition(parts)
    placed = with_ordinal_position(df, ["v", "k"], position_col="pos", num_partitions=parts)
    got = {r["k"]: r["pos"] for r in placed.collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i], i))
    assert got == {k: i + 1 for i, k in enumerate(order)}


@settings(max_examples=6, deadline=None)
@given(
    values=st.lists(st.integers(min_value=0, max_value=4), min_size=2, max_size=50),
    parts=st.integers(min_value=1, max_value=5),
)
def test_scores_match_window_ranks_under_any_partitioning(spark, values, parts):
    df = spark.createDataFrame(
        [(i, v, v, Decimal(v)) for i, v in enumerate(values)],
        "household_key long, recency_days int, frequency long, monetary decimal(18,2)",
    ).repartition(parts)
    got = {r["household_key"]: (r["r_score"], r["f_score"], r["m_score"]) for r in rfm_scores(df).collect()}
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    ref = df.select(
        "household_key",
        (6 - bucket_of_rank(F.row_number().over(Window.orderBy("recency_days", "household_key")), n)).alias("r"),
        bucket_of_rank(F.row_number().over(Window.orderBy("frequency", "household_key")), n).alias("f"),
        bucket_of_rank(F.rank().over(Window.orderBy("monetary")), n).alias("m"),
    )
    expected = {r["household_key"]: (r["r"], r["f"], r["m"]) for r in ref.collect()}
    assert got == expected


def test_generic_rank_and_score_operators(spark):
    from cartwise.operators.ranking import ordinal_rank, rank_quantile_score, value_quantile_score

    values = [5, 3, 3, 9, 1, 3, 7, 7, 2, 8, 3]
    df = spark.createDataFrame(
        [(i, g, v) for g in (1, 2) for i, v in enumerate(values[: 5 + 3 * g])], "k long, g int, v long"
    )
    ranked = {(r["g"], r["k"]): r["rank"] for r in ordinal_rank(df, "v", "k", group_cols=["g"]).collect()}
    scored = rank_quantile_score(df, "v", "k", "s", reverse=True, group_cols=["g"]).collect()
    tied = value_quantile_score(df, "v", "k", "t", group_cols=["g"]).collect()
    by_group = {}
    for g in (1, 2):
        rows = [(v, k) for (k, v) in enumerate(values[: 5 + 3 * g])]
        n = len(rows)
        order = sorted(rows)
        for pos, (v, k) in enumerate(order, start=1):
            assert ranked[(g, k)] == pos
            bucket = 1 if n == 1 else max(1, -(-5 * (pos - 1) // (n - 1)))
            by_group[(g, k, "s")] = 6 - bucket
            min_rank = 1 + sum(1 for w, _ in rows if w < v)
            by_group[(g, k, "t")] = 1 if n == 1 else max(1, -(-5 * (min_rank - 1) // (n - 1)))
    assert all(r["s"] == by_group[(r["g"], r["k"], "s")] for r in scored)
    assert all(r["t"] == by_group[(r["g"], r["k"], "t")] for r in tied)
