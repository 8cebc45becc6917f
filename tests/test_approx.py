"""Approximate answers within their stated error, against exact answers."""

import math

from pyspark.sql import functions as F

from cartwise.plans import models, rfm
from cartwise.plans.models import EXACT_DAILY_ACTIVE_HOUSEHOLDS_SQL
from cartwise.sources import read_table
from tests.oracle import duck


def test_daily_active_households(spark, sf001):
    got = {r["day"]: r["active_households"] for r in models.approx_daily_active_households(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(EXACT_DAILY_ACTIVE_HOUSEHOLDS_SQL).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.03 * exact[d] for d in exact)


def test_sales_quantiles(spark, sf001):
    rows = models.approx_sales_quantiles(spark, sf001).orderBy("q").collect()
    values = read_table(spark, sf001, "basket_lines").where(F.col("sales_value").isNotNull())
    n = values.count()
    present = {r[0] for r in values.select("sales_value").distinct().collect()}
    previous = None
    for r in rows:
        below = values.where(F.col("sales_value") < r["value"]).count()
        at_most = values.where(F.col("sales_value") <= r["value"]).count()
        assert below < r["q"] * n + 0.001 * n
        assert at_most >= r["q"] * n - 0.001 * n
        assert r["value"] in present
        assert previous is None or r["value"] >= previous
        previous = r["value"]


def test_top_products(spark, sf001):
    got = {r["product_id"]: r["lines"] for r in models.approx_top_products(spark, sf001).collect()}
    lines = read_table(spark, sf001, "basket_lines").where(F.col("product_id").isNotNull())
    n = lines.count()
    counts = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    hundredth = sorted(counts.values(), reverse=True)[99]
    assert len(got) == 100
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)
    assert all(p in got for p, c in counts.items() if c > hundredth + 0.002 * n)
    assert all(counts[p] >= hundredth - 0.002 * n for p in got)


def test_approx_scores_close_to_exact(spark, sf001):
    approx = {r["household_key"]: r for r in models.approx_rfm_scores(spark, sf001).collect()}
    exact = {r["household_key"]: r for r in rfm.household_rfm_scores(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    same = 0
    for key, e in exact.items():
        a = approx[key]
        assert a["rfm_score"] == a["r_score"] + a["f_score"] + a["m_score"]
        diffs = [abs(a[c] - e[c]) for c in ("r_score", "f_score", "m_score")]
        assert max(diffs) <= 1
        same += max(diffs) == 0
    assert same >= 0.99 * len(exact)


def test_holdout_is_stable_and_sized(spark, sf001):
    first = {r["household_key"]: r["holdout"] for r in models.campaign_holdout_sample(spark, sf001).collect()}
    again = {r["household_key"]: r["holdout"] for r in models.campaign_holdout_sample(spark, sf001).collect()}
    assert first == again
    sample = models.campaign_holdout_sample(spark, sf001).toPandas()
    for _, group in sample.groupby("segment"):
        m = len(group)
        assert abs(group.holdout.sum() - 0.1 * m) <= 4 * math.sqrt(m * 0.1 * 0.9) + 1


def test_sketch_option_stays_close(spark, sf001):
    from cartwise.operators.approx import approx_daily_active_households

    lines = read_table(spark, sf001, "basket_lines")
    sketch = {r["day"]: r["active_households"] for r in approx_daily_active_households(lines, rsd=0.01).collect()}
    exact = {r["day"]: r["active_households"] for r in approx_daily_active_households(lines).collect()}
    assert sketch.keys() == exact.keys()
    assert all(abs(sketch[d] - exact[d]) <= max(2, 0.1 * exact[d]) for d in exact)
