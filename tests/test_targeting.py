"""Recommendations held against the popularity list, and uplift against a planted effect."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.operators import recommendations, uplift
from cartwise.plans import targeting
from cartwise.sources import read_table
from cartwise.sources.schemas import SCHEMAS
from tests.conftest import data_root

K, CUTOFF = 10, 621


@pytest.mark.parametrize("size", ["odd", "sf0.01", "sf0.1"])
def test_recommendations_find_what_households_start_to_buy(spark, size):
    folder = f"{data_root()}/{size}"
    lines = read_table(spark, folder, "basket_lines").where("household_key is not null and product_id is not null")
    bought, later = {}, {}
    for row in lines.groupBy("household_key", "product_id").agg(F.min("day").alias("first"), F.max("day").alias("last")).collect():
        if row["first"] <= CUTOFF:
            bought.setdefault(row["household_key"], set()).add(row["product_id"])
        if row["last"] > CUTOFF:
            later.setdefault(row["household_key"], set()).add(row["product_id"])
    popular = [p for p, _ in sorted(Counter(p for own in bought.values() for p in own).items(), key=lambda x: (-x[1], x[0]))]

    got = {}
    for row in targeting.product_recommendations(spark, folder).orderBy("household_key", "rank").collect():
        got.setdefault(row["household_key"], []).append(row)
    assert got.keys() == bought.keys()
    hits = popular_hits = 0
    for household, own in bought.items():
        rows = got[household]
        products = {row["product_id"] for row in rows}
        assert [row["rank"] for row in rows] == list(range(1, min(K, len(popular) - len(own)) + 1))
        assert len(products) == len(rows) and not products & own and products <= set(popular)
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        hits += len(products & later.get(household, set()))
        unbought = (p for p in popular if p not in own)
        popular_hits += len({p for _, p in zip(range(K), unbought)} & later.get(household, set()))
    assert popular_hits >= 100 and hits >= 0.8 * popular_hits


def test_recommendations_follow_taste(spark, monkeypatch):
    # Made-up households that buy even or odd products only, in blocks smaller than the tables.
    monkeypatch.setattr(recommendations, "HOUSEHOLD_BLOCK", 7)
    monkeypatch.setattr(recommendations, "PRODUCT_BLOCK", 5)
    rng = random.Random(1)
    rows = [(h, p, 1) for h in range(60) for p in rng.sample(range(h % 2, 40, 2), 12)]
    rows += [(99, p, 1) for p in range(38)] + [(98, 1, 700), (None, 1, 1), (97, None, 1)]
    lines = spark.createDataFrame(rows, "household_key long, product_id long, day int")
    got = recommendations.product_recommendations(lines, k=5).collect()
    assert Counter(row["household_key"] for row in got) == {**{h: 5 for h in range(60)}, 99: 2}
    assert {row["product_id"] for row in got if row["household_key"] == 99} == {38, 39}
    own_taste = [row["product_id"] % 2 == row["household_key"] % 2 for row in got if row["household_key"] < 60]
    assert sum(own_taste) >= 0.95 * len(own_taste)


@pytest.mark.parametrize("k", [1, 5, 40, 50])
def test_best_places_are_those_of_a_full_sort(k):
    scores = np.random.default_rng(3).normal(size=(30, 40)).round(1)
    scores[3], scores[5], scores[7, 4:] = 0, -np.inf, -np.inf
    rows, columns = recommendations._best_places(scores, k)
    expected = [(r, c) for r, own in enumerate(scores) for c in np.argsort(-own, kind="stable")[:k] if own[c] > -np.inf]
    assert list(zip(rows, columns)) == expected


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up households: a contact moves those that come once a fortnight to spend 6 more a day, and no others."""
    rng = random.Random(2)
    lines, contacts = [], []
    for household in range(1, 1201):
        pause, held_out = rng.choice([2, 14]), rng.random() < 0.4
        contacts.append((household, 1, None if household % 50 == 0 else 101, held_out))
        for day in range(rng.randint(1, pause), 131, pause):
            moved = day > 100 and pause == 14 and not held_out
            lines.append((household, household * 1000 + day, day, rng.uniform(5, 15) + (6 * pause if moved else 0)))
    table = spark.createDataFrame(lines, "household_key long, basket_id long, day int, sales_value double")
    table = table.withColumn("sales_value", F.col("sales_value").cast("decimal(18,2)")).withColumn("coupon_disc", F.lit(0).cast("decimal(18,2)"))
    campaigns = spark.createDataFrame([(1, "Mailer", 101, 130)], SCHEMAS["campaigns"])
    return table.cache(), campaigns, spark.createDataFrame(
        contacts, "household_key long, campaign int, contact_day int, held_out boolean"
    )


def test_uplift_is_found_among_unseen_households(planted):
    fifths = {row["target_fifth"]: row for row in uplift.campaign_uplift_by_fifth(*planted).collect()}
    assert sorted(fifths) == [1, 2, 3, 4, 5]
    average = sum(row["uplift"] for row in fifths.values()) / 5
    assert fifths[5]["uplift_low"] > average and fifths[1]["uplift_high"] < average
    assert sum(row["contacted_pairs"] + row["control_pairs"] for row in fifths.values()) == 1200


def test_targets_are_the_households_that_can_be_moved(planted):
    lines = planted[0]
    rare = {row["household_key"] for row in lines.where("day <= 100").groupBy("household_key").count().where("count < 20").collect()}
    got = uplift.campaign_uplift_targets(*planted).collect()
    assert len(got) == 1200
    top = [row["household_key"] in rare for row in got if row["target_fifth"] == 5]
    low = [row["household_key"] in rare for row in got if row["target_fifth"] == 1]
    assert sum(top) > 0.9 * len(top) and sum(low) < 0.1 * len(low)
