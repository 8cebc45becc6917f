"""Learned scores measured on households they were not trained on."""

import numpy as np
import pandas as pd
import pytest
from cartwise.plans import models
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    return f"{data_root()}/sf0.1"


def auc(labels, scores) -> float:
    y = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    pos = int(y.sum())
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_kmeans_is_a_fixed_point(spark, sf001):
    k = models.rfm_kmeans_clusters(spark, sf001).toPandas()
    x = k[["x_r", "x_f", "x_m"]].to_numpy()
    assert np.allclose(x.mean(0), 0, atol=1e-9) and np.allclose(x.std(0), 1, atol=1e-9)
    labels = k.cluster.to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    centres = np.array([x[labels == c].mean(0) for c in range(4)])
    dist = np.sqrt(((x[:, None, :] - centres[None]) ** 2).sum(-1))
    assert (dist[np.arange(len(x)), labels] - dist.min(1) <= 1e-6).all()


def test_uplift_has_one_row_per_campaign(spark, sf001):
    out = models.campaign_causal_uplift(spark, sf001).toPandas()
    assert len(out) == 30 and out.campaign.is_unique
    assert (out.targeted_households + out.untargeted_households).nunique() == 1


def test_segment_uplift_matches_brute_force(spark, sf001):
    from cartwise.plans import rfm
    from cartwise.sources import read_table

    got = models.segment_uplift_by_campaign(spark, sf001).toPandas()
    lines = read_table(spark, sf001, "basket_lines").toPandas()
    scores = rfm.household_rfm_scores(spark, sf001).toPandas()[["household_key", "segment"]]
    camps = read_table(spark, sf001, "campaigns").toPandas()
    assigned = read_table(spark, sf001, "assignments").toPandas()
    lines = lines[lines.household_key.notna()]
    lines["spend"] = lines.sales_value.where(lines.sales_value > 0, 0).astype(float)
    expected = {}
    for c in camps.itertuples():
        # Both periods lie within the data and are equally long.
        length = min(min(c.end_day, lines.day.max()) - c.start_day + 1, c.start_day - lines.day.min())
        during = lines[lines.day.between(c.start_day, c.start_day + length - 1)].groupby("household_key").spend.sum()
        before = lines[lines.day.between(c.start_day - length, c.start_day - 1)].groupby("household_key").spend.sum()
        change = during.sub(before, fill_value=0)
        targets = set(assigned[assigned.campaign == c.campaign].household_key)
        for seg, members in scores.groupby("segment"):
            keys = set(members.household_key)
            t, u = keys & targets, keys - targets
            t_mean = sum(change.get(k, 0.0) for k in t) / len(t) if t else None
            u_mean = sum(change.get(k, 0.0) for k in u) / len(u) if u else None
            expected[(c.campaign, seg)] = (len(t), len(u), t_mean, u_mean)
    assert len(got) == len(expected)
    for r in got.itertuples():
        t, u, t_mean, u_mean = expected[(r.campaign, r.segment)]
        assert (r.targeted_households, r.untargeted_households) == (t, u)
        for a, b in ((r.targeted_spend_change, t_mean), (r.untargeted_spend_change, u_mean)):
            assert (b is None and (a is None or np.isnan(a))) or abs(a - b) < 1e-6
