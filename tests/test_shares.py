"""Shares that must add up to one, on the generated tables and the odd copy."""

import pytest

from cartwise.plans import demographics, segments


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _sums(df, keys, share):
    return [r["total"] for r in df.groupBy(*keys).agg({share: "sum"}).withColumnRenamed(f"sum({share})", "total").collect()]


def test_segment_and_revenue_shares(spark, base):
    assert _sums(segments.segment_sizes(spark, base), [], "household_share") == pytest.approx([1.0])
    assert _sums(segments.revenue_by_segment(spark, base), [], "revenue_share") == pytest.approx([1.0])


def test_department_shares_per_segment(spark, base):
    sums = _sums(segments.department_mix_by_segment(spark, base), ["segment"], "revenue_share")
    assert sums and all(s == pytest.approx(1.0) for s in sums)


def test_demographic_shares(spark, base):
    sums = _sums(demographics.segment_demographics(spark, base), ["segment", "attribute"], "share")
    assert sums and all(s == pytest.approx(1.0) for s in sums)
    mix = demographics.segment_mix_by_demographics(spark, base).where("share IS NOT NULL")
    sums = _sums(mix, ["dimension", "band"], "share")
    assert sums and all(s == pytest.approx(1.0) for s in sums)
