"""Basket jobs: products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import baskets as ops
from cartwise.plans.common import lines


def product_affinity(spark: SparkSession, base_dir: str, min_support: float = 0.001) -> DataFrame:
    """Products bought together more often than chance, for joint promotions and shelf placement."""
    return ops.product_affinity(lines(spark, base_dir), min_support)


PRODUCT_AFFINITY_SQL = """
WITH i AS (
    SELECT DISTINCT basket_id, product_id FROM basket_lines WHERE basket_id IS NOT NULL AND product_id IS NOT NULL
),
n AS (SELECT count(DISTINCT basket_id) AS n FROM i),
c AS (SELECT product_id, count(*) AS c FROM i GROUP BY 1),
p AS (
    SELECT a.product_id AS a, b.product_id AS b, count(*) AS k
    FROM i a JOIN i b ON a.basket_id = b.basket_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT a, b, k, k / n, k / ca.c, k / cb.c, (k / n) / ((ca.c / n) * (cb.c / n))
FROM p, n, c ca, c cb WHERE ca.product_id = a AND cb.product_id = b AND k * 1000 >= n"""
