"""Products that are bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.numeric import ratio
from cartwise.session import ensure_checkpoint_dir


def product_affinity(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of products found together in at least ``min_support`` of all baskets.

    A pair cannot be more frequent than either product, so rare products leave
    before baskets are joined with themselves. Support is compared exactly.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    items = (
        lines.where(F.col("basket_id").isNotNull() & F.col("product_id").isNotNull())
        .select("basket_id", "product_id")
        .distinct()
        .checkpoint()
    )
    total = items.agg(F.count_distinct("basket_id").alias("n"))
    enough = F.col("n") * F.lit(Decimal(str(min_support)))
    frequent = (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("held"))
        .crossJoin(F.broadcast(total))
        .where(F.col("held") >= enough)
        .checkpoint()
    )
    kept = items.join(frequent.select("product_id"), "product_id")
    pairs = (
        kept.select("basket_id", F.col("product_id").alias("product_a"))
        .join(kept.select("basket_id", F.col("product_id").alias("product_b")), "basket_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    a = frequent.select(F.col("product_id").alias("product_a"), F.col("held").alias("held_a"), "n")
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("held").alias("held_b"))
    together = pairs.join(a, "product_a").where(F.col("baskets") >= enough).join(b, "product_b")
    return together.select(
        "product_a",
        "product_b",
        "baskets",
        ratio("baskets", "n").alias("support"),
        ratio("baskets", "held_a").alias("confidence_ab"),
        ratio("baskets", "held_b").alias("confidence_ba"),
        (ratio("baskets", "held_a") / ratio("held_b", "n")).alias("lift"),
    )
