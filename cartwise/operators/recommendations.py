"""Products that households have never bought but are likely to buy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.ranking import with_ordinal_position
from cartwise.session import ensure_checkpoint_dir

#: Households and products that one step scores together.
HOUSEHOLD_BLOCK = 256
PRODUCT_BLOCK = 4096
#: Pairs of a household and a product block that one task scores.
TASK_PAIRS = 32


def bought_products(lines: DataFrame, last_day: int) -> DataFrame:
    """(household_key, product_id, lines) up to ``last_day``, without lines that lack either key."""
    return (
        lines.where((F.col("day") <= last_day) & F.col("household_key").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("household_key", "product_id")
        .agg(F.count("*").alias("lines"))
    )


def _best_places(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest finite scores of each row; of equal ones, the first columns."""
    least = np.full((len(scores), 1), -np.inf)
    if k < scores.shape[1]:
        least = np.partition(scores, -k, axis=1)[:, [-k]]
    rows, columns = np.nonzero((scores >= least) & np.isfinite(scores))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], columns[kept]


def _best_of_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` products of each row's product block for each household of its household block.

    A row has households and products as (number, factors), and bought pairs of
    numbers, which are left out.
    """

    def numbered(column, at: int) -> tuple[np.ndarray, np.ndarray]:
        rows = column[at].values
        numbers = rows.field("number").to_numpy()
        order = np.argsort(numbers)
        return numbers[order], rows.field("factors").flatten().to_numpy().reshape(len(rows), -1)[order]

    def score(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                households, tastes = numbered(batch["households"], at)
                products, traits = numbered(batch["products"], at)
                scores = tastes.astype(float) @ traits.astype(float).T
                pairs = batch["bought"][at].values
                if pairs is not None:
                    rows = np.searchsorted(households, pairs.field("household").to_numpy())
                    scores[rows, np.searchsorted(products, pairs.field("product").to_numpy())] = -np.inf
                rows, columns = _best_places(scores, k)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(households[rows], pa.int64()),
                        pa.array(products[columns], pa.int64()),
                        pa.array(scores[rows, columns]),
                    ],
                    ["household", "product", "score"],
                )

    return blocks.select("households", "products", "bought").mapInArrow(score, "household long, product long, score double")


def product_recommendations(
    lines: DataFrame, k: int = 10, cutoff: int = 621, factors: int = 6, rounds: int = 8, seed: int = 5
) -> DataFrame:
    """The ``k`` products each household is most likely to start buying after day ``cutoff``.

    How often each household bought each product by then is factorised (implicit
    feedback: any purchase is a sign of interest, more purchases a surer one),
    and products a household has not bought are ranked by the product of both
    sides' factors. Returns household_key, rank (1 to k), product_id and score.
    A household that has bought all but a few products gets only those few.

    Every household is scored against every product, block by block. A block
    sends on its best ``k`` products only, so no task sees all products of a
    household that buys everything, or all households.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    bought = bought_products(lines, cutoff).checkpoint()
    households = with_ordinal_position(bought.select("household_key").distinct(), ["household_key"], position_col="household")
    products = with_ordinal_position(bought.select("product_id").distinct(), ["product_id"], position_col="product")
    pairs = bought.join(households, "household_key").join(products, "product_id").select("household", "product", "lines").checkpoint()

    als = ALS(
        rank=factors, maxIter=rounds, regParam=0.05, alpha=1.0, implicitPrefs=True, seed=seed, checkpointInterval=4,
        userCol="household", itemCol="product", ratingCol="interest",
    )
    model = als.fit(pairs.select("household", "product", F.log2(F.col("lines") + 1).alias("interest")))

    def blocks(table: DataFrame, size: int, name: str) -> DataFrame:
        row = F.struct(F.col("id").cast("long").alias("number"), F.col("features").alias("factors"))
        return table.groupBy(F.floor(F.col("id") / size).alias(f"{name}_block")).agg(F.collect_list(row).alias(name))

    product_blocks = blocks(model.itemFactors, PRODUCT_BLOCK, "products").checkpoint()
    last_block = product_blocks.agg(F.coalesce(F.max("products_block"), F.lit(0))).first()[0]
    household_blocks = blocks(model.userFactors, HOUSEHOLD_BLOCK, "households").withColumn(
        "products_block", F.explode(F.sequence(F.lit(0), F.lit(last_block)))
    )
    owned = pairs.groupBy(
        F.floor(F.col("household") / HOUSEHOLD_BLOCK).alias("households_block"),
        F.floor(F.col("product") / PRODUCT_BLOCK).alias("products_block"),
    ).agg(F.collect_list(F.struct("household", "product")).alias("bought"))
    # products' factors come last, so that they are not dealt out with every household block
    tasks = -(-households.count() // HOUSEHOLD_BLOCK) * (last_block + 1) // TASK_PAIRS + 1
    joined = household_blocks.join(owned, ["households_block", "products_block"], "left")
    joined = joined.repartition(tasks, "households_block", "products_block").join(product_blocks, "products_block")
    best = _best_of_blocks(joined, k)

    order = Window.partitionBy("household").orderBy(F.desc("score"), "product")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .join(households, "household")
        .join(products, "product")
        .select("household_key", "rank", "product_id", "score")
    )
