"""Mix sources to target weights without repeating any of them too often."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm import text_arrays as ta
from cartwise.session import ensure_checkpoint_dir, shuffle_partitions

#: Documents above this share of their source are drawn before the others.
LARGE_SHARE = 0.03


def word_counts(batches):
    """Replace the text column, the last of Arrow batches, by its number of words."""
    for batch in batches:
        data, offsets = ta.utf8(batch["text"])
        counts = [np.zeros(0, np.int64)]
        for a, b in ta.slices(offsets, 4 << 20):
            part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            begins = ~ta.IS_SPACE[part]
            edges = bounds[:-1][bounds[:-1] < len(part)]
            at_edge = begins[edges]
            begins[1:] &= ta.IS_SPACE[part[:-1]]
            begins[edges] = at_edge
            counts.append(np.diff(np.r_[0, np.cumsum(begins, dtype=np.int64)][bounds]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(np.concatenate(counts))], [*batch.schema.names[:-1], "size"]
        )


def _ranked(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 by code point, NULL last, without one task seeing them all."""
    order = [F.col("source").asc_nulls_last()]
    parts = (
        sources.repartitionByRange(shuffle_partitions(sources.sparkSession), *order)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    before, offsets = 0, []
    for part, count in sorted(parts.groupBy("part").count().collect()):
        offsets.append((part, before))
        before += count
    starts = sources.sparkSession.createDataFrame(offsets, "part int, start long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("place", place).join(starts, "part").withColumn("rank", F.col("place") + F.col("start") - 1)


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Words to take from each source: capped water-filling.

    ``sources`` has source and source_size. All words are shared out by weight;
    a source whose share exceeds ``max_epochs`` times its size stops there, and
    what is left is shared again among the others until no source is above.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    table = (
        _ranked(sources)
        .withColumn("weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .select("source", "source_size", "weight", "most")
        .checkpoint()
    )
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level != before:
        full = F.col("most") <= F.col("weight") * level
        row = table.agg(
            F.sum(F.when(full, F.col("most"))).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        before, level = level, (total - (row["full"] or 0)) / row["open"] if row["open"] else level
    return table.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _fill(docs: DataFrame, needs: DataFrame) -> DataFrame:
    """Mark documents in seeded random order until their source's need is met.

    ``docs`` has source, size and draw, a random 64-bit number; ``needs`` has
    source and need. A source is first summed by the leading 16 bits of the
    draw, and only the documents of the one step in which the need is met are
    put in order, so no task holds a whole source.
    """
    steps = docs.groupBy("source", "step").agg(F.sum("size").alias("held"))
    running = Window.partitionBy("source").orderBy("step")
    steps = steps.withColumn("before", F.sum("held").over(running) - F.col("held"))
    steps = steps.join(needs, steps.source.eqNullSafe(needs.source)).select(steps.source, "step", "held", "before", "need")
    edge = steps.where("before < need and before + held >= need").select(
        F.col("source").alias("edge_source"), F.col("step").alias("edge"), (F.col("need") - F.col("before")).alias("rest")
    )
    full = needs.select(F.col("source").alias("need_source"), "need")
    docs = docs.join(full, docs.source.eqNullSafe(full.need_source), "left")
    docs = docs.join(edge, docs.source.eqNullSafe(edge.edge_source), "left")
    at_edge = docs.where("step = edge")
    order = Window.partitionBy("source").orderBy("draw", "doc_id")
    at_edge = at_edge.withColumn("upto", F.sum("size").over(order)).withColumn(
        "again", F.col("upto") - F.col("size") / 2 <= F.col("rest")
    )
    others = docs.where("edge is null or step != edge").withColumn("upto", F.lit(None).cast("long"))
    others = others.withColumn("again", F.when(F.col("edge").isNull(), F.col("need") > 0).otherwise(F.col("step") < F.col("edge")))
    return at_edge.unionByName(others).drop("need", "need_source", "edge_source", "edge", "rest", "upto")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17, row: str | None = None
) -> DataFrame:
    """Say how often to take each document so that sources get their target weights.

    ``docs`` needs doc_id, text and source; other columns are ignored. Sources
    in code-point order, NULL last, take ``weights`` in turn. Returns doc_id,
    source, size (words), source_size, target (words to take from the source)
    and copies, a whole number of at most ``max_epochs`` rounded up. ``row`` names
    a whole-number column to return as well; the draw does not depend on it.

    A source is taken whole as often as its target holds it; the remainder is
    made up of documents in a random order that depends on ``seed`` alone, so
    reruns agree. A NULL, empty or blank text has size 0. If no document has
    words, all targets are 0. Repeated rows are drawn together or apart like
    different documents. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = [row] if row else []
    texts = docs.select(
        *(F.col(x).cast("long").alias(x) for x in keys),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.col("text").cast("string").alias("text"),
    )
    sizes = texts.mapInArrow(word_counts, ", ".join([*(f"`{x}` long" for x in keys), "doc_id long, source string, size long"])).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    named = targets.withColumnRenamed("source", "of")
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = (
        sizes.join(named, sizes.source.eqNullSafe(named.of), "left")
        .drop("of")
        .withColumn("draw", draw)
        .withColumn("step", F.shiftrightunsigned("draw", 48))
        .withColumn("large", F.col("size") > F.col("source_size") * LARGE_SHARE)
        .checkpoint()
    )
    part = (F.col("target") / F.col("source_size") - F.col("whole")).alias("part")
    large = rows.where("large")
    needs = large.where("source_size > 0").groupBy("source").agg((F.sum("size") * F.first(part)).alias("need"))
    large = _fill(large, needs).checkpoint()
    taken = large.where("again").groupBy("source").agg(F.sum("size").alias("taken")).withColumnRenamed("source", "of")
    rest = targets.where("source_size > 0").join(taken, F.col("source").eqNullSafe(F.col("of")), "left")
    rest = rest.select(
        "source",
        (F.col("target") - F.col("whole") * F.col("source_size") - F.coalesce("taken", F.lit(0))).alias("need"),
    )
    return (
        large.unionByName(_fill(rows.where("not large"), rest))
        .withColumn("copies", F.col("whole") + F.coalesce(F.col("again"), F.lit(False)).cast("long"))
        .select(*keys, "doc_id", "source", "size", "source_size", "target", "copies")
    )


def source_mix_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1, each at most three times."""
    mix = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
