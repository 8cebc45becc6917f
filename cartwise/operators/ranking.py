"""Exact global ranks and quantile buckets without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` makes Spark move every row
into one task. Instead the rows are range-partitioned on the sort key (Spark
samples the key to pick balanced bounds), sorted inside each partition and
written to the checkpoint folder together with their in-partition sequence
number. From then on the partitioning is fixed, so the row count of each
range partition (one number per partition) gives each partition its offset
and every row its exact global position. Ties in the sort key never land in one task because callers sort on
the value *and* the household key.

Quantile buckets follow linearly interpolated quantile edges over ranks 1..n:

    bucket(rank) = 1                                   if n = 1
                 = max(1, ceil(q * (rank - 1) / (n - 1)))  otherwise

Because the bucket only steps up at q - 1 ranks, scoring a household needs
just the sort keys found at those ranks, not a join of every rank back to
every row: ``quantile_thresholds`` finds them and ``bucket_by_thresholds``
turns them into scores with plain comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.session import ensure_checkpoint_dir, shuffle_partitions

_ROW_BITS = 33  # monotonically_increasing_id keeps the in-partition count in 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def _sorted_checkpoint(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None, offsets: bool = True
):
    """Range-partition and sort ``df`` on ``keys``, checkpoint it with sequence numbers.

    Returns the checkpointed rows with ``_part`` (range partition index) and
    ``_seq`` (0-based position inside the partition), and, unless ``offsets``
    is false, a table of partition offsets (``_part``, ``_offset``): rows in
    earlier partitions. The offset table has one row per range partition, so
    its size is bounded by the partition count.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or sort_partitions(df)
    sorted_rows = (
        df.repartitionByRange(parts, *_cols(keys))
        .sortWithinPartitions(*_cols(keys))
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    located = sorted_rows.select(
        "*",
        F.shiftright("_row_id", _ROW_BITS).alias("_part"),
        F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK)).alias("_seq"),
    ).drop("_row_id")
    if not offsets:
        return located, None
    return located, _partition_offsets(located, F.count(F.lit(1)))


# Most rows a range partition of a sort should hold, and the fewest worth a task.
ROWS_PER_SORT_PARTITION = 4_000_000
MIN_ROWS_PER_SORT_PARTITION = 100_000


def sort_partitions(df: DataFrame) -> int:
    """Range partitions for sorting ``df``, sized from its row count.

    Large inputs get enough partitions to keep each near
    ``ROWS_PER_SORT_PARTITION`` rows, however large the input grows, so no
    sort task outgrows its memory; small inputs use no more of the session's
    shuffle partitions than they can fill.
    """
    default = shuffle_partitions(df.sparkSession)
    rows = df.count()
    needed = -(-rows // ROWS_PER_SORT_PARTITION)
    useful = min(default, -(-rows // MIN_ROWS_PER_SORT_PARTITION))
    return max(1, needed, useful)


def _partition_offsets(located: DataFrame, weight: Column) -> DataFrame:
    """(``_part``, ``_offset``): total weight of all earlier range partitions.

    There is one row per range partition, so the per-partition totals are a
    bounded handful of numbers; they are summed up on the driver and the
    offsets come back as a small table to broadcast.
    """
    totals = located.groupBy("_part").agg(weight.alias("_w")).orderBy("_part").collect()
    rows, running = [], 0
    for row in totals:
        rows.append((int(row["_part"]), int(running)))
        running += int(row["_w"] or 0)
    return located.sparkSession.createDataFrame(rows, "_part long, _offset long")


def _group_extents(located: DataFrame, offsets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """First global position (1-based) and size of every group.

    Groups are contiguous in the sort, so both come from per-(partition,
    group) counts; no row is joined back.
    """
    per = located.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    per = per.join(F.broadcast(offsets), "_part")
    start = F.col("_offset") + F.col("_first") + F.lit(1)
    if group_cols:
        return per.groupBy(*group_cols).agg(F.min(start).alias("_start"), F.sum("_n").alias("_n"))
    return per.agg(
        F.coalesce(F.min(start), F.lit(1)).alias("_start"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"),
    )


def with_ordinal_position(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a unique 1-based position of each row in ``order_cols`` order, per group.

    Rows are ordered ascending by ``order_cols``; callers make the key unique
    (for example by ending it with the household key) to get a rank without
    ties. The sorted rows are checkpointed, so the result is the same every
    time it is read and survives the loss of executors.
    """
    located, offsets = _sorted_checkpoint(df, [*group_cols, *order_cols], num_partitions)
    placed = located.join(F.broadcast(offsets), "_part").withColumn(
        "_global", F.col("_offset") + F.col("_seq") + F.lit(1)
    )
    if group_cols:
        starts = _group_extents(located, offsets, group_cols).select(*group_cols, "_start")
        placed = placed.join(starts, list(group_cols)).withColumn(
            position_col, F.col("_global") - F.col("_start") + F.lit(1)
        ).drop("_start")
    else:
        placed = placed.withColumn(position_col, F.col("_global"))
    return placed.drop("_part", "_seq", "_offset", "_global")


def bucket_of_rank(rank, n, q: int = 5) -> Column:
    """Quantile bucket of a 1-based rank among n, with interpolated edges."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(n) if isinstance(n, str) else n
    stepped = F.greatest(
        F.lit(1).cast("long"),
        F.floor((F.lit(q) * (rank - 1) + n - 2) / (n - 1)).cast("long"),
    )
    return F.when(n == 1, F.lit(1)).otherwise(stepped).cast("int")


def first_rank_of_bucket(n: Column, s: int, q: int = 5) -> Column:
    """Smallest rank whose bucket is at least ``s`` (2 <= s <= q), for n >= 2."""
    return (F.floor((F.lit(s - 1) * (n - 1)) / F.lit(q)) + F.lit(2)).cast("long")


# A common exact type that holds day counts, basket counts and money alike,
# so several metrics can share one sort.
_SORT_VALUE = "decimal(38,6)"


def multi_quantile_thresholds(
    df: DataFrame,
    specs: Sequence[tuple[str, str, str]],
    key_col: str,
    group_cols: Sequence[str] = (),
    q: int = 5,
    num_partitions: int | None = None,
) -> DataFrame:
    """Quantile thresholds of several columns from a single distributed sort.

    ``specs`` lists ``(prefix, value_col, ties)``. Each column's non-NULL
    values are stacked with a metric tag, sorted once on (group, tag, value,
    key), and the sort keys at the bucket steps are picked out. See
    ``quantile_thresholds`` for the meaning of the columns produced; every
    spec adds ``{prefix}2 .. {prefix}q``. One row per group.
    """
    for _, _, ties in specs:
        if ties not in ("first", "min"):
            raise ValueError("ties must be 'first' or 'min'")
    stacked = df.select(
        *group_cols,
        F.col(key_col).alias("_k"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_metric"), F.col(col).cast(_SORT_VALUE).alias("_v")
                    )
                    for i, (_, col, _) in enumerate(specs)
                ]
            )
        ).alias("_x"),
    ).select(*group_cols, "_x._metric", "_x._v", "_k").where(F.col("_v").isNotNull())
    tags = [*group_cols, "_metric"]
    located, _ = _sorted_checkpoint(stacked, [*tags, "_v", "_k"], num_partitions, offsets=False)
    targets, groups = _target_rows(located, tags, specs, q, group_cols)
    hits = located.join(F.broadcast(targets), ["_part", "_seq"]).select(
        *[F.col(f"_t_{c}").alias(c) for c in tags], "_s", "_v", "_k"
    )
    pivoted = []
    for i, (prefix, col, ties) in enumerate(specs):
        original = df.schema[col].dataType
        marker = (
            F.struct(F.col("_v").cast(original).alias("v"), F.col("_k").alias("k"))
            if ties == "first"
            else F.col("_v").cast(original)
        )
        for s in range(2, q + 1):
            pivoted.append(
                F.max(F.when((F.col("_metric") == i) & (F.col("_s") == s), marker)).alias(
                    f"{prefix}{s}"
                )
            )
    if group_cols:
        thresholds = hits.groupBy(*group_cols).agg(*pivoted)
        return groups.join(thresholds, list(group_cols), "left")
    return hits.agg(*pivoted)


def _target_rows(
    located: DataFrame, tags: Sequence[str], specs, q: int, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """(partition, sequence) of every bucket-step row, with its group, metric and step,
    and a table of every group present (one row each).

    Built from one row per (range partition, group) holding its row count
    and first sequence number: groups are contiguous in the sort, so this
    table has about as many rows as partitions plus groups, and it gives
    every partition's offset and every group's first global position.
    """
    counts = (
        located.groupBy("_part", *tags)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
        .collect()
    )
    per_part: dict[int, int] = {}
    for row in counts:
        per_part[row["_part"]] = per_part.get(row["_part"], 0) + row["_n"]
    offsets, running = {}, 0
    for part in sorted(per_part):
        offsets[part] = running
        running += per_part[part]
    starts: dict[tuple, list[int]] = {}
    for row in counts:
        key = tuple(row[c] for c in tags)
        begin = offsets[row["_part"]] + row["_first"] + 1
        start, size = starts.get(key, (begin, 0))
        starts[key] = (min(start, begin), size + row["_n"])
    bounds = sorted((offsets[p], offsets[p] + per_part[p], p) for p in per_part)
    steps = {i: (0 if ties == "first" else 1) for i, (_, _, ties) in enumerate(specs)}
    rows = []
    for key, (start, size) in starts.items():
        metric = key[-1]
        for s in range(2, q + 1):
            rank = (s - 1) * (size - 1) // q + 2 - steps[metric]
            if not 1 <= rank <= size:
                continue
            target = start + rank - 1
            for low, high, part in bounds:
                if low < target <= high:
                    rows.append((*key, s, part, target - low - 1))
                    break
    spark = located.sparkSession
    fields = [located.schema[c] for c in tags]
    schema = T.StructType(
        [T.StructField(f"_t_{f.name}", f.dataType, True) for f in fields]
        + [
            T.StructField("_s", T.IntegerType(), False),
            T.StructField("_part", T.LongType(), False),
            T.StructField("_seq", T.LongType(), False),
        ]
    )
    targets = spark.createDataFrame(rows, schema)
    if not group_cols:
        return targets, None
    group_rows = sorted({key[: len(group_cols)] for key in starts})
    group_schema = T.StructType([located.schema[c] for c in group_cols])
    return targets, spark.createDataFrame(group_rows, group_schema)


def quantile_thresholds(
    df: DataFrame,
    value_col: str,
    key_col: str,
    group_cols: Sequence[str] = (),
    q: int = 5,
    ties: str = "first",
    prefix: str = "t",
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per group with the sort keys where the quantile bucket steps up.

    ``ties="first"``: ranks are unique, ordered by ``(value, key)``; column
    ``{prefix}{s}`` is the struct ``(value, key)`` at the first rank of bucket
    ``s``, so a row is in bucket >= s exactly when its ``(value, key)`` is at
    least that struct.

    ``ties="min"``: equal values share the smallest rank (1 + rows with a
    smaller value); column ``{prefix}{s}`` is the value at position
    ``first_rank(s) - 1``, and a row is in bucket >= s exactly when its value
    is strictly greater.

    Missing thresholds (n = 1) are NULL and never reached. The result has one
    row per group, small enough to broadcast when groups are few.
    """
    return multi_quantile_thresholds(
        df, [(prefix, value_col, ties)], key_col, group_cols, q, num_partitions
    )


def bucket_by_thresholds(
    value_col: str,
    key_col: str,
    q: int = 5,
    ties: str = "first",
    prefix: str = "t",
) -> Column:
    """Bucket 1..q of a row next to its thresholds from ``quantile_thresholds``."""
    value, key = F.col(value_col), F.col(key_col)
    total = F.lit(1)
    for s in range(2, q + 1):
        t = F.col(f"{prefix}{s}")
        if ties == "first":
            reached = (value > t["v"]) | ((value == t["v"]) & (key >= t["k"]))
        else:
            reached = value > t
        total = total + F.when(F.coalesce(reached, F.lit(False)), 1).otherwise(0)
    return F.when(value.isNull(), F.lit(None)).otherwise(total).cast("int")


def ordinal_rank(
    df: DataFrame,
    value_col: str,
    key_col: str,
    rank_col: str = "rank",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Unique ascending rank 1..n by ``(value, key)``, per group, exact."""
    return with_ordinal_position(df, [value_col, key_col], group_cols, rank_col)


def rank_quantile_score(
    df: DataFrame,
    value_col: str,
    key_col: str,
    score_col: str = "score",
    q: int = 5,
    reverse: bool = False,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Quantile bucket of the unique rank by ``(value, key)``; ties may split.

    With ``reverse`` the score is ``q + 1 - bucket`` (small values score high).
    """
    prefix = f"_{score_col}_t"
    th = quantile_thresholds(df, value_col, key_col, group_cols, q, "first", prefix)
    joined = _attach(df, th, group_cols)
    bucket = bucket_by_thresholds(value_col, key_col, q, "first", prefix)
    score = (F.lit(q + 1) - bucket).cast("int") if reverse else bucket
    return joined.withColumn(score_col, score).drop(*[f"{prefix}{s}" for s in range(2, q + 1)])


def value_quantile_score(
    df: DataFrame,
    value_col: str,
    key_col: str,
    score_col: str = "score",
    q: int = 5,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Quantile bucket of the value itself, so equal values share a score."""
    prefix = f"_{score_col}_t"
    th = quantile_thresholds(df, value_col, key_col, group_cols, q, "min", prefix)
    joined = _attach(df, th, group_cols)
    bucket = bucket_by_thresholds(value_col, key_col, q, "min", prefix)
    return joined.withColumn(score_col, bucket).drop(*[f"{prefix}{s}" for s in range(2, q + 1)])


def _attach(df: DataFrame, thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Join the per-group threshold rows (one per group, bounded) to every row."""
    if group_cols:
        return df.join(F.broadcast(thresholds), list(group_cols), "left")
    return df.crossJoin(F.broadcast(thresholds))


def with_running_total(
    df: DataFrame,
    order_cols: Sequence[str],
    weight_col: str,
    group_cols: Sequence[str] = (),
    total_col: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the inclusive running sum of ``weight_col`` in ``order_cols`` order, per group.

    Used over pre-aggregated ``(value, count)`` rows so that exact quantiles of
    a large column cost one sort of its distinct values. Rows are range
    partitioned and checkpointed as in ``with_ordinal_position``; each range
    partition is summed as one window partition, then shifted by the total of
    the partitions before it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [*group_cols, *order_cols]
    parts = num_partitions or sort_partitions(df)
    sorted_rows = (
        df.repartitionByRange(parts, *_cols(keys))
        .sortWithinPartitions(*_cols(keys))
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    located = sorted_rows.select(
        "*",
        F.shiftright("_row_id", _ROW_BITS).alias("_part"),
        F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK)).alias("_seq"),
    ).drop("_row_id")
    offsets = _partition_offsets(located, F.sum(weight_col))
    inside = Window.partitionBy("_part").orderBy("_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = (
        located.withColumn("_within", F.sum(weight_col).over(inside))
        .join(F.broadcast(offsets), "_part")
        .withColumn("_global", F.col("_offset") + F.col("_within"))
    )
    if group_cols:
        starts = summed.groupBy(*group_cols).agg(
            F.min(F.col("_global") - F.col(weight_col)).alias("_start")
        )
        summed = summed.join(starts, list(group_cols)).withColumn(
            total_col, F.col("_global") - F.col("_start")
        ).drop("_start")
    else:
        summed = summed.withColumn(total_col, F.col("_global"))
    return summed.drop("_part", "_seq", "_offset", "_within", "_global")


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    scale: float = 1.0,
    prefix: str = "p",
    weight_col: str | None = None,
) -> DataFrame:
    """Exact linearly interpolated percentiles per group, one row per group.

    The percentile at level p sits at position h = 1 + p (n - 1) among the n
    sorted non-NULL values: v[floor h] + (h - floor h) (v[ceil h] - v[floor h]).
    Values are first reduced to distinct values with counts, so a column of
    many rows but few distinct values (money in cents, day numbers) is sorted
    cheaply, and a common value is one row. ``scale`` multiplies values before
    interpolating (100 turns money into whole cents, where interpolation is
    exact) and divides the result again. With ``weight_col`` the input is
    already distinct values with their counts. Output columns are
    ``{prefix}0``, ``{prefix}1``, ... in the order of ``probs``.
    """
    if weight_col is None:
        values = df.where(F.col(value_col).isNotNull()).select(
            *group_cols, (F.col(value_col).cast("double") * F.lit(scale)).alias("_v")
        )
        distinct = values.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_w"))
    else:
        distinct = df.where(F.col(value_col).isNotNull()).select(
            *group_cols,
            (F.col(value_col).cast("double") * F.lit(scale)).alias("_v"),
            F.col(weight_col).alias("_w"),
        )
    running = with_running_total(distinct, ["_v"], "_w", group_cols, "_cum")
    sizes = running.groupBy(*group_cols).agg(F.max("_cum").alias("_n"))
    if group_cols:
        joined = running.join(F.broadcast(sizes), list(group_cols))
    else:
        joined = running.crossJoin(F.broadcast(sizes))
    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1)
        aggs += [
            F.min(F.when(F.col("_cum") >= F.floor(h), F.col("_v"))).alias(f"_lo{i}"),
            F.min(F.when(F.col("_cum") >= F.ceil(h), F.col("_v"))).alias(f"_hi{i}"),
            F.first(h - F.floor(h)).alias(f"_fr{i}"),
        ]
    picked = joined.groupBy(*group_cols).agg(*aggs) if group_cols else joined.agg(*aggs)
    return picked.select(
        *group_cols,
        *[
            (
                (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
                / F.lit(scale)
            ).alias(f"{prefix}{i}")
            for i in range(len(probs))
        ],
    )
