"""Stream sources and the exactly-once micro-batch merge loop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwise.sources.schemas import BASKET_LINES
from cartwise.sources.versioned import VersionedTable

BatchMerge = Callable[[DataFrame, int, dict | None], tuple[DataFrame, dict]]


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase lines as a stream of landed Parquet files, read with the declared schema.

    A batch takes all files that have landed unless ``max_files_per_trigger``
    says otherwise, so the number of batches does not follow the number of files.
    """
    reader = spark.readStream.schema(BASKET_LINES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def line_stream_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines table of ``base_dir`` as a stream.

    The path is given as a one-name glob so that it may be a single Parquet
    file or a folder of part files alike.
    """
    return line_stream(spark, f"{base_dir.rstrip('/')}/{{basket_lines.parquet}}")


def merging_batches(store: VersionedTable, merge: BatchMerge):
    """A ``foreachBatch`` handler that merges each new batch into ``store`` once.

    ``merge(batch, batch_id, marker)`` returns the table's next version and
    the marker to commit with it; the marker always records ``batch_id``. A batch
    that was merged before a stop is read to its end all the same: Spark commits
    the state behind a stream only for batches that are read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _, marker = store.latest()
        if marker is not None and batch_id <= marker["batch_id"]:
            batch.write.format("noop").mode("overwrite").save()
            return
        batch = batch.persist()
        try:
            table, new_marker = merge(batch, batch_id, marker)
            store.commit(table, {**new_marker, "batch_id": batch_id})
        finally:
            batch.unpersist()

    return handle


def run_to_end(source: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    query = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def start(source: DataFrame, handler, checkpoint: str, interval: str = "1 minute") -> StreamingQuery:
    """Run continuously, one micro-batch per ``interval``."""
    return (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def read_parts(spark: SparkSession, path: str, below_batch: int) -> DataFrame | None:
    """Rows of a per-batch folder set ``path/batch_id=<n>`` for batches below ``below_batch``.

    Folders of later (not yet committed) batches are ignored, so a batch that
    is replayed rewrites its own folder instead of seeing itself.
    """
    try:
        parts = spark.read.parquet(path)
    except AnalysisException:
        return None
    return parts.where(F.col("batch_id") < below_batch).drop("batch_id")


def write_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to ``path/batch_id=<n>``, replacing that folder only."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def final_table(spark: SparkSession, store: VersionedTable, schema: str) -> DataFrame:
    """The store's current table, or an empty one with ``schema`` before any batch."""
    table = store.read()
    if table is None:
        return spark.createDataFrame([], schema)
    return table.select(*[f.name for f in spark.createDataFrame([], schema).schema.fields])
