"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from cartwise.session import ensure_checkpoint_dir


def stored(table: DataFrame) -> DataFrame:
    """The table, written once to the shared checkpoint folder and read from there.

    It is computed once however often it is used, its lineage ends, and a lost
    executor only reads it again.
    """
    folder = f"{ensure_checkpoint_dir(table.sparkSession)}/table-{uuid4()}"
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
