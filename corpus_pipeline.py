"""Turn raw documents into a training mix, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last adds how often to take each of them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.ngram_join import near_duplicate_components
from cartwise.llm.phrase_index import benchmark_matches
from cartwise.llm.quality_rules import judge_quality
from cartwise.llm.source_mix import mix_sources
from cartwise.llm.suffix_dedup import remove_repeated_strings
from cartwise.llm.tables import stored
from cartwise.session import ensure_checkpoint_dir


#: Tells the rows of a stage apart: doc_id can be NULL or occur more than once.
ROW = "corpus_row"


#: Shortest repeated string to cut, in bytes. A passage of 50 words is seldom shorter.
REPEATED_BYTES = 200


#: Rows that a file can hold; numbers of files are multiples of it.
FILE_ROWS = 1 << 36


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique number that is the same whenever they are read.

    A row of a Parquet file is numbered by its file and its place there, so no
    text is copied. Other documents are stored with their numbers first.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("corpus_file"), F.col("_metadata.row_index").alias(ROW))
    except AnalysisException:
        return stored(docs.withColumn(ROW, F.monotonically_increasing_id()))
    files = placed.select("corpus_file").distinct().coalesce(1)
    files = stored(files.withColumn("corpus_file_rows", F.monotonically_increasing_id() * FILE_ROWS))
    return placed.join(files, "corpus_file").select(*docs.columns, (F.col("corpus_file_rows") + F.col(ROW)).alias(ROW))


def _by_row(rows: DataFrame) -> DataFrame:
    """Numbered documents named by their number, for operators that return doc_id."""
    return rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def _rows(judged: DataFrame) -> DataFrame:
    """Stored numbers from the doc_id of an operator's result.

    Spark knows the size of a stored table before it plans a join with it. It
    sends a small one to all texts where they lie, and deals both out otherwise.
    """
    return stored(judged.select(F.col("doc_id").alias(ROW)))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Those without text fail."""
    rows = _numbered(docs)
    return rows.join(_rows(judge_quality(_by_row(rows)).where("not kept")), ROW, "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id.

    One without doc_id stays only if all lack it. Repeated rows are a group;
    documents without words are like no other, so each of them stays.
    """
    rows = _numbered(docs)
    components = near_duplicate_components(_by_row(rows)).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    members = stored(rows.select(ROW, "doc_id").join(components, ROW).select(ROW, "component_id", order.alias("order")))
    first = members.groupBy("component_id").agg(F.min("order").alias("first")).select(F.col(f"first.{ROW}").alias(ROW))
    return rows.join(stored(members.select(ROW).join(first, ROW, "left_anti")), ROW, "left_anti").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without passages that occur more than once. What is left may be empty; no text becomes an empty one."""
    rows = _numbered(docs)
    cut = remove_repeated_strings(_by_row(rows), REPEATED_BYTES, whole_characters=True)
    texts = cut.select(F.col("doc_id").alias(ROW), F.col("kept").cast("string").alias("text"))
    others = stored(rows.drop("text", "n_chars"))
    return texts.join(others, ROW).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    rows = _numbered(docs)
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    hit = benchmark_matches(_by_row(rows), benchmark).where("n_hit > 0")
    return rows.join(_rows(hit), ROW, "left_anti").select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the mix takes, and in ``copies`` how often; a column of that name is replaced."""
    rows = _numbered(docs)
    taken = stored(mix_sources(rows, row=ROW).where("copies > 0").select(ROW, "copies"))
    return rows.drop("copies").join(taken, ROW).select(*(x for x in docs.columns if x != "copies"), "copies")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_to_target_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared checkpoint folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
