"""Find benchmark passages in training documents with a positional inverted index."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import ensure_checkpoint_dir

#: What stands between words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def parts(text: Column) -> Column:
    """Words of a text as written, with an empty string first or last where it starts or ends with none."""
    return F.split(text, BETWEEN_WORDS)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words; the lambda keeps the text from being split once for each use."""
    outer = lambda w: (w[0] == "").cast("int") + ((F.size(w) > 1) & (F.element_at(w, -1) == "")).cast("int")
    return F.coalesce(F.transform(F.array(parts(text)), lambda w: F.size(w) - outer(w))[0], F.lit(0))


def benchmark_phrases(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct runs of ``size`` words of the items, with the items that hold each.

    An item with fewer words is one phrase; an item without words has none.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.array_remove(parts(lower_ascii(F.col("text"))), "").alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    phrases = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("phrase"))
    return phrases.groupBy("phrase").agg(F.collect_set("item").alias("items"))


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position) of the given lower-case terms.

    Other letters than ASCII are lower-cased too, so that a list may hold a few
    places more than asked for, never fewer.
    """
    postings = docs.select("doc_id", F.posexplode(parts(F.col("text"))).alias("position", "term"))
    return postings.withColumn("term", F.lower("term")).join(terms, "term")


def phrase_candidates(docs: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Places (doc_id, phrase, items, start) where two rare terms of a phrase fit together.

    Postings are stored for two terms of each phrase: those in the fewest
    phrases, the longest first. Each posting minus the term's offset in the
    phrase is a possible start. The list that is shorter in the corpus comes
    first and is intersected with the other on the start; with ``slop`` the two
    may differ by that many words, which finds passages with words put in or
    left out between them.
    """
    terms = phrases.select(F.posexplode("phrase").alias("offset", "term"), "phrase").withColumn("term", F.lower("term"))
    spread = terms.groupBy("term").agg(F.count("*").alias("held"))
    order = F.struct("held", (-F.length("term")).alias("short"), "term", "offset")
    rare = terms.join(spread, "term").groupBy("phrase").agg(F.sort_array(F.collect_list(order)).alias("by_count"))
    rare = rare.select("phrase", F.explode(F.slice("by_count", 1, 2)).alias("rare"))
    rare = rare.select("phrase", "rare.term", "rare.offset").checkpoint()
    postings = index_terms(docs, rare.select("term").distinct()).checkpoint()
    lists = rare.join(postings.groupBy("term").agg(F.count("*").alias("held")), "term")
    pairs = lists.groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("held", "term", "offset"))).alias("by_count"))
    pairs = (
        pairs.where(F.size("by_count") == F.least(F.size("phrase"), F.lit(2)))
        .select("phrase", F.col("by_count")[0].alias("one"), F.element_at("by_count", -1).alias("two"))
        .withColumn("term", F.col("one.term"))
    )
    first = postings.join(pairs, "term").select(
        "doc_id", "phrase", "two", (F.col("position") - F.col("one.offset")).alias("start")
    )
    second = postings.select(F.col("doc_id").alias("doc"), F.col("term").alias("other"), F.col("position").alias("at"))
    apart = F.col("at") - F.col("two.offset") - F.col("start")
    near = apart == 0 if slop == 0 else F.abs(apart) <= slop
    found = first.join(second, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("two.term") == F.col("other")) & near)
    return found.where("start >= 0").select("doc_id", "phrase", "start").distinct().join(phrases, "phrase")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 0) -> DataFrame:
    """Benchmark passages in each document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Returns doc_id, n_words, n_hit (words inside any exact
    occurrence of ``size`` consecutive item words), items (sorted ids, as
    strings, of the items found exactly) and near_items (ids of items of which
    the two rarest terms of a phrase stand at most ``slop`` words from their
    places; these contain the exact ones).

    A NULL or empty text has no words and is never hit. A NULL item_id counts as
    an empty string. Repeated rows are judged one by one, a NULL doc_id too. An
    empty table on either side gives no hits.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    phrases = benchmark_phrases(benchmark, size).checkpoint()
    found = (
        phrase_candidates(docs, phrases, slop)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(F.collect_list(F.struct("start", "phrase", "items")).alias("found"))
    )
    none = F.array().cast("array<string>")
    ids = lambda matches: F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform(matches, lambda m: m["items"])))), none)
    occurs = lambda w: F.filter("found", lambda m: F.slice(w, m["start"] + 1, F.size(m["phrase"])) == m["phrase"])
    exact = F.transform(F.array(parts(lower_ascii(F.col("text")))), occurs)[0]
    places = F.flatten(
        F.transform("exact", lambda m: F.sequence(m["start"], m["start"] + F.size(m["phrase"]) - 1))
    )
    return (
        docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .select("doc_id", word_count(F.col("text")).alias("n_words"), "found", F.when(F.col("found").isNotNull(), exact).alias("exact"))
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce(F.size(F.array_distinct(places)), F.lit(0)).cast("long").alias("n_hit"),
            ids("exact").alias("items"),
            ids("found").alias("near_items"),
        )
    )


def benchmark_hits_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    docs, benchmark = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
