"""Reject documents with statistics unlike those of their language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

#: Share of a group that the estimate rests on.
CORE_SHARE = 0.75
#: Groups with fewer documents share an estimate with their language, small languages with all documents.
LEAST_GROUP = 40
#: Squared distance beyond which a document is rejected: the 99.9 % quantile of chi-square with
#: four degrees of freedom, one for each statistic. Of documents whose statistics are normal, one
#: in a thousand is rejected wrongly.
MOST_DISTANCE = 18.467
#: The nearest 75 % vary less than the whole. Their covariance times this is that of all normal
#: documents: the share over the chance that chi-square with six degrees of freedom stays below
#: the 75 % quantile of that with four.
CORE_CORRECTION = 1.4863
#: Smallest standard deviation of each statistic. Most documents of a clean source have no
#: symbols or repeats at all, and one such line must not look infinitely far away.
FLOORS = {"word_length": 0.08, "symbols": 0.12, "repeated_lines": 0.08, "repeated_words": 0.08}


def with_value(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _covered(starts: Column) -> Column:
    """Number of words in the union of windows at ascending ``starts``."""
    steps = F.transform(
        starts, lambda p, i: F.coalesce(F.least(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))
    )
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def _repeated_windows(windows: Column) -> Column:
    """Starts of windows whose hash occurs again, ascending."""
    entries = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def alike(entries: Column) -> Column:
        same = lambda x, i: (F.get(entries, i - 1)["h"] == x["h"]) | (F.get(entries, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(entries, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

    return with_value(entries, alike)


def _repeat_words(hashes: Column) -> Column:
    window = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), window)
    return with_value(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(with_value(_repeated_windows(w), _covered)),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to each row of ``docs``.

    Words are separated by ASCII white space. word_chars counts code points in
    words, n_dup_lines lines with a word that equal an earlier one, and
    n_repeat_words words in five-word windows found more than once. All are 0
    for a NULL or empty text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    numbers = with_value(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.when(F.size(w) <= WINDOW, 0)
            .otherwise(with_value(F.transform(w, lambda x: F.xxhash64(x)), _repeat_words))
            .alias("n_repeat_words"),
        ),
    )
    return docs.withColumns(
        {
            "numbers": numbers,
            "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOL, ""))).cast("long"),
            "n_dup_lines": with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        }
    ).select(
        *docs.columns,
        F.col("numbers.n_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("numbers.n_repeat_words").cast("long").alias("n_repeat_words"),
    )


def _vector() -> dict[str, Column]:
    """Transformed statistics. A few neutral words are added, so that short texts do not vary more than long ones."""
    n = F.col("n_words") + 30
    return {
        "word_length": F.log((F.col("word_chars") + 150) / n),
        "symbols": F.sqrt(F.col("n_symbols") / n),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / n),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / n),
    }


def _moments(rows: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each pool, with its log determinant."""
    names = list(FLOORS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    table = rows.groupBy("pool").agg(
        *(F.avg(x).alias(f"m_{x}") for x in names), *(F.covar_pop(a, b).alias(f"s_{a}_{b}") for a, b in pairs)
    )
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = CORE_CORRECTION * F.col(f"s_{a}_{b}") + (FLOORS[a] ** 2 if a == b else 0)
            for c in names[:j]:
                rest = rest - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            table = table.withColumn(f"l_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"l_{b}_{b}"))
    spread = sum(F.log(f"l_{x}_{x}") for x in names)
    return table.select("pool", spread.alias("spread"), *(f"m_{x}" for x in names), *(f"l_{a}_{b}" for a, b in pairs))


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each row from its pool's estimate."""
    names = list(FLOORS)
    theirs = estimates.withColumnRenamed("pool", "of_pool")
    joined = rows.join(theirs, F.col("pool").eqNullSafe(F.col("of_pool")), "left")
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"y_{b}")
        joined = joined.withColumn(f"y_{a}", rest / F.col(f"l_{a}_{a}"))
    return joined.select(*rows.columns, sum(F.col(f"y_{x}") ** 2 for x in names).alias("distance"))


def _pools(sound: DataFrame) -> DataFrame:
    """Where the documents of each language and source belong.

    Returns of_lang, of_source, pool, whose estimate judges them, and pools, all
    those whose estimates they are part of. A pool is a language and source, a
    whole language, or everything, the narrowest with enough documents.
    """
    sizes = sound.groupBy("lang", "source").agg(F.count("*").alias("n")).checkpoint()
    languages = sizes.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("n").alias("n_lang"), F.min("n").alias("least"))
    languages = languages.checkpoint()
    some_small = not languages.where(F.col("n_lang") < LEAST_GROUP).isEmpty()
    nothing = F.lit(None).cast("string")
    pool = lambda level, lang, source: F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source"))
    own = pool(0, F.col("lang").cast("string"), F.col("source").cast("string"))
    language, everything = pool(1, F.col("lang").cast("string"), nothing), pool(2, nothing, nothing)
    large, known = F.col("n") >= LEAST_GROUP, F.col("n_lang") >= LEAST_GROUP
    members = F.array(
        F.when(large, own), F.when(known & (F.col("least") < LEAST_GROUP), language), F.when(F.lit(some_small), everything)
    )
    return sizes.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "of_lang",
        F.col("source").alias("of_source"),
        F.when(large, own).when(known, language).otherwise(everything).alias("pool"),
        F.array_compact(members).alias("pools"),
    )


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each pool of ``rows``.

    The start is the part of a pool nearest to its medians. Then the estimate
    of a pool's nearest 75 % gives new distances, and these a new part, which
    never raises the determinant; the steps end when no pool's determinant
    still falls by a hundredth.
    """
    names = list(FLOORS)
    median = rows.groupBy("pool").agg(*(F.percentile_approx(x, 0.5).alias(f"m_{x}") for x in names))
    zero = lambda a, b: F.lit(FLOORS[a] if a == b else 0.0).alias(f"l_{a}_{b}")
    estimate = median.select("*", *(zero(a, b) for i, a in enumerate(names) for b in names[: i + 1])).checkpoint()
    same = F.col("pool").eqNullSafe(F.col("of_pool"))
    before = None
    while True:
        measured = _distances(rows, estimate)
        limits = measured.groupBy(F.col("pool").alias("of_pool")).agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        core = measured.join(limits, same).where("distance <= limit")
        estimate = _moments(core).checkpoint()
        if before is not None:
            then = before.select(F.col("pool").alias("of_pool"), F.col("spread").alias("then"))
            falls = estimate.join(then, same).where("2 * (then - spread) > 0.01")
            if falls.isEmpty():
                return estimate
        before = estimate


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored.
    Returns doc_id, the statistics of :func:`text_statistics`, base_failed
    (fewer than 10 words, or more than a fifth of them repeated), distance (the
    squared robust distance from the document's language and source; NULL if
    base_failed) and kept.

    A NULL or empty text fails. NULL languages and sources form groups of their
    own. Repeated rows are judged alike. A group of fewer than 40 documents that
    pass the base rules is measured against its whole language, and against all
    documents if the language has fewer too. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    rows = rows.withColumn("base_failed", failed).withColumns(_vector()).checkpoint()
    sound = rows.where("not base_failed")
    pools = _pools(sound).checkpoint()
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    members = sound.join(pools, same).select(F.explode("pools").alias("pool"), *FLOORS).checkpoint()
    placed = rows.join(pools, same, "left").drop("of_lang", "of_source", "pools")
    measured = _distances(placed, robust_estimates(members))
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    return measured.withColumn("distance", distance).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= MOST_DISTANCE)).alias("kept"),
        "distance",
    )


def quality_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return judge_quality(spark.read.parquet(f"{base_dir}/documents.parquet"))
