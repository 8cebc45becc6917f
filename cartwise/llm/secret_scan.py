"""Find secrets in texts: those with a telling form, and random strings without one.

Passwords next to their name, access keys and long hexadecimal numbers are found
by patterns. Other keys give themselves away by being random. Every further long
string goes through a battery of tests for the encoding that its characters
point to:

* chi-squared: a random string uses its alphabet evenly;
* runs: letters, capitals and digits alternate as often as chance makes them;
* serial correlation: a character says nothing about the next.

A string that passes could still be an ordinary name that happens to pass. How
likely that is follows from its length: words and names seldom change between
letters, capitals and digits, and they repeat their favourite letters. These
chances are the p-values of a false-discovery control among strings of one
encoding and about one length, so that of the strings reported only the share
asked for is expected to be ordinary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.tables import stored

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Characters that a value next to such a name has at least.
LEAST_VALUE = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEXADECIMAL = "[0-9a-f]{16,}"

#: Strings to test. Shorter ones cannot be told from names.
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"

#: Kinds of secrets in the order in which they are listed.
KINDS = ["assign", "access", "hex", "random"]

ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_"

#: Encodings from narrow to wide: a pattern for whole strings, the characters in use, and how many are digits.
ENCODINGS = [
    ("[0-9A-F]+|[0-9a-f]+", 16, 10),
    ("[2-7A-Z]+|[2-7a-z]+", 32, 6),
    ("[0-9A-Z]+|[0-9a-z]+", 36, 10),
    ("[0-9A-Za-z]+", 62, 10),
    (".+", 64, 10),
]

#: Standard deviations that a random string may be away from what chance makes of it.
MOST_DEVIATION = 3.0

#: How often digits and letters alternate in ordinary names, a neighbour at a time.
ORDINARY_CHANGES = 0.06


def _by_encoding(value: int) -> Column:
    """An entry of the narrowest encoding that fits the string in ``found``."""
    choice = F.lit(ENCODINGS[-1][value])
    for encoding in reversed(ENCODINGS[:-1]):
        choice = F.when(F.col("found").rlike(f"^({encoding[0]})$"), encoding[value]).otherwise(choice)
    return choice


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def tested(strings: DataFrame) -> DataFrame:
    """Put the strings in ``found`` through the battery of tests.

    Adds ``symbols`` (the size of the encoding), ``random`` (whether every test
    is passed) and ``surprise``: the chance that an ordinary name alternates as
    much between digits and letters is at most 2 to the power of -surprise / 4.
    """
    n, k = F.length("found").cast("double"), F.col("symbols")
    counts = F.transform(F.split(F.lit(ALPHABET), ""), lambda c: n - F.length(F.replace(F.col("found"), c)))
    uneven = (k / n * _total(F.transform(counts, lambda c: c * c)) - n - (k - 1)) / F.sqrt(2 * (k - 1))

    alternating = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"
    changes = F.length(F.regexp_replace("plain", alternating, ".")) - F.length("plain")
    places, digits = F.greatest(F.length("plain") - 1, F.lit(1)).cast("double"), F.col("digits") / k
    chance = 2 * digits * (1 - digits)
    runs = (changes - places * chance) / F.sqrt(places * chance * (1 - chance))

    codes = F.transform(F.split("found", ""), lambda c: F.instr(F.lit(ALPHABET), c).cast("double"))
    following = F.concat(F.slice("codes", F.lit(2), F.size("codes")), F.slice("codes", 1, 1))
    sum_, squares = _total(F.col("codes")), _total(F.transform("codes", lambda x: x * x))
    spread = n * squares - sum_ * sum_
    serial = (n * _total(F.zip_with("codes", following, lambda x, y: x * y)) - sum_ * sum_) / F.nullif(spread, F.lit(0.0))

    # Chernoff's bound on as many changes where each neighbour changes with the chance of ordinary names.
    rate = F.least(changes / places, F.lit(1.0))
    part = lambda share, usual: F.when(share > 0, share * F.log2(share / usual)).otherwise(0.0)
    bits = places * (part(rate, ORDINARY_CHANGES) + part(1 - rate, 1 - ORDINARY_CHANGES))
    return (
        strings.withColumn("symbols", _by_encoding(1))
        .withColumn("digits", _by_encoding(2))
        .withColumn("plain", F.regexp_replace("found", "[^0-9A-Za-z]", ""))
        .withColumn("codes", codes)
        .withColumn(
            "random",
            (uneven <= MOST_DEVIATION)
            & (F.abs(runs) <= MOST_DEVIATION)
            & (F.abs(F.coalesce(serial, F.lit(1.0)) + 1 / (n - 1)) * F.sqrt(n) <= MOST_DEVIATION),
        )
        .withColumn("surprise", F.when(rate > ORDINARY_CHANGES, F.floor(4 * bits)).otherwise(0).cast("int"))
        .drop("digits", "plain", "codes")
    )


def _least_surprise(strings: DataFrame, rate: float) -> DataFrame:
    """Surprise from which on at most ``rate`` of the strings are expected to be ordinary, by encoding and length.

    The step-up procedure of Benjamini and Hochberg on counts of equal chances.
    """
    group = Window.partitionBy("symbols", "octave")
    counts = strings.groupBy("symbols", "octave", "surprise").agg(
        F.count("*").alias("n"), F.count_if("random").alias("n_random")
    )
    ranked = counts.withColumn("all", F.sum("n").over(group)).withColumn(
        "as_much", F.sum("n_random").over(group.orderBy(F.desc("surprise")))
    )
    enough = F.pow(F.lit(2.0), -F.col("surprise") / 4) * F.col("all") <= rate * F.col("as_much")
    return ranked.where(enough).groupBy("symbols", "octave").agg(F.min("surprise").alias("least"))


def _matches(pattern: str, kind: int) -> Column:
    """Matches of a pattern in ``text``: their kind, the text between them, and the match; NULL without any."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.when(F.size(found) > 0, F.split("text", pattern, -1))
    rows = F.arrays_zip(between.alias("before"), found.alias("found"))
    return F.transform(rows, lambda x: F.struct(F.lit(kind).alias("kind"), F.length(x["before"]).alias("gap"), x["found"]))


def _places(docs: DataFrame) -> DataFrame:
    """Strings of all kinds with their places (doc, doc_id, kind, start, end, found).

    Candidates for random strings are left out where they overlap another kind.
    Every text has at least one row; those without a kind are no secrets.
    """
    patterns = [ASSIGNMENT, ACCESS_KEY, HEXADECIMAL, CANDIDATE]
    matches = F.flatten(F.array_compact(F.array(*(_matches(p, kind) for kind, p in enumerate(patterns)))))
    found = (
        docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .select(F.monotonically_increasing_id().alias("doc"), "doc_id", matches.alias("matches"))
        .select("doc", "doc_id", F.posexplode_outer("matches").alias("place", "match"))
        .select("doc", "doc_id", "place", "match.*")
        .repartition("doc")
    )
    end = F.sum(F.col("gap") + F.coalesce(F.length("found"), F.lit(0)))
    found = found.withColumn("end", end.over(Window.partitionBy("doc", "kind").orderBy("place")).cast("long"))
    found = found.withColumn("start", F.col("end") - F.length("found")).where("found is not null or place is null")
    # A short value is no secret, but its row stays: it may be the only one of its text.
    short = (F.col("kind") == KINDS.index("assign")) & (F.length(F.regexp_extract("found", ASSIGNMENT, 2)) < LEAST_VALUE)
    found = found.withColumn("kind", F.when(~short, F.col("kind")))

    known = F.col("kind") != KINDS.index("random")
    in_text = Window.partitionBy("doc").orderBy("start", "kind")
    before = F.max(F.when(known, F.col("end"))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(known, F.col("start"))).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    found = found.withColumn("free", free)
    return found.where(F.col("kind").isNull() | known | F.col("free")).select("doc", "doc_id", "kind", "start", "end", "found")


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Where each text holds secrets.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row for
    each of its rows: doc_id and ``secrets``, an array of (start, kind, end) in
    that order; ``kind`` is a place in :data:`KINDS`. Places count code points
    from 0, and ``end`` is the first one after the secret. Random strings are
    only looked for outside the other kinds, which may overlap each other. At
    most ``rate`` of the random strings are expected to be ordinary names.

    A NULL or empty text has no secrets. Repeated rows and rows without doc_id
    are searched like all others. An empty table gives an empty result.
    """
    octave = F.floor(F.log2(F.length("found")))
    places = stored(_places(docs))
    candidate = F.col("kind") == KINDS.index("random")
    strings = stored(tested(places.where(candidate)).withColumn("octave", octave).drop("found"))
    random = strings.where("random").join(_least_surprise(strings, rate), ["symbols", "octave"]).where("surprise >= least")
    columns = ["doc", "doc_id", "kind", "start", "end"]
    kept = places.where(F.col("kind").isNull() | ~candidate).select(columns).union(random.select(columns))
    # A text with candidates only keeps its row.
    kept = kept.union(strings.select("doc", "doc_id", F.lit(None), F.lit(None), F.lit(None)))
    secret = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end"))
    return kept.groupBy("doc").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(secret)).alias("secrets")).drop("doc")


def _digest(secrets: Column) -> Column:
    """Secrets as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def secrets_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of those with a telling form, a digest of their places, and all places."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    known = F.filter("secrets", lambda x: x["kind"] != KINDS.index("random"))
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = (
        (F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
        for kind, name in enumerate(KINDS)
    )
    return found.select("doc_id", *counts, F.sha2(_digest(known), 256).alias("base_sha256"), _digest(F.col("secrets")).alias("spans"))
