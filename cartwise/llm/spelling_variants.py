"""Group the spellings of words that differ by one edit.

All words form a trie, stored as a table of edges: a node is a prefix, and an
edge leads on by a character and the three that follow it. For every word a
frontier of states walks through the trie: a state has the spelling looked for,
with one edit made, and the position reached. One join with the edges takes all
states four characters further, and a state that reaches the end of a word has
found a neighbour.

A walk that may edit early would branch at the top of the trie, where nearly
every letter has an edge. Words are therefore stored forwards and backwards,
and an edit is tried in the second half of either reading only. There a node has
few edges, no node is shared by very many words, and the way along the unedited
first half needs no join at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.tables import stored

#: Closes every word in the trie; letters only are part of a word.
END = "."

#: Characters that one edge covers after its first.
AHEAD = 3

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(start: Column | int, length: Column | int) -> Column:
    """Part of the path from ``start``, counted from 0."""
    return F.substring("path", F.lit(start) + 1, F.lit(length))


def _edge(skipped: Column | int = 1) -> Column:
    """Number of the edge from ``at``: the node there and what follows the edge's first character.

    With ``skipped`` 0 the character is still to be put in. Spellings found are
    looked up in full at the end, so a clash of numbers does no harm.
    """
    return F.xxhash64("backwards", _part(0, F.col("at")), _part(F.col("at") + skipped, AHEAD))


def _edited(readings: DataFrame, edges: DataFrame) -> DataFrame:
    """States that have just made their edit and walked past it.

    A character is replaced by a larger one or put in, never removed: the other
    word of the pair finds the rest.
    """
    own = _part(F.col("at"), 1)
    states = (
        readings.withColumn("at", F.explode(F.sequence("half", F.length("path") - 1)))
        .withColumn("replaced", F.explode(F.array(F.lit(0), F.lit(1))))
        .select("backwards", "n", "path", "at", "replaced", _edge(F.col("replaced")).alias("edge"))
    )
    return (
        states.join(edges, "edge")
        .where(F.col("char") != END)
        .where(F.when(F.col("replaced") == 1, (own != END) & (F.col("char") > own)).otherwise(F.col("char") != own))
        .select(
            "backwards",
            F.col("path").alias("word"),
            "n",
            F.concat(_part(0, F.col("at")), "char", F.expr("substring(path, at + 1 + replaced)")).alias("path"),
            (F.col("at") + 1 + AHEAD).alias("at"),
        )
    )


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced character.

    ``words`` has word (distinct, neither NULL nor empty, without full stops)
    and n. Returns word, n, near and near_n, each pair in both directions.
    """
    backwards, length = F.col("backwards"), F.length("word")
    readings = words.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "backwards",
        "n",
        F.concat(F.when(backwards, F.reverse("word")).otherwise(F.col("word")), F.lit(END)).alias("path"),
        # Together the later halves of both readings cover every place of the word.
        F.when(backwards, length - F.floor(length / 2)).otherwise(F.floor(length / 2)).cast("int").alias("half"),
    )
    edges = stored(
        readings.withColumn("at", F.explode(F.sequence("half", F.length("path") - 1)))
        .select(_edge().alias("edge"), _part(F.col("at"), 1).alias("char"))
        .distinct()
    )
    states = stored(_edited(readings, edges))
    found = [states.where(F.col("at") >= F.length("path"))]
    states = states.where(F.col("at") < F.length("path"))
    while not states.isEmpty():
        step = states.select("*", _edge().alias("edge"), _part(F.col("at"), 1).alias("char"))
        moved = step.join(edges, ["edge", "char"])
        moved = stored(moved.select("backwards", "word", "n", "path", (F.col("at") + 1 + AHEAD).alias("at")))
        found.append(moved.where(F.col("at") >= F.length("path")))
        states = moved.where(F.col("at") < F.length("path"))

    def spelled(path: str) -> Column:
        letters = F.rtrim(F.col(path), F.lit(END))
        return F.when(backwards, F.reverse(letters)).otherwise(letters)

    pairs = reduce(DataFrame.union, found).select(spelled("word").alias("word"), "n", spelled("path").alias("near"))
    pairs = pairs.distinct().join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from every word (word, form), at twice the distance in each step.

    Forms are more frequent than their words by a factor, so ways are short and
    have no circles.
    """
    roots, open_ends = forms.select("word", F.col("form").alias("root")), True
    while open_ends:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", "root", "further"))
        open_ends = not roots.where("further is not null").isEmpty()
        roots = roots.select("word", F.coalesce("further", "root").alias("root"))
    return roots


def group_spellings(words: DataFrame, factor: int = 10) -> DataFrame:
    """The usual spelling of every word.

    ``words`` has word and n, how often it occurs; each word once, made of
    letters. A word's ``form`` is the most frequent word one edit away (of equal
    ones the first in code-point order) if it is at least ``factor`` times as
    frequent, else NULL. ``root`` is the form's form and so on, the word itself
    where it has none. Returns word, form, root, n, n_near (words one edit away)
    and form_n. An empty table gives an empty result.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")))
    best = (
        neighbours(words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    )
    usual = F.col("form_n") >= factor * F.col("n")
    known = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("form")).alias("form"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        )
    )
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def long_words(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """Words of the texts (doc_id, word): whole runs of Latin letters, A-Z in lower case.

    ``docs`` needs doc_id and text; a NULL text has no words. Runs of fewer than
    ``least_length`` letters are left out.
    """
    letters = F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}")
    word = F.col("word")
    found = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), letters, F.lit(0))).alias("word"))
    return found.withColumn("word", F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER)))


def word_counts(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """How often each word occurs (word, n), without short and rare words."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)
