"""Join near-duplicate documents by the Jaccard similarity of their word n-grams.

Candidates come from prefixes of token combinations. Tokens are the distinct
n-grams of a document, ordered from rare to frequent over the whole corpus. Two
documents as similar as asked must share tokens early in that order. A rare
token is indexed alone. Frequent tokens are dealt into classes, and pairs of
tokens of one class are indexed; the prefix is longer by one token a class to
make up for the single tokens that no longer count. Every candidate is then
verified on the whole sets.

Groups of copies are never expanded into all pairs. Documents with one set are
one class. Within an index entry every class is compared with the entry's most
typical class alone, the one whose tokens are the most frequent: the text that
the others were copied from, if it is there. What that links is one component.

Classes that stay apart from it can still be like each other, but only if they
differ from the typical class in the same way. So they are indexed once more, by
the tokens in which they differ from it, rare ones first. Copies that were each
changed in their own way share next to none of those, however many there are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import shared_keys as sk
from cartwise.llm import text_arrays as ta
from cartwise.llm.components import connected_components
from cartwise.llm.tables import stored
from cartwise.session import ensure_checkpoint_dir

#: Tokens in 2 to the power of this many documents, or more, are indexed in pairs.
FREQUENT = 7

#: 64-bit words in the bitmap of a set. Larger sets fill it up; then it rules out fewer pairs, never a wrong one.
BITMAP_WORDS = 32

SETS = (
    "row long, doc_id long, n_shingles long, class long, alone long, typical double, entries array<long>, "
    "bitmap array<long>, tokens binary"
)


def token_sets(texts: pa.Table, size: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct ``size``-word n-grams of each text, ASCII letters in lower case.

    A text with fewer words has one token, its whole sequence.
    """
    data, offsets = ta.utf8(texts["text"])
    words, owner = ta.word_hashes(ta.LOWER[data], offsets)
    grams, starts = ta.windows(words, owner, size)
    places = np.arange(texts.num_rows + 1)
    bounds = np.searchsorted(owner[starts], places)
    first = np.searchsorted(owner, places)
    sets = [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])]
    for k in np.flatnonzero((np.diff(bounds) == 0) & (np.diff(first) > 0)):
        part = words[first[k] : first[k + 1]]
        sets[k] = ta.mixed(ta.windows(part, np.zeros(len(part)), len(part))[0] + np.uint64(len(part)))
    return sets


def index_entries(tokens: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set; ``frequency`` is 0 for a token of one document only.

    Sets of similar size must agree on the number of classes, so each set takes
    that of its own size step and that of the next step up.
    """
    n = len(tokens)
    base = n - -(-percent * n // 100) + 1
    step = int(np.log(max(n, 1)) / np.log(100 / percent))
    classes = {s: max(1, int((100 / percent) ** s * (100 - percent) / 800)) for s in (step, step + 1)}
    longest = base + max(classes.values())
    if np.count_nonzero(frequency == 0) >= min(longest, n):
        return tokens[:0]
    order = np.lexsort((tokens, frequency))[:longest]
    tokens, frequency = tokens[order], frequency[order]
    found = [tokens[(frequency > 0) & (frequency < FREQUENT)]]
    for s, count in classes.items():
        often = np.sort(tokens[: base + count][frequency[: base + count] >= FREQUENT])
        of = often % np.uint64(count)
        for c in np.unique(of):
            members = often[of == c]
            a, b = np.triu_indices(len(members), 1)
            found.append(ta.mixed(members[a] * ta.MULTIPLIER + members[b] + np.uint64(s)))
    return np.unique(np.concatenate(found))


def token_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Bitmap with one bit set for each token; several tokens may share a bit."""
    bits = np.zeros(64 * BITMAP_WORDS, bool)
    bits[tokens % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def difference_prefix(typical: np.ndarray, own: np.ndarray, percent: int) -> tuple[int, bool, np.ndarray, np.ndarray]:
    """Compare a set with the typical one: shared tokens, whether alike, and two parts of a prefix of the difference.

    Sets i and j that are alike differ in at most r (n_i + n_j) tokens, with r = (1 - s) / (1 + s).
    Their differences d_i and d_j from the typical set, of p tokens, then share at least half of
    d_i + d_j - r (n_i + n_j), and d_j > r (n_j + p) if j is not alike to the typical set. That
    leaves (d_i - r (n_i - p)) / 2 shared tokens, and one of them is in the first part. A set j that is
    alike to the typical one has d_j >= |n_j - p|, which leaves (d_i - r (n_i + p)) / 2 and both parts.
    """
    known = np.isin(own, typical, assume_unique=True)
    lost = typical[~np.isin(typical, own, assume_unique=True)]
    difference = np.concatenate([own[~known], lost])
    n, p, d = len(own), len(typical), len(difference)
    both = n - (d - len(lost))
    alike = 100 * both >= percent * (n + p - both)
    least = [-(-(d * (100 + percent) - (100 - percent) * x) // (2 * (100 + percent))) for x in (n - p, n + p)]
    first, second = (d - max(1, x) + 1 for x in least)
    return both, alike, difference[:first], difference[first : first if alike else second]


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare set b of each pair with set a: distance, whether alike, and prefixes of the difference.

    Pairs are stored first, so that Spark knows how many there are and sends few
    of them to the tokens instead of dealing all tokens out. Sets named by a
    are few, as each is compared with many.
    """

    def compare(batches):
        for batch in batches:
            rows = []
            for one, two in zip(batch["one"], batch["two"]):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                both, alike, first, second = difference_prefix(one, two, percent)
                rows.append((1 - both / (len(one) + len(two) - both), alike, first.view(np.int64), second.view(np.int64)))
            distance, alike, first, second = zip(*rows) if rows else ((), (), (), ())
            longs = pa.list_(pa.int64())
            columns = [batch["a"], batch["b"], pa.array(distance, pa.float64()), pa.array(alike, pa.bool_())]
            columns += [pa.array(first, longs), pa.array(second, longs)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "distance", "alike", "first", "second"])

    pairs, tokens = stored(pairs), sets.select("row", "tokens")
    typical = stored(tokens.toDF("a", "one").join(pairs.select("a").distinct(), "a"))
    return (
        pairs.join(tokens.toDF("b", "two"), "b")
        .join(typical, "a")
        .select("a", "b", "one", "two")
        .mapInArrow(compare, "a long, b long, distance double, alike boolean, first array<long>, second array<long>")
    )


def near_duplicate_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by sets of ``size``-word n-grams at least ``percent`` % alike.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_shingles (the size of the set) and component_id, the smallest doc_id that
    can be reached over links, the document itself included.

    A NULL, empty or blank text has an empty set and is linked with nothing. A
    text of fewer words than ``size`` has its whole sequence as only token.
    Repeated rows are linked with each other. A row without doc_id takes part,
    and its component_id is the smallest doc_id of the others, or NULL. An
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = sk.text_blocks(docs)
    bits = blocks.range_bits

    def count_tokens(texts: pa.Table) -> pa.Table:
        sets = token_sets(texts, size)
        tokens, counts = np.unique(sk.short(np.concatenate(sets), bits), return_counts=True)
        return sk.send(texts["block"][0].as_py(), tokens, np.minimum(counts, 255).astype(np.uint8), bits, width=4)

    def shared(keys, marks, first):
        total = sk.totals(keys, marks, first)
        told = np.flatnonzero(total > 1)
        return told, np.log2(total[told]).astype(np.uint8)

    def index_sets(texts: pa.Table, answer: pa.Table) -> pa.Table:
        known, frequencies = sk.known(answer, np.uint8)
        sets = token_sets(texts, size)
        lengths = np.array([len(x) for x in sets], np.int64)
        every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        hit, at = sk.find(sk.short(every, bits), known)
        frequency = np.where(hit, frequencies[at] if len(known) else 0, 0)
        classes, alone, typical, entries, bitmaps, tokens, seen = [], [], [], [], [], [], set()
        for own, often in zip(sets, np.split(frequency, np.cumsum(lengths)[:-1])):
            name = int(ta.mixed(np.add.reduce(ta.mixed(own + np.uint64(1)), keepdims=True)).view(np.int64)[0])
            found = index_entries(own, often, percent) if len(own) and name not in seen else own[:0]
            classes.append(name if len(own) else None)
            alone.append(int(np.count_nonzero(often == 0)))
            typical.append(float(often.mean()) if len(own) else None)
            entries.append(found.view(np.int64) if len(found) else None)
            bitmaps.append(token_bitmap(own[often > 0]) if len(found) else None)
            tokens.append(own[np.lexsort((own, often))].tobytes() if len(found) else None)
            seen.add(name)
        first_row = texts["block"][0].as_py() << 32 if texts.num_rows else 0
        return pa.table(
            {
                "row": pa.array(first_row + np.arange(texts.num_rows), pa.int64()),
                "doc_id": texts["doc_id"],
                "n_shingles": lengths,
                "class": pa.array(classes, pa.int64()),
                "alone": pa.array(alone, pa.int64()),
                "typical": pa.array(typical, pa.float64()),
                "entries": pa.array(entries, pa.list_(pa.int64())),
                "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
                "tokens": pa.array(tokens, pa.binary()),
            }
        )

    counted = sk.answer(
        blocks.frame.groupBy("block").applyInArrow(count_tokens, sk.SENT), shared, blocks, np.uint8, width=4
    )
    sets = stored(blocks.frame.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(index_sets, SETS))
    # One row stands for each class. Only row numbers choose it, so the sets of a text with very many copies never meet.
    chosen = stored(sets.where("entries is not null").groupBy("class").agg(F.min("row").alias("row")))
    links = _class_links(sets, chosen.select("row"), percent)
    parts = chosen.join(connected_components(links).toDF("row", "component"), "row").select("class", "component")
    members = sets.select("doc_id", "n_shingles", "class").join(parts, "class", "left")
    alone = F.when(F.col("component").isNull(), F.col("class"))
    members = members.withColumn("component", F.when(F.col("n_shingles") > 0, F.struct("component", alone.alias("class"))))
    least = members.groupBy("component").agg(F.min("doc_id").alias("least"))
    return members.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _missing(bitmap: str, other: str) -> Column:
    """Bits of one bitmap that the other lacks: as many tokens, at least, are in the first set alone."""
    words = (F.bit_count(F.col(bitmap)[k].bitwiseAND(F.bitwise_not(F.col(other)[k]))) for k in range(BITMAP_WORDS))
    return reduce(Column.__add__, words)


def _can_be_alike(percent: int, u: Column | None = None, v: Column | None = None) -> Column:
    """Bound on the similarity of sets of n and m tokens, at least u and v of which the other set lacks.

    Left out, u and v are the columns of that name: tokens that no other document has.
    """
    n, m = F.col("n"), F.col("m")
    u, v = F.col("u") if u is None else u, F.col("v") if v is None else v
    return F.least(n - u, m - v) * 100 >= F.greatest(n + v, m + u) * percent


def _class_links(sets: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """Links between the chosen rows of ``sets`` that connect all which similar pairs connect."""
    classes = sets.join(chosen, "row").withColumn("class", F.col("row"))
    index = classes.select("class", F.struct("typical", "class").alias("typical"), F.explode("entries").alias("entry"))
    pivots = index.groupBy("entry").agg(F.max("typical")["class"].alias("pivot"), F.count("*").alias("held")).where("held > 1")
    pairs = index.join(pivots, "entry").where("class != pivot").select(F.col("pivot").alias("a"), F.col("class").alias("b"))
    compared = _verified(pairs.distinct(), sets, percent).checkpoint()
    links = compared.where("alike").select("a", "b")

    parts = connected_components(links).toDF("class", "component")
    family = compared.withColumnRenamed("b", "class").join(parts, "class", "left").withColumn("component", F.coalesce("component", "class"))
    marked = F.concat(
        F.transform("first", lambda x: F.struct(x.alias("token"), F.lit(True).alias("early"))),
        F.transform("second", lambda x: F.struct(x.alias("token"), F.lit(False).alias("early"))),
    )
    sizes = classes.select("class", F.col("n_shingles").alias("n"), F.col("alone").alias("u"))
    tokens = family.join(sizes, "class").select("a", "class", "n", "u", "distance", "alike", "component", F.inline(marked))
    other = tokens.select("a", "token", "class", "n", "u", "distance", "alike", "component", "early").toDF(
        "a", "token", "other", "m", "v", "other_distance", "other_alike", "other_component", "other_early"
    )
    # Distances keep the triangle inequality, so two sets are at least as far apart as their distances
    # from the typical class differ.
    apart = F.abs(F.col("distance") - F.col("other_distance"))
    pairs = (
        tokens.where("not alike")
        .join(other, ["a", "token"])
        .where("component != other_component and (other_alike or (early and other_early and class < other))")
        .where(_can_be_alike(percent))
        .where(apart <= 1 - percent / 100 + 1e-9)
        .select("class", "other")
        .distinct()
    )
    bitmaps = classes.select("class", "n_shingles", "alone", "bitmap")
    pairs = (
        pairs.join(bitmaps.toDF("class", "n", "u", "bitmap"), "class")
        .join(bitmaps.toDF("other", "m", "v", "other_bitmap"), "other")
        .where(
            _can_be_alike(
                percent,
                F.col("u") + _missing("bitmap", "other_bitmap"),
                F.col("v") + _missing("other_bitmap", "bitmap"),
            )
        )
    )
    more = _verified(pairs.select(F.col("class").alias("a"), F.col("other").alias("b")), sets, percent)
    return links.union(more.where("alike").select("a", "b"))


def near_duplicates_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on five-word shingles at a similarity of 0.8."""
    return near_duplicate_components(spark.read.parquet(f"{base_dir}/documents.parquet"))
