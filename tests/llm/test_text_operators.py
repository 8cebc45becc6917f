"""Corpus operators against brute force over small texts made up for these tests."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from cartwise.llm import ngram_join, phrase_index, quality_rules, source_mix, substring_dedup, suffix_dedup, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SCHEMA = "doc_id long, text string, lang string, source string, block string, entry string"


def made_up_texts() -> list[str | None]:
    """Fresh texts, exact and near copies, shared passages, periodic, short, empty and long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeÉü", k=rng.randint(1, 7))) for _ in range(400)]
    fresh = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared, texts = fresh(90), []
    for _ in range(25):
        texts.append(" ".join(fresh(rng.randint(5, 200))))
    for k in range(12):
        copy = texts[k].split(" ")
        copy[rng.randrange(len(copy))] = "Changed"
        texts += [texts[k], " ".join(copy), " ".join(fresh(30) + shared[k : 60 + k] + fresh(20))]
    return texts + ["ha " * 500, "ha " * 499, "", " \n\t", None, None, "one Two", "ONE two", "\x0b", " ".join(fresh(30_000))]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(k, text, "en", f"s{k % 3}" if k % 7 else None, "x", "y") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_copied_passages(docs, rows):
    first = {}
    words = {k: WORD.findall(text or "") for k, text, *_ in rows}
    for k, own in words.items():
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i : i + 13]), k)
    got = by_id(substring_dedup.remove_copied_passages(docs))
    assert len(got) == len(rows)
    for k, own in words.items():
        gone = [False] * len(own)
        for i in range(len(own) - 12):
            if first[tuple(own[i : i + 13])] < k:
                gone[i : i + 13] = [True] * 13
        assert got[k]["kept"] == " ".join(x for x, drop in zip(own, gone) if not drop)
        assert (got[k]["n_words"], got[k]["n_removed"]) == (len(own), sum(gone))


def test_repeated_strings(docs, rows):
    texts = {k: (text or "").encode() for k, text, *_ in rows}
    places = collections.Counter(x[i : i + 400] for x in texts.values() for i in range(len(x) - 399))
    got = by_id(suffix_dedup.remove_repeated_strings(docs))
    for k, x in texts.items():
        gone = bytearray(len(x))
        for i in range(len(x) - 399):
            if places[x[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        assert bytes(got[k]["kept"]) == bytes(a for a, drop in zip(x, gone) if not drop)
        assert got[k]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
    whole = by_id(suffix_dedup.remove_repeated_strings(docs, whole_characters=True))
    assert all(bytes(row["kept"]).decode() is not None for row in whole.values())


def test_texts_with_one_hash_are_told_apart_by_all_bytes():
    class Colliding(suffix_dedup.Suffixes):
        """All texts that end at the anchor have one hash."""

        def hashes(self, which, start, end):
            return np.where(end == self.at[which], np.uint64(0), super().hashes(which, start, end))

    rng = random.Random(9)
    left, right = rng.randbytes(100), rng.randbytes(250)
    other = left[:90] + bytes([left[90] ^ 1]) + left[91:]
    # equal for 250 bytes from the anchor on, so windows of 300 bytes have at least 50 on its left
    data = np.frombuffer(left + right + b"a" * 50 + other + right + b"b" * 50, np.uint8)
    places = [np.array(x) for x in ([0, 400], [100, 500], [400, 800])]
    assert suffix_dedup.repeated_windows(Colliding(data, *places, 0), np.array([1, 1]), 300) is None
    assert len(suffix_dedup.repeated_windows(suffix_dedup.Suffixes(data, *places, 0), np.array([1, 1]), 300)) == 0


def test_near_duplicates(docs, rows):
    sets = {}
    for k, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[k] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {k: k for k in sets}

    def find(k):
        return k if root[k] == k else find(root[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = by_id(ngram_join.near_duplicate_components(docs))
    assert {k: (row["n_shingles"], row["component_id"]) for k, row in got.items()} == {
        k: (len(sets[k]), find(k)) for k in sets
    }


def test_family_around_the_similarity_asked_for(spark):
    # Made-up texts: copies of one text with words replaced, most of them just similar enough or just not.
    draw = random.Random(5)
    base = [f"w{k}" for k in range(104)]
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(draw.randint(1, 5)):
            words[draw.choice((10, 30, 50, 70, 90)) + draw.randint(0, 1)] = f"new{draw.randint(0, 40)}"
        texts.append(words)
    sets = [{tuple(words[i : i + 5]) for i in range(100)} for words in texts]
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    got = {row["doc_id"]: row["component_id"] for row in ngram_join.near_duplicate_components(docs).collect()}
    assert len(set(component)) > 1
    assert got == dict(enumerate(component))


def test_benchmark_hits(spark, docs, rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(7, rows[0][1]), (10, rows[25][1].upper()), (None, "one two"), (3, None), (3, "...")]
    phrases = collections.defaultdict(set)
    for name, text in items:
        words = word.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[i : i + 10])].add("" if name is None else str(name))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(phrase_index.benchmark_matches(docs, benchmark))
    for k, text, *_ in rows:
        words, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(words) - size + 1):
                if (p := tuple(words[i : i + size])) in phrases:
                    hit |= set(range(i, i + size))
                    found |= phrases[p]
        assert (got[k]["n_words"], got[k]["n_hit"], got[k]["items"]) == (len(words), len(hit), sorted(found))


def test_a_word_put_in_is_a_near_match_only(spark):
    words = [f"w{k}" for k in range(10)]
    doc = spark.createDataFrame([(1, " ".join(words[:5] + ["new"] + words[5:]))], "doc_id long, text string")
    item = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    row = phrase_index.benchmark_matches(doc, item, slop=1).first()
    assert (row["n_hit"], row["items"], row["near_items"]) == (0, [], ["1"])


def test_token_counts(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = by_id(token_counts.token_counts(docs, path))
    for k, text, *_ in rows:
        assert got[k]["n_tokens"] == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert got[k]["n_bytes"] == len((text or "").encode())
    long = " a  b\n\n c<|endoftext|>d " * 20_000
    parts = list(token_counts.pieces(long))
    assert len(parts) > 3 and "".join(parts) == long
    assert sum(len(tokenizer.encode(x).ids) for x in parts) == len(tokenizer.encode(long).ids)


def test_source_mix(docs, rows):
    mix = source_mix.mix_sources(docs)
    got = by_id(mix)
    assert {k: row["size"] for k, row in got.items()} == {k: len(WORD.findall(text or "")) for k, text, *_ in rows}
    sources = {row["source"]: (row["source_size"], row["target"]) for row in got.values()}
    total = sum(size for size, _ in sources.values())
    assert sum(target for _, target in sources.values()) == pytest.approx(total)
    weights = dict(zip(sorted(sources, key=lambda s: (s is None, s)), (5, 2, 1, 5)))
    levels = {target / weights[s] for s, (size, target) in sources.items() if target < 3 * size - 1e-6}
    assert max(levels) == pytest.approx(min(levels))
    assert all(target <= 3 * size + 1e-6 for size, target in sources.values())
    assert by_id(mix) == got and max(row["copies"] for row in got.values()) <= 3


def test_quality_statistics(docs, rows):
    got = by_id(quality_rules.judge_quality(docs))
    for k, text, *_ in rows:
        words, seen = WORD.findall(text or ""), collections.Counter()
        seen.update(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(5)}
        assert (got[k]["n_words"], got[k]["n_repeat_words"]) == (len(words), len(repeated))
        assert got[k]["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_outliers_go_and_clean_texts_stay(spark):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choices("abcde", k=rng.randint(2, 8))) for _ in range(rng.randint(40, 300)))
    rows = [(k, text(), "en", "s") for k in range(200)]
    rows += [(k, text().replace(" ", "### "), "en", "s") for k in range(200, 220)]
    got = by_id(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {k for k, row in got.items() if not row["kept"]} == set(range(200, 220))


def test_documents_of_small_sources_are_judged_too(spark):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcde", k=rng.randint(2, 8))) for _ in range(rng.randint(40, 300)))
    place = lambda k: ("fr", None) if k % 20 == 0 else ("en", f"s{k % 20}")
    rows = [(k, text(), *place(k)) for k in range(200)]
    # text full of stray symbols, made up for this test
    rows += [(k, text().replace(" ", "### "), *place(k)) for k in range(200, 210)]
    got = by_id(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert len(got) == 210 and all(row["distance"] is not None for row in got.values())
    assert {k for k, row in got.items() if not row["kept"]} == set(range(200, 210))


def test_the_cut_follows_from_chi_square():
    beyond = lambda x, terms: math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(terms))
    assert beyond(quality_rules.MOST_DISTANCE, 2) == pytest.approx(0.001, rel=1e-3)
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if beyond(middle, 2) > 1 - quality_rules.CORE_SHARE else (low, middle)
    assert quality_rules.CORE_CORRECTION == pytest.approx(quality_rules.CORE_SHARE / (1 - beyond(low, 3)), rel=1e-3)


def test_texts_broken_up_by_symbols_go(spark):
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choices("abcde", k=rng.randint(2, 8))) for _ in range(rng.randint(100, 300)))
    broken = lambda: " ".join(word + " |" * (k % 2) for k, word in enumerate(text().split(" ")))
    # every other word is followed by a bar, made up for this test
    rows = [(k, text() if k < 200 else broken(), "en", "s") for k in range(210)]
    got = by_id(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {k for k, row in got.items() if not row["kept"]} == set(range(200, 210))
    assert max(got[k]["distance"] for k in range(200, 210)) < 60


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        substring_dedup.remove_copied_passages(none),
        suffix_dedup.remove_repeated_strings(none),
        ngram_join.near_duplicate_components(none),
        phrase_index.benchmark_matches(none, benchmark),
        source_mix.mix_sources(none),
        quality_rules.judge_quality(none),
    ):
        assert result.collect() == []


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(120))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    cut = [(row["doc_id"], row["n_removed"]) for row in substring_dedup.remove_copied_passages(docs).collect()]
    assert sorted(cut, key=str) == [(1, 0), (1, 0), (None, 120)]
    assert [row["n_removed"] for row in suffix_dedup.remove_repeated_strings(docs).collect()] == [len(text)] * 3
    assert [row["component_id"] for row in ngram_join.near_duplicate_components(docs).collect()] == [1, 1, 1]
