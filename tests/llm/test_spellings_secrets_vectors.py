"""Spelling variants, secrets and whitening against brute force. All keys and words are made up for these tests."""

import math
import random
import re
import string

import numpy as np
import pytest

from cartwise.llm import secret_scan, spelling_variants, whitening

TEXTS = "doc_id long, text string, kind string, start string"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_usual_spellings(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.choice([1, 2, 11, 12, 130, 1500]) for _ in range(250)}
    words |= {"aaaaaaaa": 5, "aaaaaaa": 50, "übermäßigkeit": 3, "übermässigkeit": 40, "übermäßigkeiten": 2, "x" * 300: 7, "x" * 301: 70}
    got = {row["word"]: row for row in spelling_variants.group_spellings(spark.createDataFrame(words.items(), "word string, n long")).collect()}
    assert len(got) == len(words)
    forms = {}
    for word, n in words.items():
        near = [x for x in words if one_edit_apart(word, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best is not None and words[best] >= 10 * n else None
        assert (got[word]["n"], got[word]["n_near"], got[word]["form"]) == (n, len(near), forms[word])
        assert got[word]["form_n"] == words.get(forms[word])
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word]["root"] == root


def test_words_of_odd_texts(spark):
    rows = [(1, "Ästhetik ÄSTHETIK, Straßenbahn's x12straßenbahn", "a", "b"), (1, "ästhetik", "", ""), (None, "Straßenbahn", "", "")]
    docs = spark.createDataFrame(rows + [(2, None, "", ""), (3, "", "", "")], TEXTS)
    counts = spelling_variants.word_counts(spelling_variants.long_words(docs)).collect()
    assert {row["word"]: row["n"] for row in counts} == {"Ästhetik": 2, "straßenbahn": 3}
    empty = spelling_variants.word_counts(spelling_variants.long_words(docs.limit(0)))
    assert spelling_variants.group_spellings(empty).count() == 0


def key(rng: random.Random, n: int) -> str:
    return "".join(rng.choices(string.ascii_letters + string.digits, k=n))


def test_secrets_with_a_telling_form(spark):
    texts = [
        'password = "aB3/aB3/aB3/aB3" and Token:short',
        "token=secret: abcdefabcdefgh",  # the short value takes the second name with it
        "é😀 API_KEY='x.y-z_1234567' AKIAAKIAABCDEFGHIJ AKIA123",
        "0123456789abcdef" * 2000 + " 0123456789abcde",
        "", None, "password=", "secret=" + "a1" * 20, "secret=" + "a1" * 20,
    ]
    docs = spark.createDataFrame([(k % 8, text, "", "") for k, text in enumerate(texts)], TEXTS)
    got = sorted((row["doc_id"], [tuple(x) for x in row["secrets"]]) for row in secret_scan.find_secrets(docs).collect())
    want = []
    for k, text in enumerate(texts):
        found = [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGNMENT, text or "", re.A) if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        want.append((k % 8, sorted(found)))
    assert got == sorted(want)
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_random_strings_are_told_from_names(spark):
    rng = random.Random(8)
    words = ["get", "user", "Name", "File", "index", "Of", "report", "final", "path", "Value", "some", "data"]
    names = ["_".join(rng.choices(words, k=6)) + str(rng.randint(1, 2030)) for _ in range(400)]
    names += ["".join(rng.choices(words, k=8)) for _ in range(400)] + ["Donaudampfschifffahrtsgesellschaft" * 2]
    keys = [key(rng, 48) for _ in range(200)]
    docs = [(k, f"see {x}.", "", "") for k, x in enumerate(keys + names)]
    found = {row["doc_id"]: row["secrets"] for row in secret_scan.find_secrets(spark.createDataFrame(docs, TEXTS)).collect()}
    hits = {k for k, secrets in found.items() if secrets}
    assert len(found) == len(docs)
    assert sum(k < len(keys) for k in hits) > 0.7 * len(keys)
    assert sum(k >= len(keys) for k in hits) <= 0.02 * len(hits)
    assert all(tuple(found[k][0]) == (4, 3, 4 + len(keys[k])) for k in hits if k < len(keys))


@pytest.mark.parametrize("name", ["even", "graded", "equal", "flat", "one"])
def test_singular_values_and_directions(name):
    rng = np.random.default_rng(2)
    turned = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    rows = {
        "even": rng.normal(size=(300, 40)),
        "graded": rng.normal(size=(300, 8)) * 10.0 ** -np.arange(8),
        "equal": np.linalg.qr(rng.normal(size=(90, 12)))[0] @ np.diag([5, 5, 5, 3, 3, 2, 2, 1, 1, 1, 1, 1]) @ turned,
        "flat": rng.normal(size=(50, 3)) @ rng.normal(size=(3, 9)),
        "one": rng.normal(size=(50, 1)),
    }[name]
    found, squares = whitening.main_directions(np.linalg.qr(rows, mode="r"), rows.shape[1])
    want = np.linalg.svd(rows, compute_uv=False)
    real = want > 1e-12 * want[0]
    assert np.allclose(np.sqrt(squares)[real], want[real], rtol=1e-12)
    assert np.allclose(found @ found.T, np.eye(len(found)), atol=1e-10)
    assert np.allclose(rows.T @ (rows @ found.T), found.T * squares, atol=1e-10 * squares[0])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [[float(x) for x in row] for row in rng.normal(size=(500, 6)) * [9, 5, 3, 2, 1, 1]]
    odd = [None, [1.0, None], [math.nan] * 6, [math.inf] * 6, rows[0], rows[0], [2.0, 3.0]]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>").repartition(40)
    usable = whitening.usable_vectors(table)
    assert {row["vec_id"] for row in usable.select("vec_id").collect()} == {*range(500), 504, 505, 506}
    vectors = usable.select("vec_id", whitening.in_steps().alias("x"))
    distinct = vectors.select("x").distinct()
    model = whitening.fit_whitening(distinct, 3)
    whole = np.floor(np.array(rows + [rows[0], rows[0], [2.0, 3.0, 0, 0, 0, 0]]) * 256)
    fitted = np.unique(whole, axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (whole - fitted.mean(axis=0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = np.array([row["whitened"] for row in whitening.whiten(vectors, model).orderBy("vec_id").collect()])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.isclose(model.total_variance, values.sum()) and model.n == len(fitted) == 501
    assert whitening.identity_error(distinct, model) < 1e-10


def test_vectors_that_do_not_vary(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, x array<long>")
    for vectors in (table, table.limit(0)):
        model = whitening.fit_whitening(vectors.select("x").distinct(), 4)
        assert len(model.variances) == 0 and whitening.identity_error(vectors, model) == 0
        assert [row["whitened"] for row in whitening.whiten(vectors, model).collect()] == [[]] * vectors.count()
