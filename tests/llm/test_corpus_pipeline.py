"""The corpus pipeline on documents made up for this test."""

import random

import corpus_pipeline


def test_rows_with_repeated_or_missing_ids_are_kept_apart(spark, scratch):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcde", k=rng.randint(2, 8))) for _ in range(150))
    repeated, two_texts, unnamed = text(), [text(), text()], [text(), text()]
    rows = [(k, text()) for k in range(100, 150)]
    rows += [(1, repeated)] * 3 + [(2, x) for x in two_texts] + [(None, x) for x in unnamed]
    rows += [(None, "too short")]
    docs = spark.createDataFrame([(k, x, "en", "s", len(x)) for k, x in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, text())], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == [*docs.columns, "copies"]
    wanted = {(k, x) for k, x in rows if x != "too short"}
    assert sorted(((row["doc_id"], row["text"]) for row in got.collect()), key=str) == sorted(wanted, key=str)


def made_up_documents(spark, texts):
    """Documents with repeated and missing ids, and columns named like those of the stages."""
    rows = [(k % 7 or None, text, "en", "s", len(text or ""), f"r{k}", -1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, copies int")


def test_every_stage_keeps_rows_and_columns_apart(spark, scratch):
    rng = random.Random(6)
    text = lambda n=60: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(n))
    passage, shared = text(30), text(120)
    texts = [text() for _ in range(40)] + [None, "", "short", f"{text()} {passage} {text()}", shared, shared, f"{text()} {shared}"]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = made_up_documents(spark, texts)
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name, stage in stages.items():
        got = stage(spark, docs, scratch)
        assert sorted(got.columns) == sorted(docs.columns) and (name == "source mix" or got.columns == docs.columns)
        kept[name] = {int(row["row"][1:]): row for row in got.collect()}
        assert got.count() == len(kept[name])
        assert stage(spark, docs.limit(0), scratch).count() == 0
    everything = set(range(len(texts)))
    assert everything - kept["quality rules"].keys() == {40, 41, 42}
    assert everything - kept["near duplicates"].keys() == {45}
    assert kept["repeated strings"].keys() == everything
    changed = {k for k, row in kept["repeated strings"].items() if row["text"] != (texts[k] or "")}
    assert changed == {44, 45, 46} and kept["repeated strings"][44]["text"] == ""
    assert everything - kept["benchmark passages"].keys() == {43}
    assert all(row["copies"] >= 1 for row in kept["source mix"].values())


def test_repeated_passages_of_fifty_words_are_cut(spark, scratch):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(4, 6))) for _ in range(n))
    passage, starts, ends = text(50), [f"{text(80)} {k}" for k in range(4)], [f"{k} {text(80)}" for k in range(4)]
    assert len(passage) < 320
    docs = made_up_documents(spark, [f"{a}\n{passage}\n{b}" for a, b in zip(starts, ends)] + [text(200)])
    got = {row["row"]: row["text"] for row in corpus_pipeline.cut_repeated_strings(spark, docs, scratch).collect()}
    assert [got[f"r{k}"] for k in range(4)] == [a + b for a, b in zip(starts, ends)]
    assert len(got["r4"].split()) == 200


def test_rows_keep_their_number_however_they_are_read(spark, scratch):
    docs = made_up_documents(spark, ["same text"] * 50).repartition(5)
    docs.write.parquet(f"{scratch}/documents.parquet")
    read = spark.read.parquet(f"{scratch}/documents.parquet")
    for source in (read, docs):
        rows = corpus_pipeline._numbered(source)
        assert rows.columns == [*docs.columns, corpus_pipeline.ROW]
        numbers = {row["row"]: row[corpus_pipeline.ROW] for row in rows.collect()}
        assert len(set(numbers.values())) == 50
        again = rows.repartition(3).select("row", corpus_pipeline.ROW).where("row != 'r1'").collect()
        assert all(numbers[name] == number for name, number in again)
