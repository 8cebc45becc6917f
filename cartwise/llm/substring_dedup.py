"""Remove passages that an earlier document already holds.

Every window of the minimum length is looked up in an index of all documents.
The index has two layers. The first is one seven-word anchor for each window;
windows whose anchor occurs in one document only cannot be copies and go no
further. The second is the whole window, with the smallest doc_id that holds it.
Words in any window that a smaller doc_id also holds are removed. Every copied
passage of the minimum length or more is made up of such windows, so none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import shared_keys as sk
from cartwise.llm import text_arrays as ta

NO_ID = np.iinfo(np.int64).max


def _ids(texts: pa.Table) -> np.ndarray:
    return pc.fill_null(texts["doc_id"], NO_ID).to_numpy()


def _anchors(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of half a window's words inside each window, and the window's first word."""
    half = size // 2 + 1
    grams, _ = ta.windows(words, np.zeros(len(words), np.int8), half)
    least = ta.sliding_min(grams, size - half + 1)
    if not len(least):
        return least, np.zeros(0, np.int64)
    at = np.flatnonzero(texts[: len(least)] == texts[size - 1 :])
    return ta.mixed(least[at]), at  # smallest hashes are all near zero, so they are spread out again


def remove_copied_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Drop each word inside a ``min_words``-word passage that a smaller doc_id also holds.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_words, n_removed and kept, the remaining words joined by one space.

    A NULL or empty text has no words and keeps an empty text. Passages are
    judged on the input: what is removed elsewhere still counts as a reference.
    Repeated rows of one doc_id do not remove each other. A NULL doc_id counts
    as the largest. An empty table gives an empty result.
    """
    blocks = sk.text_blocks(docs)
    bits = blocks.range_bits

    def index_anchors(texts: pa.Table) -> pa.Table:
        words, owner = ta.word_hashes(*ta.utf8(texts["text"]))
        anchors, at = _anchors(words, owner, min_words)
        new = np.r_[True, (anchors[1:] != anchors[:-1]) | (owner[at[1:]] != owner[at[:-1]])][: len(at)]
        keys, marks = sk.group_marks(sk.short(anchors[new], bits), _ids(texts)[owner[at[new]]])
        return sk.send(texts["block"][0].as_py(), keys, marks, bits, width=4)

    def in_several(keys, marks, first):
        told = np.flatnonzero(sk.totals(keys, marks, first) > 1)
        return told, np.zeros(len(told), np.uint8)

    def index_windows(texts: pa.Table, shared: pa.Table) -> pa.Table:
        if not texts.num_rows or not shared.num_rows:
            return sk.send(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), bits)
        words, owner = ta.word_hashes(*ta.utf8(texts["text"]))
        anchors, at = _anchors(words, owner, min_words)
        known, _ = sk.known(shared, np.uint8)
        hashes, starts = ta.windows(words, owner, min_words)
        hit, _ = sk.find(sk.short(anchors, bits), known)
        hashes, ids = hashes[hit], _ids(texts)[owner[starts[hit]]]
        order = np.argsort(hashes)
        hashes, ids = hashes[order], ids[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
        least = np.minimum.reduceat(ids, first) if len(first) else ids
        return sk.send(texts["block"][0].as_py(), hashes[first], least, bits)

    def held_earlier(keys, ids, first):
        if not len(keys):
            return np.zeros(0, np.int64), np.zeros(0, np.uint8)
        least = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.r_[first, len(keys)]))
        told = np.flatnonzero(ids > least)
        return told, np.zeros(len(told), np.uint8)

    def parse(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        known, _ = sk.known(earlier, np.uint8)
        ids = _ids(texts)
        data, offsets = ta.utf8(texts["text"])
        words, owner = ta.word_hashes(data, offsets)
        hashes, starts = ta.windows(words, owner, min_words)
        copied, _ = sk.find(hashes, known)
        # references inside this block
        order = np.argsort(hashes)
        runs, own = hashes[order], ids[owner[starts[order]]]
        first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]][: len(runs)])
        if len(first):
            least = np.repeat(np.minimum.reduceat(own, first), np.diff(np.r_[first, len(runs)]))
            copied[order[own > least]] = True
        drop = ta.covered(starts[copied], starts[copied] + min_words, len(words))
        removed = np.bincount(owner[drop], minlength=texts.num_rows)
        kept, counts, done = [], [], 0
        for a, b in ta.slices(offsets, 1 << 19):
            part = ta.Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            kept.append(ta.join_words(part, ~drop[done : done + len(part.starts)]))
            counts.append(part.counts)
            done += len(part.starts)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_words": np.concatenate([np.zeros(0, np.int64), *counts]),
                "n_removed": removed.astype(np.int64),
                "kept": pa.chunked_array(kept, pa.large_string()).cast(pa.string()),
            }
        )

    def by_block(left: DataFrame, right: DataFrame, function, schema: str) -> DataFrame:
        return left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(function, schema)

    anchors = blocks.frame.groupBy("block").applyInArrow(index_anchors, sk.SENT)
    shared = sk.answer(anchors, in_several, blocks, np.uint8, width=4)
    sent = by_block(blocks.frame, shared, index_windows, sk.SENT)
    earlier = sk.answer(sent, held_earlier, blocks, np.int64)
    return by_block(
        blocks.frame, earlier, parse, "doc_id long, n_words long, n_removed long, kept string"
    )


def copied_passages_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest of every document after earlier documents' 13-word passages are removed."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_copied_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
