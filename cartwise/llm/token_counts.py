"""Count the tokens of texts without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import text_arrays as ta

#: Bytes of text given to the tokenizer at once.
BATCH_BYTES = 256 << 10
#: Texts with more characters than this are encoded in pieces.
PIECE_CHARS = 64 << 10

#: A split between a visible character and a space. A byte-level vocabulary splits
#: texts into words with at most their leading space first, so no token spans it.
SAFE_BOUNDARY = re.compile(r"[^\s](?=[ \n])")


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(text: str, most: int = PIECE_CHARS) -> Iterator[str]:
    """Parts of a text that together have as many tokens as the whole."""
    start = 0
    while len(text) - start > most:
        cut = SAFE_BOUNDARY.search(text, start + most)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Number of tokens of each text under a byte-level vocabulary file (.json).

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    No begin or end tokens are added and nothing is cut or padded. The file's
    special strings inside a text count as the library reads them by default,
    as one token. A NULL text counts as empty, with 0 tokens. Rows are counted
    one by one, so repeated rows and NULL doc_ids stay as they are.
    """

    def count(batches):
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            texts = batch["text"]
            _, offsets = ta.utf8(texts)
            counts = np.zeros(len(texts), np.int64)
            for a, b in ta.slices(offsets, BATCH_BYTES):
                parts = [(k, part) for k in range(a, b) for part in pieces(texts[k].as_py() or "")]
                encoded = tokenizer.encode_batch_fast([part for _, part in parts], add_special_tokens=False)
                np.add.at(counts, [k for k, _ in parts], [len(x) for x in encoded])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def token_counts_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
