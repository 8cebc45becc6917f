"""Find the hashes that texts in different parts of a corpus share.

Texts are dealt into blocks of a few megabytes. Each block sends its distinct
hashes, packed into binary columns, to the task that owns their range of
values; that task sees every block's hashes of the range and answers each
block with those it should know about. A hash that a third of all texts hold
reaches its owner once a block, so no key is hot, and no row per word is made.

The same exchange of texts serves every pass over them: Spark reuses it, so a
text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.session import shuffle_partitions

#: Bytes of text in a block.
BLOCK_BYTES = 4 << 20
#: Hashes that the owner of a range holds at once, if every text byte gave a fifth of one.
RANGE_BYTES = 8 << 20

SENT = "range int, block int, keys binary, marks binary"
ANSWER = "block int, keys binary, marks binary"


@dataclass
class TextBlocks:
    """Texts dealt by block: ``frame`` has columns block, doc_id, text and those carried along."""

    frame: DataFrame
    count: int
    range_bits: int

    def block_of(self, together: Column) -> Column:
        """Block of the texts with a value of ``together``."""
        return block_of(F.xxhash64(together), self.count)

    def dealt(self, other: DataFrame) -> DataFrame:
        """Another table with a block column, dealt like the texts."""
        return other.repartition(self.count, "block")


def block_of(place: Column, count: int) -> Column:
    return F.pmod(place, F.lit(count)).cast("int")


def text_blocks(
    docs: DataFrame, size: int | None = None, together: Column | None = None, carried: Sequence[str] = ()
) -> TextBlocks:
    """Deal ``docs`` (doc_id, text) into blocks of a few megabytes.

    ``size`` is their total size in bytes if it is known, and rows with one
    value of ``together`` share a block. Columns in ``carried`` stay with their text.

    There are at least as many blocks as shuffle partitions, so that Spark joins
    the texts with what it learns about them without dealing them again.
    """
    text = F.col("text").cast("string")
    if size is None:
        size = docs.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    count = max(shuffle_partitions(docs.sparkSession), -(-size // BLOCK_BYTES))
    place = F.xxhash64("doc_id", F.length(text)) if together is None else F.xxhash64(together)
    block = block_of(place, count).alias("block")
    frame = docs.select(block, F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *carried)
    frame = frame.repartition(count, "block")
    return TextBlocks(frame, count, max(0, int(size // RANGE_BYTES).bit_length()))


def in_order(texts: pa.Table) -> pa.Table:
    """A block's texts in an order that does not depend on how they arrived."""
    return texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def short(keys: np.ndarray, range_bits: int) -> np.ndarray:
    """Keep as many leading bits as 4 bytes hold within a range."""
    return keys >> np.uint64(32 - range_bits)


def send(block: int, keys: np.ndarray, marks: np.ndarray, range_bits: int, width: int = 8) -> pa.Table:
    """Rows that carry sorted ``keys`` and their ``marks`` to the owners of their ranges.

    With ``width`` 4 the keys are those of :func:`short`.
    """
    top = np.uint64((64 if width == 8 else 32 + range_bits) - range_bits)
    owners = (keys >> top).astype(np.int64) if range_bits else np.zeros(len(keys), np.int64)
    edges = np.flatnonzero(np.diff(owners, prepend=-1))
    sent = keys.astype(np.uint32) if width == 4 else keys
    parts = list(zip(edges, [*edges[1:], len(keys)]))
    return pa.table(
        {
            "range": pa.array([int(owners[a]) for a, _ in parts], pa.int32()),
            "block": pa.array([block] * len(parts), pa.int32()),
            "keys": pa.array([sent[a:b].tobytes() for a, b in parts], pa.binary()),
            "marks": pa.array([marks[a:b].tobytes() for a, b in parts], pa.binary()),
        }
    )


def joined(column, dtype) -> np.ndarray:
    """The arrays packed in a binary column, one after the other."""
    return np.frombuffer(b"".join(x.as_buffer() for x in column), dtype=dtype)


def answer(sent: DataFrame, judge: Callable, blocks: TextBlocks, mark_type, width: int = 8) -> DataFrame:
    """What each block learns about the hashes it sent.

    ``judge(keys, marks, first)`` gets a range's hashes sorted, with the marks
    that blocks gave them and the start of each run of equal hashes; it returns
    which entries to report back and a mark for each of those.
    """
    range_bits, key_type = blocks.range_bits, np.uint64 if width == 8 else np.uint32

    def owner(rows: pa.Table) -> pa.Table:
        keys, marks = joined(rows["keys"], key_type), joined(rows["marks"], mark_type)
        sizes = [len(x.as_buffer()) // key_type().itemsize for x in rows["keys"]]
        senders = np.repeat(np.arange(rows.num_rows), sizes)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]]) if len(keys) else np.zeros(0, int)
        told, said = judge(keys[order], marks[order], first)
        to = senders[order][told]
        by = np.argsort(to, kind="stable")
        edges = np.searchsorted(to[by], np.arange(rows.num_rows + 1))
        back = keys[order][told][by].astype(np.uint64)
        if width == 4:
            back |= np.uint64(rows["range"][0].as_py()) << np.uint64(32)
        said = said[by]
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        block = rows["block"].to_pylist()
        return pa.table(
            {
                "block": pa.array([block[k] for k, _, _ in parts], pa.int32()),
                "keys": pa.array([back[a:b].tobytes() for _, a, b in parts], pa.binary()),
                "marks": pa.array([said[a:b].tobytes() for _, a, b in parts], pa.binary()),
            }
        )

    ranges = max(1, 1 << range_bits)
    return blocks.dealt(sent.repartition(ranges, "range").groupBy("range").applyInArrow(owner, ANSWER))


def known(rows: pa.Table, mark_type) -> tuple[np.ndarray, np.ndarray]:
    """A block's answers as sorted hashes and their marks."""
    keys, marks = joined(rows["keys"], np.uint64), joined(rows["marks"], mark_type)
    order = np.argsort(keys)
    return keys[order], marks[order]


def find(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in the sorted array ``among``, and where."""
    if not len(among):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return among[at] == keys, at


def totals(keys: np.ndarray, marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the marks of all equal hashes, for every entry."""
    if not len(keys):
        return np.zeros(0, np.int64)
    sums = np.add.reduceat(marks.astype(np.int64), first)
    return np.repeat(sums, np.diff(np.r_[first, len(keys)]))


def group_marks(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, with 2 for those that several owners hold and 1 for the rest."""
    if not len(keys):
        return keys, np.zeros(0, np.uint8)
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
    return keys[first], np.where(several, 2, 1).astype(np.uint8)
