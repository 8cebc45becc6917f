"""Remove long strings that occur more than once in a corpus.

A repeated string is found by sorting suffixes, but only those that can matter.
Every window of the minimum length has an anchor, the smallest hash of a short
string inside it; two equal windows have equal anchors in the same place. Texts
whose anchor occurs once in the corpus hold no repeat there and are left out.

The rest is sorted by anchor: the suffixes that start at the anchors, each
within the text that its windows span, go through a merge sort that compares
two suffixes by a binary search for their common length over polynomial prefix
hashes, so a comparison takes a logarithmic number of steps. Neighbours in that
order share the longest right-hand texts; windows are repeated where the text on
the left is the same as well. Matches are compared byte by byte, and all is
sorted again under other hashes should one be a collision.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import shared_keys as sk
from cartwise.llm import text_arrays as ta

SLICE_BYTES = 1 << 19

CONTEXTS = "range int, block int, contexts binary, text binary, runs binary"
SPANS = "block int, spans binary"


def anchor_bytes(size: int) -> int:
    """Length of the strings that anchor windows of ``size`` bytes."""
    return size // 2


class Suffixes:
    """Suffixes of short texts, comparable in a logarithmic number of steps.

    Each starts at ``at`` inside its text, which lies in ``data`` from ``left``
    to ``right``.
    """

    def __init__(self, data: np.ndarray, left: np.ndarray, at: np.ndarray, right: np.ndarray, seed: int):
        self.data, self.left, self.at, self.right = data, left, at, right
        longest = int((right - left).max()) + 1
        base = int(ta.MULTIPLIER) + 2 * seed
        powers, self.inverse = ta.powers(base, longest), ta.powers(pow(base, -1, 1 << 64), longest)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for a, b in ta.slices(np.r_[left, right[-1:]], SLICE_BYTES):
            part = slice(left[a], right[b - 1])
            place = np.arange(part.start, part.stop) - np.repeat(left[a:b], (right - left)[a:b])
            values = ta.BYTE_VALUES[data[part]] * powers[place]
            self.sums[part.start + 1 : part.stop + 1] = np.cumsum(values) + self.sums[part.start]
        self.steps = [1 << k for k in reversed(range(longest.bit_length()))]

    def hashes(self, which, start, end) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start - self.left[which]]

    def common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Length of the longest common start of two suffixes, for each pair."""
        a, b = self.at[one], self.at[two]
        most = np.minimum(self.right[one] - a, self.right[two] - b)
        length = np.zeros(len(one), np.int64)
        for step in self.steps:
            longer = np.minimum(length + step, most)
            same = (longer > length) & (
                self.hashes(one, a + length, a + longer) == self.hashes(two, b + length, b + longer)
            )
            length = np.where(same, longer, length)
        return length

    def before(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether each first suffix sorts before the second; equal ones sort by number."""
        length = self.common(one, two)
        a, b = self.at[one] + length, self.at[two] + length
        ended, other_ended = a == self.right[one], b == self.right[two]
        a, b = (self.data[np.minimum(x, len(self.data) - 1)] for x in (a, b))
        return np.where(ended | other_ended, np.where(ended & other_ended, one < two, ended), a < b)

    def order(self) -> np.ndarray:
        """The suffixes in order, by a merge sort whose merges run side by side."""
        order, place, width = np.arange(len(self.at)), np.arange(len(self.at)), 1
        while width < len(order):
            run = place // width
            low = np.minimum((run ^ 1) * width, len(order))
            start, high = low.copy(), np.minimum(low + width, len(order))
            while (open_ := low < high).any():
                middle = (low + high) // 2
                at = np.flatnonzero(open_)
                less = self.before(order[middle[at]], order[at])
                low[at] = np.where(less, middle[at] + 1, low[at])
                high[at] = np.where(less, high[at], middle[at])
            to = place - run * width + low - start + (run // 2) * 2 * width
            merged = np.empty_like(order)
            merged[to] = order
            order, width = merged, 2 * width
        return order

    def same_bytes(self, one: np.ndarray, two: np.ndarray, lengths: np.ndarray) -> bool:
        """Whether the texts at two lists of places are equal over the given lengths."""
        for a, b in ta.slices(np.r_[0, np.cumsum(lengths)], SLICE_BYTES):
            sizes = lengths[a:b]
            within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            if np.any(self.data[np.repeat(one[a:b], sizes) + within] != self.data[np.repeat(two[a:b], sizes) + within]):
                return False
        return True


def repeated_windows(suffixes: Suffixes, held: np.ndarray, size: int) -> np.ndarray | None:
    """Windows that occur more than once, as rows of suffix number, least and most bytes left of the anchor.

    ``held`` says how often each text occurs. None if two different texts had one hash.
    """
    order = suffixes.order()
    common = suffixes.common(order[:-1], order[1:])
    if not suffixes.same_bytes(suffixes.at[order[:-1]], suffixes.at[order[1:]], common):
        return None
    at, left, right = suffixes.at[order], suffixes.left[order], suffixes.right[order]
    found, since = [np.zeros((0, 3), np.int64)], np.full(len(order), -1)

    # what each suffix was last compared with, and over how many bytes left of the anchor
    compared, upto = np.full(len(order), -1), np.zeros(len(order), np.int64)

    def close(which: np.ndarray, last: int) -> None:
        found.append(np.stack([order[which], since[which], np.full(len(which), last)], axis=1))
        since[which] = -1

    for back in range(size - anchor_bytes(size) + 1):
        now = np.zeros(len(order), bool)
        here = np.flatnonzero((at - back >= left) & (at - back + size <= right))
        if not len(here):
            close(np.flatnonzero(since >= 0), back - 1)
            continue
        group = np.r_[0, np.cumsum(common < size - back)][here].astype(np.uint64)
        keys = ta.mixed(suffixes.hashes(order[here], at[here] - back, at[here]) + group * ta.MULTIPLIER)
        by = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.r_[True, keys[by][1:] != keys[by][:-1]])
        sizes = np.diff(np.r_[first, len(by)])
        several = np.repeat(np.add.reduceat(held[order[here[by]]], first) > 1, sizes)
        members, model = here[by][several], here[by[np.repeat(first, sizes)]][several]
        other = members != model
        one, two = members[other], model[other]
        done = np.where(compared[one] == two, upto[one], 0)
        if not suffixes.same_bytes(at[one] - back, at[two] - back, back - done):
            return None
        compared[one], upto[one] = two, back
        now[members] = True
        close(np.flatnonzero(~now & (since >= 0)), back - 1)
        since[now & (since < 0)] = back
    close(np.flatnonzero(since >= 0), size - anchor_bytes(size))
    return np.concatenate(found)


def anchored_runs(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: its hash, its place, and the first and last window."""
    runs, anchor = [], anchor_bytes(size)
    for a, b in ta.slices(offsets, SLICE_BYTES):
        part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if len(part) < size:
            continue
        hashes = ta.PrefixHash(part)
        places = np.arange(len(part) - anchor + 1)
        grams = ta.mixed(hashes.of(places, places + anchor))
        bits = np.uint64(int(len(part)).bit_length())
        least = ta.sliding_min(grams >> bits << bits | places.astype(np.uint64), size - anchor + 1)
        anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        # windows that stay inside one text
        inside = np.zeros(len(part) + 1, np.int8)
        long = np.flatnonzero(np.diff(bounds) >= size)
        inside[bounds[long]] += 1
        inside[bounds[long + 1] - size + 1] -= 1
        inside = np.cumsum(inside[: len(anchors)], dtype=np.int8) > 0
        new = np.r_[True, anchors[1:] != anchors[:-1]]
        new[bounds[:-1][bounds[:-1] < len(new)]] = True
        new[1:] |= inside[1:] != inside[:-1]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(new)] - 1
        first, last = first[inside[first]], last[inside[first]]
        # smallest hashes are all near zero, so they are spread out again
        runs.append((ta.mixed(grams[anchors[first]]), *(x + offsets[a] for x in (anchors[first], first, last))))
    if not runs:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*runs))


def packed(*columns: np.ndarray) -> bytes:
    return np.stack(columns, axis=1).astype(np.int32).tobytes()


def unpacked(value, width: int) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.int32).reshape(-1, width).T.astype(np.int64)


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 400, whole_characters: bool = False) -> DataFrame:
    """Drop each byte inside a ``min_bytes``-byte string that also starts anywhere else.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are UTF-8
    bytes, matches stay inside a document, and the second place may be in the
    same document. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept, the remaining bytes. With ``whole_characters`` a character
    goes only if all its bytes do, so kept is valid text.

    All copies of a string go, the first one too. A NULL or empty text has no
    bytes. Repeated rows are copies of each other. An empty table gives an
    empty result.
    """
    blocks = sk.text_blocks(docs)
    bits = blocks.range_bits
    fine = bits + 2  # contexts are longer than hashes, so their ranges are narrower

    def index_anchors(texts: pa.Table) -> pa.Table:
        texts = sk.in_order(texts)
        keys = anchored_runs(*ta.utf8(texts["text"]), min_bytes)[0]
        keys, counts = np.unique(sk.short(keys, bits), return_counts=True)
        return sk.send(texts["block"][0].as_py(), keys, np.minimum(counts, 2).astype(np.uint8), bits, width=4)

    def repeated(keys, marks, first):
        told = np.flatnonzero(sk.totals(keys, marks, first) > 1)
        return told, np.zeros(len(told), np.uint8)

    def send_contexts(texts: pa.Table, shared: pa.Table) -> pa.Table:
        rows = {name: [] for name in ("range", "block", "contexts", "text", "runs")}
        if texts.num_rows and shared.num_rows:
            texts = sk.in_order(texts)
            data, offsets = ta.utf8(texts["text"])
            keys, at, first, last = anchored_runs(data, offsets, min_bytes)
            hit, _ = sk.find(sk.short(keys, bits), sk.known(shared, np.uint8)[0])
            keys, at, first, last = keys[hit], at[hit], first[hit], last[hit]
            owners = (keys >> np.uint64(64 - fine)).astype(np.int64)
            for owner in np.unique(owners):
                # equal contexts of this block are sent once
                seen: dict[tuple[int, bytes], int] = {}
                which, kept = [], []
                for k in np.flatnonzero(owners == owner):
                    text = data[first[k] : last[k] + min_bytes].tobytes()
                    new = seen.setdefault((int(at[k] - first[k]), text), len(seen))
                    which.append(new)
                    if new == len(kept):
                        kept.append(k)
                mine = np.flatnonzero(owners == owner)
                rows["range"].append(int(owner))
                rows["block"].append(texts["block"][0].as_py())
                rows["contexts"].append(packed(at[kept] - first[kept], last[kept] - first[kept] + min_bytes))
                rows["text"].append(b"".join(text for _, text in seen))
                rows["runs"].append(packed(first[mine], np.array(which)))
        return pa.table(rows, pa.schema([("range", pa.int32()), ("block", pa.int32()), *((x, pa.binary()) for x in ("contexts", "text", "runs"))]))

    def sort_contexts(rows: pa.Table) -> pa.Table:
        numbers: dict[bytes, int] = {}
        runs, data, at = [], [], []
        for contexts, text, own in zip(rows["contexts"], rows["text"], rows["runs"]):
            places, lengths = unpacked(contexts, 2)
            text, ends, number = memoryview(text.as_buffer()), np.cumsum(lengths), []
            for place, start, end in zip(places, ends - lengths, ends):
                name = blake2b(text[start:end], digest_size=16, key=int(place).to_bytes(4, "little")).digest()
                number.append(numbers.setdefault(name, len(numbers)))
                if number[-1] == len(at):
                    data.append(np.frombuffer(text[start:end], np.uint8))
                    at.append(place)
            first, which = unpacked(own, 2)
            runs.append((first, np.array(number)[which]))
        held = np.bincount(np.concatenate([x for _, x in runs]))
        right = np.cumsum([len(x) for x in data])
        left = np.r_[0, right[:-1]]
        data, at = np.concatenate(data), left + np.array(at)
        found, seed = None, 0
        while found is None:
            found = repeated_windows(Suffixes(data, left, at, right, seed), held, min_bytes)
            seed += 1
        which, least, most = found[np.argsort(found[:, 0], kind="stable")].T
        start, ends = (at - left)[which] - most, (at - left)[which] - least + min_bytes
        bounds = np.searchsorted(which, np.arange(len(numbers) + 1))
        spans = []
        for first, number in runs:
            counts = bounds[number + 1] - bounds[number]
            at_span = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[number], counts)
            base = np.repeat(first, counts)
            spans.append(packed(base + start[at_span], base + ends[at_span]))
        return pa.table({"block": rows["block"], "spans": pa.array(spans, pa.binary())})

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = sk.in_order(texts)
        data, offsets = ta.utf8(texts["text"])
        change = np.zeros(len(data) + 1, np.int32)
        for spans in found["spans"]:
            start, end = unpacked(spans, 2)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        if whole_characters and len(data):
            lead = np.flatnonzero((data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_and.reduceat(gone, lead), np.diff(np.r_[lead, len(data)]))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = gone[edges]
        removed, begun = (np.r_[0, np.cumsum(x, dtype=np.int64)][offsets] for x in (gone, begins))
        kept = ta.as_texts(data[~gone], offsets - removed).cast(pa.large_binary())
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed),
                "n_spans": np.diff(begun),
                "kept": kept.cast(pa.binary()),
            }
        )

    anchors = blocks.frame.groupBy("block").applyInArrow(index_anchors, sk.SENT)
    shared = sk.answer(anchors, repeated, blocks, np.uint8, width=4)
    contexts = blocks.frame.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send_contexts, CONTEXTS)
    spans = contexts.repartition(1 << fine, "range").groupBy("range").applyInArrow(sort_contexts, SPANS)
    return (
        blocks.frame.groupBy("block")
        .cogroup(blocks.dealt(spans).groupBy("block"))
        .applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeated_strings_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest of every document after all repeated 400-byte strings are removed."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
