"""Short test items inside long documents, by size-partitioned MinHash containment search.

A short item and a long document have a tiny Jaccard similarity even if the one holds
the other. So items are put into size classes that double from one to the next, and for
each class documents are cut into overlapping stretches of twice its size. An item that a
document holds makes up a good part of some stretch, and the two share a min-hash
almost surely. The shortest items would fill too little of a stretch, so some of their shingles
are looked up directly. What is found is verified by the exact share of the item's shingles. An item of
fewer words than a shingle has is looked up as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.flat_words import FlatWords, short_batches, text_slices
from ledgerline.llm.minhash import reordered

SHINGLE = 5
_SMALLEST_CLASS = 8
# ASCII capitals become small letters and ASCII signs become spaces, so that layout and quoting don't matter.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _matches(values: np.ndarray, items: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places of ``wanted`` that occur among the sorted ``values``, each with every item that has the value."""
    left, right = np.searchsorted(values, wanted), np.searchsorted(values, wanted, side="right")
    for hit in np.flatnonzero(right > left):
        for item in items[left[hit]:right[hit]]:
            yield int(hit), int(item)


class ItemIndex:
    """Shingles and min-hashes of a bounded set of items, by size class."""

    def __init__(self, ids: list[int], texts: list[bytes], threshold: float, recall: float, min_words: int = 1):
        self.threshold = threshold
        # In the worst case an item fills just over half its class and ``threshold`` of it is there.
        overlap = threshold / 2
        similarity = overlap / (0.5 + 2 - overlap)
        self.functions = math.ceil(math.log(1 - recall) / math.log(1 - similarity))
        flat = FlatWords([t.translate(_PLAIN) for t in texts])
        starts, item, ends = flat.windows(SHINGLE)
        shingles = flat.window_hashes(starts, ends)
        bounds = np.searchsorted(item, np.arange(len(texts) + 1))
        self.ids, self.sets, self.classes = ids, {}, {}
        members: dict[int, list[int]] = {}
        short: list[tuple[int, int]] = []
        self.phrases = {}
        for words in range(max(1, min_words), SHINGLE):
            numbers = np.flatnonzero(flat.counts == words)
            if len(numbers):
                hashes = flat.window_hashes(flat.first[numbers], flat.first[numbers + 1])
                order = np.argsort(hashes, kind="stable")
                self.phrases[words] = hashes[order], numbers[order]
        for number, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            if high > low and flat.counts[number] >= min_words:
                self.sets[number] = np.unique(shingles[low:high])
                distinct = len(self.sets[number])
                if distinct <= _SMALLEST_CLASS:
                    # So many can't all be missing from a text that has ``threshold`` of the item.
                    enough = distinct + 1 - max(1, math.ceil(threshold * distinct - 1e-9))
                    short += [(shingle, number) for shingle in self.sets[number][:enough].tolist()]
                else:
                    members.setdefault(math.ceil(math.log2((high - low) / _SMALLEST_CLASS)), []).append(number)
        short.sort()
        self.short = np.array([s for s, _ in short], np.uint64), np.array([n for _, n in short], np.int64)
        for level, numbers in members.items():
            joined = np.concatenate([self.sets[n] for n in numbers])
            first = np.cumsum([0, *(len(self.sets[n]) for n in numbers)])[:-1]
            signatures = []
            for order in reordered(joined, self.functions):
                lowest = np.minimum.reduceat(order, first)
                by_value = np.argsort(lowest)
                signatures.append((lowest[by_value], np.array(numbers)[by_value]))
            self.classes[level] = signatures

    def find(self, texts: list[bytes]) -> list[list[tuple[int, float]]]:
        """For each text the items it holds, with the share of their shingles found."""
        found: list[list[tuple[int, float]]] = [[] for _ in texts]
        flat = FlatWords([t.translate(_PLAIN) for t in texts])
        for words, (values, items) in self.phrases.items():
            starts, text, ends = flat.windows(words)
            for number, item in sorted({(int(text[hit]), item) for hit, item in _matches(values, items, flat.window_hashes(starts, ends))}):
                found[number].append((self.ids[item], 1.0))
        starts, text, ends = flat.windows(SHINGLE)
        if not len(starts) or not self.sets:
            return found
        shingles = flat.window_hashes(starts, ends)
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        pairs = {pair for pair in self._candidates(shingles, bounds)}
        own: dict[int, np.ndarray] = {}
        for number, item in sorted(pairs):
            if number not in own:
                own = {number: np.unique(shingles[bounds[number]:bounds[number + 1]])}
            wanted = self.sets[item]
            at = np.minimum(np.searchsorted(own[number], wanted), len(own[number]) - 1)
            share = float((own[number][at] == wanted).mean())
            if share >= self.threshold:
                found[number].append((self.ids[item], share))
        return found

    def _candidates(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of text and item that share a min-hash in some stretch, or a shingle if the item is short."""
        for hit, item in _matches(*self.short, shingles):
            yield int(np.searchsorted(bounds, hit, side="right") - 1), item
        if not self.classes:
            return
        levels = []
        for level in range(max(self.classes) + 1):
            # Blocks of the class's size; two neighbours of the same text make a stretch.
            size = _SMALLEST_CLASS << level
            blocks = -(-np.diff(bounds) // size)
            owner = np.repeat(np.arange(len(blocks)), blocks)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            below = bounds[:-1][owner] + place * size if not level else levels[-1][2][owner] + place * 2
            levels.append((owner, below, np.cumsum(blocks) - blocks))
        for number, order in enumerate(reordered(shingles, self.functions)):
            lowest = order
            for level, (owner, first, _) in enumerate(levels):
                lowest = np.minimum.reduceat(lowest, first)
                if level not in self.classes:
                    continue
                stretch = lowest.copy()
                same = owner[1:] == owner[:-1]
                stretch[:-1][same] = np.minimum(lowest[:-1], lowest[1:])[same]
                for hit, item in _matches(*self.classes[level][number], stretch):
                    yield int(owner[hit]), item


def _finder(index: ItemIndex) -> Callable[[pa.Array], pa.Array]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())]))

    def find(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        held = [items for _, run in text_slices(iter([batch]), "text") for items in index.find(run)]
        return pa.array([[{"item_id": i, "share": s} for i, s in items] for items in held], kind)
    return find


def contained_items(items: DataFrame, text: Column | str = "text", threshold: float = 0.8, recall: float = 0.9999,
                    item_key: str = "item_id", item_text: str = "text", min_words: int = 1, block_bytes: int = 16_000_000) -> Column:
    """The items that each text holds, as ``array<struct<item_id, share>>``.

    A text holds an item if it has at least ``threshold`` of the item's distinct shingles of
    five words, wherever they stand. An item of one to four words is held where these follow each other. Words
    are runs of letters and digits; ASCII capitals count as small. Items under ``min_words`` words,
    without words or without an integer key are never reported, NULL and empty texts hold nothing, and items given
    twice are reported twice. The items pass through Spark's driver in blocks of about
    ``block_bytes`` of text, and every executor holds them all, so they must fit in memory; the texts may be of any number.
    """
    short_batches(items.sparkSession)
    usable = items.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).cast("binary").alias("text")).dropna()
    volume = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = volume // block_bytes + 1
    column = F.col(text) if isinstance(text, str) else text
    found = []
    for block in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([r["id"] for r in rows], [bytes(r["text"]) for r in rows], threshold, recall, min_words)
        found.append(F.arrow_udf(_finder(index), "array<struct<item_id: long, share: double>>")(column.cast("binary")))
    return F.concat(*found)
