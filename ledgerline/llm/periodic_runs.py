"""Runs of words that go round in circles: the same phrase at least three times on end.

For each dyadic block size, a number-theoretic transform sums the squared differences between a
block and the window after it, at all distances at once. A sum of zero marks a distance at
which the whole block comes back, and from there the repetition is followed both ways. Texts
lie one behind the other in one array, set apart by marks that occur only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.flat_words import text_slices

MIN_LENGTH = 24
MIN_REPEATS = 3
# A prime with roots of unity for every size up to 2**27, and a generator of its units.
PRIME, GENERATOR = 15 * 2 ** 27 + 1, 31
_WINDOW_WORDS = 2 ** 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 to ``half - 1`` of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the result's order is what :func:`_restore` expects."""
    prime, size = np.uint64(PRIME), rows.shape[1]
    half = size // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % prime, (low + prime - high) * _roots(half, False) % prime], axis=2)
        half //= 2
    return rows.reshape(-1, size)


def _restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_transform`."""
    prime, size = np.uint64(PRIME), rows.shape[1]
    half = 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % prime
        rows = np.stack([(low + high) % prime, (low + prime - high) % prime], axis=2)
        half *= 2
    return rows.reshape(-1, size) * np.uint64(pow(size, -1, PRIME)) % prime


def block_matches(words: np.ndarray, starts: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks come back: numbers into ``starts`` and distances from ``nearest`` to ``nearest + block - 1``.

    Words become codes so small that no sum of squares reaches the prime, so a sum is zero
    exactly if all codes agree. With more words than codes, different words may share one: no
    return is missed, but some may be false.
    """
    prime = np.uint64(PRIME)
    codes = words % (isqrt((PRIME - 1) // block) + 1)
    size = 1 << (2 * block - 1).bit_length()
    step = max(1, _WINDOW_WORDS // size)
    found = []
    for first in range(0, len(starts), step):
        some = starts[first:first + step, None]
        own = np.zeros((len(some), size), np.uint64)
        # Written backwards, so that the product of the transforms slides the block along the window.
        own[:, -np.arange(block) % size] = codes[some + np.arange(block)]
        after = np.zeros((len(some), size), np.uint64)
        after[:, :2 * block - 1] = codes[np.minimum(some + nearest + np.arange(2 * block - 1), len(codes) - 1)]
        products = _restore(_transform(own) * _transform(after) % prime)[:, :block]
        squares = np.cumsum(after * after, axis=1)
        squares = squares[:, block - 1:2 * block - 1] - np.pad(squares[:, :block - 1], ((0, 0), (1, 0)))
        sums = (own * own).sum(axis=1, keepdims=True) + squares + 2 * (prime - products)
        row, offset = np.nonzero(sums % prime == 0)
        found.append((row + first, offset + nearest))
    rows, distances = zip(*found) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
    return np.concatenate(rows), np.concatenate(distances)


def _equal(words: np.ndarray, left: int, right: int, step: int) -> int:
    """How many words from ``left`` and ``right`` on agree, going forwards (``step`` 1) or backwards (-1)."""
    most = len(words) - right if step > 0 else left + 1
    done, chunk = 0, 64
    while done < most:
        offsets = step * np.arange(done, min(done + chunk, most))
        differ = words[left + offsets] != words[right + offsets]
        if differ.any():
            return done + int(differ.argmax())
        done, chunk = done + len(offsets), chunk * 2
    return most


def _next_same(words: np.ndarray) -> np.ndarray:
    """Distance from each word to its next occurrence, or the number of words if there is none."""
    gaps = np.full(len(words), len(words))
    order = np.argsort(words, kind="stable")
    gaps[order[:-1]] = np.where(words[order[1:]] == words[order[:-1]], np.diff(order), len(words))
    return gaps


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs in an array of word numbers, as (start, length, period) by start, then period.

    A run is a stretch with smallest period p, at least ``MIN_LENGTH`` words and ``MIN_REPEATS`` periods
    long, that can't be extended either way. ``longest`` bounds the length of any run.
    """
    gaps, runs = _next_same(words), {}
    block = MIN_LENGTH // MIN_REPEATS
    bands = [(block, 0), (block, block)]
    while bands and MIN_REPEATS * bands[0][1] <= min(len(words), longest or len(words)):
        block, nearest = bands.pop(0)
        if nearest:
            bands.append((2 * block, 2 * block))
        count, reach = len(words) // block, nearest + block
        # A run holds at least one block of the grid and its return, so each of its words comes back in reach.
        open_blocks = (gaps[:count * block].reshape(count, block) < reach).all(axis=1)
        if not open_blocks.any():
            continue
        # Inside a known run, blocks come back at multiples of its period, which say nothing new.
        known_end, known_period = np.zeros(count, np.int64), np.ones(count, np.int64)
        for (start, end), period in runs.items():
            if end - start >= 2 * block:
                inside = slice(-(-start // block), end // block)
                known_end[inside], known_period[inside] = end, period
        starts = np.flatnonzero(open_blocks & (known_end < np.arange(count) * block + block + reach - 1))
        row, distance = block_matches(words, starts * block, block, nearest)
        at = starts[row]
        new = ((distance > 0) & (at * block + block + distance <= len(words))
               & ((distance % known_period[at] > 0) | (at * block + block + distance > known_end[at])))
        at, distance = at[new] * block, distance[new]
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        edges = np.flatnonzero(np.diff(distance, prepend=-1, append=-1))
        for first, last in zip(edges[:-1], edges[1:]):
            period, follow = int(distance[first]), first
            while follow < last:
                start = int(at[follow])
                ahead = _equal(words, start, start + period, 1)
                follow += max(1, int(np.searchsorted(at[follow:last], start + ahead)))
                if ahead < block:
                    continue
                behind = _equal(words, start - 1, start + period - 1, -1) if start else 0
                span = start - behind, start + ahead + period
                # Shorter periods come first, so a stretch already known has one of them.
                if span[1] - span[0] >= max(MIN_LENGTH, MIN_REPEATS * period):
                    runs.setdefault(span, period)
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def _number_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Equal words of all texts as equal numbers, with a number of its own after each text; where texts start."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[raw]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    sizes = edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(raw[~space])])
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    ends = np.searchsorted(edges[::2], np.cumsum([len(t) + 1 for t in texts]))
    marks = len(numbers) + np.arange(len(texts))
    return np.insert(numbers, ends, marks), np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


def _collapse(texts: list[bytes]) -> Iterator[dict]:
    numbers, first = _number_words(texts)
    runs = find_runs(numbers, int(np.diff(first).max()))
    owner = np.searchsorted(first, [start for start, _, _ in runs], side="right") - 1
    own = [[] for _ in texts]
    for text, (start, length, period) in zip(owner, runs):
        own[text].append({"start": start - int(first[text]), "length": length, "period": period})
    for text, found in zip(texts, own):
        words = text.split()
        count = len(words)
        if found:
            gone = np.zeros(count, bool)
            for run in found:
                gone[run["start"] + run["period"]:run["start"] + run["length"]] = True
            words = [words[i] for i in np.flatnonzero(~gone)]
        yield {"n_words": count, "runs": found, "text": b" ".join(words).decode()}


def periodic_runs(text: Column | str) -> Column:
    """Runs of each whole text and what is left of it when only their first period stays.

    Gives ``n_words``; ``runs``, an array of ``start`` (number of the first word, from 0), ``length`` and
    ``period`` by start, then period; and ``text``, the words that no run repeats, joined by one space. Words are
    what ASCII white space sets apart. A NULL text has no words, and so has no runs and an empty text.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("text", pa.string())])

    @F.arrow_udf("n_words long, runs array<struct<start long, length long, period long>>, text string")
    def collapse(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        parts = [pa.array(list(_collapse(some)), kind) for _, some in text_slices(iter([batch]), "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return collapse((F.col(text) if isinstance(text, str) else text).cast("binary"))
