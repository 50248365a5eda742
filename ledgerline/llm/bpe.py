"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

Every distinct word of a batch is encoded once. The symbols of all those words lie in
one flat array; each round looks up adjacent pairs by binary search over the sorted
pair keys and merges, in every word at the same time, that word's lowest-ranked pair.
Texts are then put together from their words' ids.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

_NONE = np.iinfo(np.int64).max
# Separators of str.split() that the vocabulary's pattern counts as symbols.
_SYMBOL_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACES = regex.compile("[\t-\r \x85\xa0  -     　]+")


@lru_cache(maxsize=1)
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BpeVocabulary:
    """A byte-level BPE vocabulary with word ends, read from a ``tokenizers`` JSON file.

    Covers vocabularies that normalise by NFC and lower case, split words by one
    pattern and mark a word's last symbol by a suffix.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64)
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.merged = keys[order], order, merges[:, 2]
        self.inner = np.array([ids[s] for s in byte_symbols()], np.int64)
        self.final = np.array([ids[s + end] for s in byte_symbols()], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = ids | self.special
        self.names = [""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.names[number] = name
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; pairs that never merge get the largest integer."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty ``words``: all their ids in one array, and the number of ids of each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.final[raw[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        rank = self._pair_ranks(symbols, owner, np.arange(len(symbols)))
        done_symbols, done_owner = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            length = np.diff(starts, append=len(symbols))
            lowest_here = np.repeat(lowest, length)
            open_word = lowest_here != _NONE
            if not open_word.all():
                done_symbols.append(symbols[~open_word])
                done_owner.append(owner[~open_word])
                symbols, owner, rank = symbols[open_word], owner[open_word], rank[open_word]
                lowest_here = lowest_here[open_word]
            at = np.flatnonzero(rank == lowest_here)
            if not len(at):
                continue
            # Overlapping pairs (a a a) merge from the left: every other one of a run.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[place % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            for changed in (at, at[at > 0] - 1):
                rank[changed] = self._pair_ranks(symbols, owner, changed)
        if not done_owner:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(owner, minlength=len(words))

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, len(symbols) - 1)
        same_word = (owner[at] == owner[after]) & (after > at)
        return np.where(same_word, self.ranks(symbols[at], symbols[after]), _NONE)


def gather(ids: np.ndarray, starts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put together the runs ``ids[starts[n]:starts[n + 1]]`` of all ``numbers``; also each run's size."""
    sizes = starts[numbers + 1] - starts[numbers]
    before = np.cumsum(sizes) - sizes
    return ids[np.repeat(starts[numbers] - before, sizes) + np.arange(sizes.sum())], sizes


class BpeEncoder:
    """Encodes texts and remembers the ids of words it has met, up to ``remember`` of them."""

    def __init__(self, vocabulary: BpeVocabulary, remember: int = 1_000_000):
        self.vocabulary, self.remember = vocabulary, remember
        self.words = regex.compile(vocabulary.pattern)
        self.markers = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _pieces(self, chunk: str) -> list[bytes | int]:
        """Words of a chunk without spaces, as UTF-8, and the ids of special tokens in it."""
        if "<" in chunk and len(parts := self.markers.split(chunk)) > 1:
            return [piece for part in parts if part for piece in (
                [self.vocabulary.special[part]] if part in self.vocabulary.special else self._pieces(part))]
        if not chunk.isascii():
            # Lower case goes by single characters, so a final sigma isn't special.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        chunk = chunk.lower()
        return [chunk.encode()] if chunk.isalpha() else [word.encode() for word in self.words.findall(chunk)]

    def _learn(self, chunks: list[str]) -> None:
        found = list(map(self._pieces, chunks))
        place: dict[bytes | int, int] = {}
        flat = np.fromiter((place.setdefault(p, len(place)) for p in chain.from_iterable(found)), np.int64)
        words = [p for p in place if isinstance(p, bytes)]
        ids, sizes = self.vocabulary.merge_words(words)
        size_of = dict(zip(words, sizes.tolist()))
        markers = [p for p in place if isinstance(p, int)]
        # Piece table: the words' ids in order of first use, then one id for each special token met.
        table = {p: n for n, p in enumerate([*words, *markers])}
        at = np.fromiter((table[p] for p in place), np.int64, len(place))
        starts = np.cumsum([0, *(size_of[w] for w in words), *(1 for _ in markers)])
        encoded, piece_sizes = gather(np.concatenate([ids, np.array(markers, np.int64)]), starts, at[flat])
        ends = np.concatenate([[0], np.cumsum(piece_sizes)])[np.cumsum([0, *map(len, found)])]
        self.number.update(zip(chunks, range(len(self.number), len(self.number) + len(chunks))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends[1:]])
        self.ids = np.concatenate([self.ids, encoded.astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one int32 array, and the number of ids of each text."""
        chunks, counts = [], []
        for text in texts:
            own = _SPACES.split(text) if _SYMBOL_SEPARATORS.search(text) else text.split()
            chunks += own
            counts.append(len(own))
        if len(self.number) > self.remember:
            self._forget()
        new = [c for c in dict.fromkeys(chunks) if c not in self.number]
        if new:
            self._learn(new)
        numbers = np.fromiter(map(self.number.__getitem__, chunks), np.int64, len(chunks))
        ids, sizes = gather(self.ids, self.starts, numbers)
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(total[np.cumsum([0, *counts])])


def slices(texts: pa.Array, characters: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive runs of ``texts`` (NULL as empty) of about ``characters`` each; no text is cut."""
    run, size = [], 0
    for text in texts.to_pylist():
        run.append(text or "")
        size += len(run[-1])
        if size >= characters:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_column(text: Column | str, definition: str) -> Column:
    """Token ids (``array<int>``) of each whole text; a NULL or empty text has none.

    ``definition`` is the content of the vocabulary's JSON file, read by the caller, so
    executors need no access to that file. Special tokens written out in a text count
    as such, none are added.
    """
    vocabulary = BpeVocabulary(definition)
    encoders: list[BpeEncoder] = []

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(BpeEncoder(vocabulary))
        parts = [encoders[0].encode(run) for run in slices(texts)] or [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        ends = np.cumsum(np.concatenate([[0], *(sizes for _, sizes in parts)]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([ids for ids, _ in parts])))

    # Otherwise Spark would encode every text again for each further function that takes the ids.
    return encode.asNondeterministic()(text)


def decode_column(ids: Column | str, definition: str) -> Column:
    """The text of a list of token ids: the tokens as the vocabulary spells them, joined by spaces."""
    names = BpeVocabulary(definition).names

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = pa.array(names).take(lists.flatten())
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.cumsum(np.concatenate([[0], counts])), pa.int64())
        return pc.binary_join(pa.LargeListArray.from_arrays(ends, tokens), " ")

    return decode(ids)
