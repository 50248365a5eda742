"""A language model that mixes hashed-context bit predictors.

A word's bytes, and a closing byte, are predicted bit by bit. Several predictors each see
another stretch of the word so far, hashed into a table of bit counts. A mixer adds up
their log-odds with weights picked by a gate (the longest context seen before), learned
online; an adaptive map then corrects the mixed probability by what came true.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from ledgerline.llm.flat_words import mix

CLOSE = 10
# Bytes of context of each predictor; the first sees only how far the word has come.
ORDERS = (0, 1, 2, 3, 4, 6)
_STEPS = 33
# Words that one learner takes: enough to settle its few dozen weights.
WORDS_EACH = 60_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class BitContexts:
    """Table slots and bits for every byte of a list of words."""

    def __init__(self, words: list[bytes], table_bits: int):
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.starts = np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(w + b"\n" for w in words), np.uint8).astype(np.uint64)
        place = np.arange(len(self.bytes)) - np.repeat(self.starts, sizes)
        self.mask = np.uint64((1 << table_bits) - 1)
        past = np.zeros(len(self.bytes), np.uint64)
        self.bases = []
        for back in range(max(ORDERS) + 1):
            if back:
                earlier = np.zeros(len(self.bytes), np.uint64)
                earlier[back:] = self.bytes[:-back] + np.uint64(1)
                past = past * np.uint64(257) + np.where(place >= back, earlier, np.uint64(0))
            if back in ORDERS:
                seen = past if back else np.minimum(place, 12).astype(np.uint64)
                self.bases.append(mix(seen * np.uint64(16) + np.uint64(back)))

    def bits(self):
        """For each of the eight bits of all bytes: the predictors' slots, and the bit."""
        for step in range(8):
            node = (np.uint64(1) << np.uint64(step)) | (self.bytes >> np.uint64(8 - step))
            turn = node * np.uint64(0x9E3779B1)
            yield [(base + turn) & self.mask for base in self.bases], ((self.bytes >> np.uint64(7 - step)) & np.uint64(1)) == 1


def count_bits(words: list[bytes], table_bits: int, counts: np.ndarray) -> None:
    """Add the bits of ``words`` to ``counts``, shaped predictors x 2 x slots."""
    size = 1 << table_bits
    for slots, bit in BitContexts(words, table_bits).bits():
        side = np.where(bit, np.uint64(size), np.uint64(0))
        for table, slot in zip(counts.reshape(len(counts), 2 * size), slots):
            table += np.bincount((slot + side).view(np.int64), minlength=2 * size)


def word_runs(words: Iterable[bytes], most: int, size: int = 100_000) -> Iterator[list[bytes]]:
    """Consecutive runs of up to ``most`` words and about ``size`` bytes; no word is cut."""
    run, length = [], 0
    for word in words:
        if run and (len(run) == most or length + len(word) > size):
            yield run
            run, length = [], 0
        run.append(word)
        length += len(word)
    if run:
        yield run


class MixerLearner:
    """Fits mixing weights and the adaptive map online, given the bit counts of all training words.

    A word must not vouch for itself, so its own bits are taken out of the counts.
    """

    def __init__(self, counts: np.ndarray):
        zero, one = counts[:, 0], counts[:, 1]
        fewer_zero, fewer_one = np.maximum(zero - 1, 0), np.maximum(one - 1, 0)
        self.size = counts.shape[2]
        # Both tables are looked up by slot, in their second half for a bit that is set.
        self.odds = np.log(np.concatenate([(one + 0.4) / (fewer_zero + 0.4), (fewer_one + 0.4) / (zero + 0.4)], axis=1))
        self.seen = np.concatenate([fewer_zero + one > 0, zero + fewer_one > 0], axis=1)

    def learn(self, words: list[bytes], steps: int = WORDS_EACH, rounds: int = 3) -> tuple[np.ndarray, np.ndarray]:
        """Weights and map after all ``words``; few words are gone through up to ``rounds`` times, while that makes ``steps`` at most."""
        predictors = len(ORDERS)
        weights = np.full((predictors, predictors), 1 / predictors)
        refined = np.tile(_sigmoid(np.linspace(-8, 8, _STEPS)), (predictors, 1))
        runs = list(word_runs(words, max(200, len(words) // 75))) * max(1, min(rounds, steps // max(len(words), 1)))
        table_bits = self.size.bit_length() - 1
        for number, run in enumerate(runs):
            rate = 0.02 / (1 + number * rounds // len(runs))
            for slots, bit in BitContexts(run, table_bits).bits():
                side = np.where(bit, np.uint64(self.size), np.uint64(0))
                slots = [(slot + side).view(np.int64) for slot in slots]
                odds = np.stack([table[slot] for table, slot in zip(self.odds, slots)])
                gate = longest_seen(np.stack([table[slot] for table, slot in zip(self.seen, slots)]))
                mixed = np.einsum("ij,ji->i", weights[gate], odds)
                chosen = (gate == np.arange(predictors)[:, None]).astype(float)
                weights += rate * (chosen @ ((bit - _sigmoid(mixed)) * odds).T) / np.maximum(chosen.sum(axis=1), 1)[:, None]
                at, share = map_position(mixed)
                cell = np.concatenate([gate * _STEPS + at, gate * _STEPS + at + 1])
                part = np.concatenate([1 - share, share])
                missed = np.bincount(cell, part * (np.tile(bit, 2) - refined.ravel()[cell]), refined.size)
                refined += (missed / (50 + np.bincount(cell, part, refined.size))).reshape(refined.shape)
        return weights, refined


def longest_seen(seen: np.ndarray) -> np.ndarray:
    """The longest context that was seen before."""
    return len(seen) - 1 - np.argmax(seen[::-1], axis=0)


def map_position(mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step of the adaptive map below each log-odds, and how far it is to the next one."""
    place = (mixed.clip(-7.999, 7.999) + 8) * ((_STEPS - 1) / 16)
    return place.astype(np.int64), place % 1


class ContextMixer:
    """Bit counts of all training words, mixed by what a :class:`MixerLearner` found."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray, refined: np.ndarray):
        self.table_bits = int(counts.shape[2]).bit_length() - 1
        self.weights, self.map = weights, refined.clip(1e-5, 1 - 1e-5)
        self.odds = np.log((counts[:, 1] + 0.4) / (counts[:, 0] + 0.4)).astype(np.float32)
        self.seen = counts.sum(axis=1) > 0

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability, its end included; over all words they sum to one at most."""
        contexts = BitContexts(words, self.table_bits)
        total = np.zeros(len(contexts.bytes))
        for slots, bit in contexts.bits():
            gate = longest_seen(np.stack([s[i] for s, i in zip(self.seen, slots)]))
            mixed = np.zeros(len(bit))
            for number, (odds, slot) in enumerate(zip(self.odds, slots)):
                mixed += self.weights[gate, number] * odds[slot]
            at, share = map_position(mixed)
            refined = self.map[gate, at] * (1 - share) + self.map[gate, at + 1] * share
            chance = (_sigmoid(mixed) + refined) / 2
            total += np.log(np.where(bit, chance, 1 - chance))
        return np.add.reduceat(total, contexts.starts) if len(words) else np.zeros(0)
