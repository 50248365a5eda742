"""Main text of web pages, by a linear-chain conditional random field over leaf blocks.

Each block is main text or not, judged by its ancestors' tags and names, by its text and by
its neighbours' labels. The model is trained on labelled pages; the best labelling of
a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.html_blocks import Block, leaf_blocks
from ledgerline.llm.labelled_pages import labelled_pages


# Words by which sites announce or attribute what readers wrote.
COMMENT_WORDS = frozenset(
    "comment comments reply replies responses discussion says said wrote posted ago kommentar kommentare antworten schrieb sagt "
    "commentaire commentaires répondre réponses comentario comentarios responder respuestas commenti rispondi".split())
_WORDS, _HEADING = re.compile(r"[^\W\d_]+"), re.compile("h[1-6]")


@lru_cache(maxsize=10_000)
def _named_for_comments(names: frozenset[str]) -> bool:
    return any(part in name for name in names for part in ("comment", "replies", "responses", "discussion", "disqus"))


def _speaks_of_comments(block: Block) -> bool:
    return len(block.text) < 80 and not COMMENT_WORDS.isdisjoint(_WORDS.findall(block.text.lower()))


def page_features(blocks: list[Block]) -> list[list[str]]:
    """Features of each block of a page: its ancestors, its text, and what stands above and next to it."""
    spoken = [_speaks_of_comments(b) for b in blocks]
    rows, below = [], False
    for i, block in enumerate(blocks):
        words = block.text.count(" ") + 1
        features = ["always", f"words {min(words, 64).bit_length()}", f"linked {round(block.linked * 4)}",
                    f"parent {block.parent}", f"stop {block.text[-1] in '.!?:'}"]
        features += [f"in {tag}" for tag in block.tags] + [f"name {name}" for name in block.names]
        if _named_for_comments(block.names):
            features.append("named for comments")
        if "©" in block.text:
            features.append("copyright sign")
        if spoken[i]:
            features.append("speaks of comments")
            below = below or _HEADING.fullmatch(block.parent) is not None
        if below:
            features.append("below a heading of comments")
        if i and spoken[i - 1]:
            features.append("after words on comments")
        rows.append(features)
    return rows


class MainTextModel:
    """Feature weights for 'main text' against 'other', and the weights of two neighbouring labels."""

    def __init__(self, pages: Iterable[str], rounds: int = 150, rate: float = 0.2, decay: float = 2e-3):
        """Fit to ``pages`` whose blocks carry the labels ``keep`` and ``drop``, by gradient ascent on the likelihood."""
        parsed = [blocks for page in pages if (blocks := [b for b in leaf_blocks(page) if b.label])]
        self.index: dict[str, int] = {}
        rows = [[[self.index.setdefault(f, len(self.index)) for f in features] for features in page_features(blocks)] for blocks in parsed]
        longest = max(map(len, rows))
        truth = np.zeros((len(rows), longest), np.int64)
        there = np.zeros((len(rows), longest), bool)
        page_of, place_of, feature = [], [], []
        for p, blocks in enumerate(rows):
            truth[p, :len(blocks)] = [b.label == "keep" for b in parsed[p]]
            there[p, :len(blocks)] = True
            for i, features in enumerate(blocks):
                page_of += [p] * len(features)
                place_of += [i] * len(features)
                feature += features
        page_of, place_of, feature = map(np.array, (page_of, place_of, feature))
        self.weights, self.steps = np.zeros(len(self.index)), np.zeros((2, 2))
        speed = [np.zeros_like(self.weights), np.zeros_like(self.steps)]
        for _ in range(rounds):
            score = np.zeros((*truth.shape, 2))
            score[..., 1] = np.bincount(page_of * longest + place_of, self.weights[feature], truth.size).reshape(truth.shape)
            single, pair = self._chances(score, there)
            slope_weights = np.bincount(feature, (truth - single)[page_of, place_of], len(self.weights)) / len(rows)
            seen = np.zeros((2, 2))
            np.add.at(seen, (truth[:, :-1][there[:, 1:]], truth[:, 1:][there[:, 1:]]), 1)
            slopes = slope_weights - decay * self.weights, (seen - pair) / len(rows) - decay * self.steps
            for values, slope, past in zip((self.weights, self.steps), slopes, speed):
                past *= 0.9
                past += slope
                values += rate * past
        self.gains = dict(zip(self.index, self.weights.tolist()))

    def _chances(self, score: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each block's chance to be main text, and the expected number of each label pair."""
        length = score.shape[1]
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for i in range(1, length):
            ahead[:, i] = score[:, i] + np.logaddexp.reduce(ahead[:, i - 1, :, None] + self.steps, axis=1)
        for i in range(length - 2, -1, -1):
            after = np.logaddexp.reduce(self.steps + (score + behind)[:, i + 1, None, :], axis=2)
            behind[:, i] = np.where(there[:, i + 1, None], after, 0)
        total = np.logaddexp.reduce(ahead + behind, axis=2)
        single = np.where(there, np.exp((ahead + behind)[..., 1] - total), 0)
        pair = np.exp(ahead[:, :-1, :, None] + self.steps + (score + behind)[:, 1:, None, :] - total[:, 1:, None, None])
        return single, pair[there[:, 1:]].sum(axis=0)

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most probable labelling of a page's blocks."""
        (stay_out, enter), (leave, stay_in) = self.steps.tolist()
        out, inside, back = 0.0, 0.0, []
        for i, features in enumerate(page_features(blocks)):
            own = sum(self.gains.get(f, 0.0) for f in features)
            if i:
                from_out = out + stay_out >= inside + leave, out + enter >= inside + stay_in
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
                back.append(from_out)
            inside += own
        labels = [inside > out] if blocks else []
        for from_out in reversed(back):
            labels.append(not from_out[labels[-1]])
        return labels[::-1]

    def extract(self, page: str) -> str:
        blocks = leaf_blocks(page)
        return "\n\n".join(b.text for b, keep in zip(blocks, self.label(blocks)) if keep)


def main_text(html: Column | str, model: MainTextModel | None = None) -> Column:
    """The main text of each whole page: its blocks in page order, joined by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out.
    A page that is NULL, empty or without main text gives an empty text. By default the
    model is trained on :func:`labelled_pages`.
    """
    model = model or MainTextModel(labelled_pages())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.extract(page.as_py() or "") for page in pages], pa.string())

    return extract(html)
