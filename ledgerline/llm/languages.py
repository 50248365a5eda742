"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams in order. A document's own
list is held against each profile: every n-gram adds how far it is out of place, and the
language with the smallest total wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.flat_words import mix, short_batches, text_slices

UNDETERMINED = "und"
LONGEST = 3
_GRAM_BITS = np.uint64(44)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _gram_counts(texts: list[bytes], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams of ``texts`` by group: group, n-gram (a 44-bit hash) and count, sorted by group.

    N-grams have one to three small letters and don't reach over a word's end, which
    counts as a sign of its own at either side.
    """
    decoded = [" " + t.decode("utf-8", "replace").lower() + " " for t in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    owner = np.repeat(group.astype(np.uint64), [len(t) for t in decoded])
    keys = []
    for size in range(1, LONGEST + 1):
        parts = [codes[i:len(codes) - size + 1 + i] for i in range(size)]
        valid = parts[0] > 0 if size == 1 else (parts[0] > 0) | (parts[1] > 0)
        for inner in parts[1:-1]:
            valid &= inner > 0
        gram = np.zeros(int(valid.sum()), np.uint64)
        for part in parts:
            gram = (gram << np.uint64(21)) | part[valid]
        keys.append((owner[:len(valid)][valid] << _GRAM_BITS) | (mix(gram + np.uint64(size)) >> np.uint64(20)))
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    keys, counts = keys[first], np.diff(first, append=len(keys))
    return (keys >> _GRAM_BITS).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language, added up over the task."""
    numbers: dict[str, int] = {}
    totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for rows, texts in text_slices(batches, "text"):
        group = np.array([numbers.setdefault(x, len(numbers)) for x in rows.column("lang").to_pylist()])
        owner, gram, count = _gram_counts(texts, group)
        for number in np.unique(owner).tolist():
            low, high = np.searchsorted(owner, [number, number + 1])
            seen, sums = totals.get(number, (gram[:0], count[:0]))
            merged, at = np.unique(np.concatenate([seen, gram[low:high]]), return_inverse=True)
            weights = np.concatenate([sums, count[low:high]])
            totals[number] = merged, np.bincount(at, weights).astype(np.int64)
    for lang, number in numbers.items():
        if number in totals:
            gram, count = totals[number]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(gram), pa.string()),
                                              "gram": gram.view(np.int64), "n": count})


def language_profiles(labelled: DataFrame, size: int = 400, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``size`` most frequent n-grams of every language with their ``place`` (from 0).

    Counts cover all labelled rows; rows without a language or text are left out.
    """
    short_batches(labelled.sparkSession)
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("binary").alias("text")).dropna()
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (rows.mapInArrow(_count_by_language, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(best) - 1).filter(F.col("place") < size)
            .select("lang", "gram", "place"))


def _classifier(langs: list[str], grams: np.ndarray, places: np.ndarray, size: int) -> Callable[[pa.Array], pa.Array]:
    def classify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, run in text_slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"):
            doc, gram, count = _gram_counts(run, np.arange(len(run)))
            order = np.lexsort((-count, doc))
            doc, gram = doc[order], gram[order]
            place = np.arange(len(doc)) - np.searchsorted(doc, doc)
            top = place < size
            doc, gram, place = doc[top], gram[top], place[top]
            at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            known = grams[at] == gram
            total = np.bincount(doc, minlength=len(run))
            apart = np.stack([np.bincount(doc, np.where(known & (column[at] >= 0), np.abs(column[at] - place), size),
                                          minlength=len(run)) for column in places])
            best = apart.argmin(axis=0)
            names += [langs[b] if n else UNDETERMINED for b, n in zip(best, total)]
            scores.append(np.where(total > 0, 1 - apart.min(axis=0) / np.maximum(total * size, 1), 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([[], *scores]))],
                                          names=["lang", "score"])
    return classify


def identify_language(profiles: DataFrame, text: Column | str = "text", size: int = 400) -> Column:
    """``struct<lang, score>`` for each whole text, by the ``size`` n-grams it has most often.

    The score runs from 0 (shares no n-gram with any profile) to 1 (same n-grams in the same
    order). Texts that are NULL or have no letter are ``und`` with score 0, as is every text
    if there are no profiles. Equal distances go to the language first in the alphabet.
    """
    column = F.col(text) if isinstance(text, str) else text
    rows = profiles.toPandas()  # languages x size rows
    if rows.empty:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    langs = sorted(rows["lang"].unique())
    grams, at = np.unique(rows["gram"].to_numpy().view(np.uint64), return_inverse=True)
    places = np.full((len(langs), len(grams)), -1)
    places[np.searchsorted(langs, rows["lang"].to_numpy(dtype=str)), at] = rows["place"]
    return F.arrow_udf(_classifier(langs, grams, places, size), "struct<lang: string, score: double>")(column.cast("binary"))
