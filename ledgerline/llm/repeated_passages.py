"""Removal of passages that repeat earlier text, found through a count-min sketch.

First pass: every task counts the windows of its texts in a sketch whose counters stop
at two; the sketches are merged. A counter never falls short of the true count, so a
window whose counters all read two *may* repeat and every other window surely doesn't.
Second pass: only windows that may repeat are grouped by their exact word sequence
(as a 95-bit fingerprint), which settles which of them start earlier elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.flat_words import FlatWords, mix, short_batches, text_slices
from ledgerline.operators.lineage import materialize

_CHUNK = 1 << 16


@dataclass(frozen=True)
class SketchShape:
    """``rows`` independent counters per window, ``width`` counters in each row (a multiple of 8).

    There is such a sketch for each of ``shares`` of the hash range, so that they can be filled in turn.
    """

    rows: int
    width: int
    shares: int

    def share_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(self.shares)

    def cells(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """The counter of each window in every row, as positions in its share's sketch."""
        for row in range(self.rows):
            spread = mix(hashes + np.uint64(0x9E3779B97F4A7C15 * (row + 1) % 2 ** 64)) >> np.uint64(32)
            yield ((spread * np.uint64(self.width)) >> np.uint64(32)) + np.uint64(row * self.width)


def _set_bits(bits: np.ndarray, cells: np.ndarray) -> None:
    np.bitwise_or.at(bits, cells >> np.uint64(3), np.uint8(1) << (cells & np.uint64(7)).astype(np.uint8))


def _get_bits(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _count_windows(shape: SketchShape, share: int, words: int) -> Callable:
    """One sketch per task, sent on in chunks: bits for 'counted once' and 'counted twice or more'."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = np.zeros(shape.rows * shape.width // 8, np.uint8)
        twice = np.zeros_like(once)
        for _, texts in text_slices(batches, "text"):
            flat = FlatWords(texts)
            starts, _, ends = flat.windows(words)
            hashes = flat.window_hashes(starts, ends)
            for cells in shape.cells(hashes[shape.share_of(hashes) == share]):
                cells = np.sort(cells)
                same = cells[1:][cells[1:] == cells[:-1]]
                _set_bits(twice, same)
                _set_bits(twice, cells[_get_bits(once, cells)])
                _set_bits(once, cells)
        for start in range(0, len(once), _CHUNK):
            if once[start:start + _CHUNK].any():
                yield pa.RecordBatch.from_pydict({"chunk": [start // _CHUNK],
                                                  "once": [once[start:start + _CHUNK].tobytes()],
                                                  "twice": [twice[start:start + _CHUNK].tobytes()]})
    return count


def _merge_chunk(chunk: pa.Table) -> pa.Table:
    once = twice = np.uint8(0)
    for a, b in zip(chunk["once"], chunk["twice"]):
        a, b = (np.frombuffer(x.as_buffer(), np.uint8) for x in (a, b))
        once, twice = once | a, twice | b | (once & a)
    return pa.table({"chunk": chunk["chunk"][:1], "twice": pa.array([np.asarray(twice).tobytes()], pa.binary())})


def may_repeat(texts: DataFrame, words: int, bits_per_window: int = 4, most_bits: int = 1 << 31,
               rows: int = 2, shares: int = 2) -> tuple[SketchShape, np.ndarray, int]:
    """Sketch all windows of the binary column ``text``: shape, 'twice or more' bits and the bytes of text.

    The sketch grows with the text up to ``most_bits`` (256 MB). Beyond that more windows
    look repeated and are grouped in vain; none is lost. It is filled in ``shares`` passes over the
    text, each of which takes only its share of the memory.
    """
    spark = texts.sparkSession
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = max(1024, min(most_bits, volume * bits_per_window // 6) // rows // shares // 8 * 8)
    shape = SketchShape(rows, width, shares)
    bits = np.zeros((shares, rows * width // 8), np.uint8)
    for share in range(shares):
        # A few large tasks: each sends a whole sketch, however little text it has read.
        merged = (texts.coalesce(spark.sparkContext.defaultParallelism)
                  .mapInArrow(_count_windows(shape, share, words), "chunk long, once binary, twice binary")
                  .groupBy("chunk").applyInArrow(_merge_chunk, "chunk long, twice binary"))
        for row in merged.toLocalIterator():
            part = np.frombuffer(row["twice"], np.uint8)
            bits[share, row["chunk"] * _CHUNK:][:len(part)] = part
    return shape, bits, volume


def _order_starts(low, high, doc, start, row) -> tuple[np.ndarray, np.ndarray]:
    """Sort windows by word sequence, then by where they start; mark those that start after the first."""
    order = np.lexsort((row, start, doc, high, low))
    low, high, doc, start = low[order], high[order], doc[order], start[order]
    new = np.ones(len(order), bool)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, (doc != doc[first]) | (start != start[first])


def _packed(group: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per value of ``group`` with its entries as lists; the columns must be sorted by ``group``.

    Packed lists shuffle at a fraction of the size of single rows.
    """
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    offsets = pa.array(np.append(heads, len(group)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(group[heads]), *(pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns.values())],
        names=["part", *columns])


def _candidates(shape: SketchShape, bits, words: int, parts: int) -> Callable:
    """Windows that may repeat, packed by part of the hash range.

    Of each word sequence a slice sends only the first start; its other starts in the
    slice are surely later ones and leave as settled runs, marked by a negative length.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = bits.value
        for rows, texts in text_slices(batches, "text"):
            flat = FlatWords(texts)
            starts, text, ends = flat.windows(words)
            low = flat.window_hashes(starts, ends)
            hit = np.ones(len(starts), bool)
            before = shape.share_of(low) * np.uint64(twice.shape[1] * 8)
            for cells in shape.cells(low):
                hit[hit] = _get_bits(twice.reshape(-1), (before + cells)[hit])
            starts, text, low = starts[hit], text[hit], low[hit]
            if not len(low):
                continue
            high = (flat.window_hashes(starts, starts + words, 1) >> np.uint64(33)).astype(np.int32)
            doc, row = (rows.column(name).to_numpy()[text] for name in ("doc", "row"))
            start = (starts - flat.first[text]).astype(np.int32)
            order, later = _order_starts(low, high, doc, start, row)
            low, high, doc, start, row = (x[order] for x in (low, high, doc, start, row))
            again = np.zeros(len(low), bool)  # the same row given twice
            again[1:] = (low[1:] == low[:-1]) & (high[1:] == high[:-1]) & (row[1:] == row[:-1]) & ~later[1:]
            send = np.flatnonzero(~later & ~again)
            part = (low[send] >> np.uint64(32)).astype(np.int64) % parts
            order = np.lexsort((start[send], doc[send], part))
            send, part = send[order], part[order]
            yield _packed(part, low=low[send].view(np.int64), high=high[send], doc=doc[send], row=row[send],
                          start=start[send], length=np.full(len(send), words, np.int32))
            if later.any():
                row, start, length = _runs(row[later], start[later], np.full(later.sum(), words, np.int32))
                none = np.zeros(len(row), np.int64)
                yield _packed(none + int(row[0]) % parts, low=none, high=none.astype(np.int32), doc=none, row=row,
                              start=start, length=-length)
    return find


def _runs(row: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join touching or overlapping spans of the same row; sorted by row and start."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order].astype(np.int64), (start + length)[order].astype(np.int64)
    number = np.cumsum(np.diff(row, prepend=row[:1]) != 0)
    # Rows are laid end to end, so one running maximum gives the furthest end so far within each row.
    shift = number * (int(end.max(initial=0)) + 2)
    reach = np.maximum.accumulate(end + shift)
    head = np.ones(len(row), bool)
    head[1:] = start[1:] + shift[1:] > reach[:-1]
    heads = np.flatnonzero(head)
    tails = np.append(heads[1:], len(row))[:len(heads)] - 1
    return row[heads], start[heads].astype(np.int32), (reach[tails] - shift[tails] - start[heads]).astype(np.int32)


def _settle(parts: int) -> Callable:
    """Of all windows in one part of the hash range, those that start after their word sequence's first start."""
    def settle(packed: pa.Table) -> pa.Table:
        low, high, doc, row, start, length = (
            packed[name].combine_chunks().flatten().to_numpy() for name in ("low", "high", "doc", "row", "start", "length"))
        settled = length < 0
        open_rows = np.flatnonzero(~settled)
        order, later = _order_starts(*(x[open_rows] for x in (low, high, doc, start, row)))
        repeats = np.concatenate([np.flatnonzero(settled), open_rows[order[later]]])
        row, start, length = _runs(row[repeats], start[repeats], np.abs(length[repeats]))
        part = row % parts
        order = np.argsort(part, kind="stable")
        return pa.Table.from_batches([_packed(part[order], row=row[order], start=start[order], length=length[order])])
    return settle


def _collect_rows(packed: pa.Table) -> pa.Table:
    """All repeated spans of each row of the documents."""
    row, start, length = _runs(*(packed[name].combine_chunks().flatten().to_numpy() for name in ("row", "start", "length")))
    batch = _packed(row, start=start, length=length)
    return pa.Table.from_batches([batch.rename_columns(["row", "starts", "lengths"])])


def later_repeats(texts: DataFrame, words: int, part_bytes: int = 8_000_000) -> DataFrame:
    """Where texts repeat an earlier window of ``words`` words.

    ``texts`` has ``doc`` (long, decides what is earlier), ``row`` (long, one value for
    each key and text) and the binary ``text``. Returns ``row, starts, lengths``: spans in word positions.
    """
    shape, bits, volume = may_repeat(texts, words)
    shared = texts.sparkSession.sparkContext.broadcast(bits)
    # Parts of the hash range grow in number, not in size. A slice sends each word
    # sequence once, so a passage that is in every document doesn't swell its part.
    parts = max(64, volume // part_bytes)
    lists = "row array<long>, start array<int>, length array<int>"
    return (texts.mapInArrow(_candidates(shape, shared, words, parts),
                             "part long, low array<long>, high array<int>, doc array<long>, " + lists)
            .groupBy("part").applyInArrow(_settle(parts), "part long, " + lists)
            .groupBy("part").applyInArrow(_collect_rows, "row long, starts array<int>, lengths array<int>"))


def _keep_words(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    kept_texts, counts, removed = [], [], []
    for text, begin, length in zip(texts, starts, lengths):
        words = (text.as_py() or b"").split()
        counts.append(len(words))
        if begin.is_valid:
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, begin.values.to_numpy(), 1)
            np.add.at(change, begin.values.to_numpy() + length.values.to_numpy(), -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        removed.append(counts[-1] - len(words))
        kept_texts.append(b" ".join(words).decode("utf-8", "replace"))
    return pa.StructArray.from_arrays([pa.array(kept_texts, pa.string()), pa.array(counts, pa.int64()),
                                       pa.array(removed, pa.int64())], names=["text", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame, words: int = 20, key: str = "doc_id", text: str = "text",
                   broadcast_bytes: int = 32_000_000) -> DataFrame:
    """Remove each word that lies in a window of ``words`` words that also starts earlier.

    Earlier means in a document with a smaller ``key`` (an integer; NULL is smallest) or
    further up in the same document. Windows are judged on the input. Adds the struct
    ``kept``: the remaining words joined by one space (``text``), ``n_words`` of the input and
    ``n_removed``. Words are separated by ASCII white space. NULL and empty texts have no
    words. Rows with the same key and text are one document given twice; none repeats the other.
    An existing column ``kept`` is replaced.
    """
    short_batches(documents.sparkSession)
    doc = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    row = F.shiftrightunsigned(F.xxhash64(doc, F.col(text)), 1)
    texts = documents.select(doc.alias("doc"), row.alias("row"), F.col(text).cast("binary").alias("text"))
    spans = materialize(later_repeats(texts, words).select(F.col("row").alias("_row"), F.struct("starts", "lengths").alias("_spans")),
                        "repeats")
    size = spans.agg(F.sum(F.size("_spans.starts") * 8 + 100)).first()[0] or 0
    keep = F.arrow_udf(_keep_words, "text string, n_words long, n_removed long")
    # Few spans go to where the texts are; many meet them in a shuffle. The documents travel as one
    # column, so none of theirs can clash with those used here.
    whole = documents.select(F.struct("*").alias("_document"), row.alias("_document_row"), F.col(text).cast("binary").alias("_text"))
    return (whole.join(F.broadcast(spans) if size <= broadcast_bytes else spans.hint("merge"), F.col("_document_row") == F.col("_row"), "left")
            .withColumn("_kept", keep("_text", F.col("_spans.starts"), F.col("_spans.lengths")))
            .select(*[F.col("_document")[c].alias(c) for c in documents.columns if c != "kept"], F.col("_kept").alias("kept")))
