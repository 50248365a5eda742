"""Documents that share most of their word shingles, found by banded min-hashes.

Every document has several bands (trees) of min-hashes; two documents meet if all min-hashes of
a band agree. The number of min-hashes in a band is the largest that still finds pairs at the
threshold with the wanted recall. Documents that meet anywhere form a candidate group, and only
there are shingle sets compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.flat_words import FlatWords, mix, short_batches, text_slices
from ledgerline.llm.minhash import reordered
from ledgerline.operators.lineage import materialize

SHINGLE = 5
_BLOCK = 256


def match_depth(threshold: float, trees: int, recall: float, full: int = 10) -> int:
    """The longest signature prefix by which pairs at ``threshold`` meet in some tree with ``recall``."""
    depth = full
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def _sign(trees: int, depth: int) -> Callable:
    """Each text's fingerprint (of all its words) and its prefix in every tree."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            flat = FlatWords(texts)
            starts, text, ends = flat.windows(SHINGLE, short=True)
            filled = np.flatnonzero(flat.counts)
            prefix = np.zeros((trees, len(filled)), np.uint64)
            if len(filled):
                first = np.searchsorted(text, filled)
                for number, order in enumerate(reordered(flat.window_hashes(starts, ends), trees * depth)):
                    tree = number // depth
                    prefix[tree] = mix(prefix[tree] + np.minimum.reduceat(order, first))
            whole = [flat.window_hashes(flat.first[filled], flat.first[filled + 1], n).view(np.int64) for n in (0, 1)]
            kept = rows.take(pa.array(filled))
            yield pa.RecordBatch.from_arrays(
                [kept.column("doc"), kept.column("source"), pa.array(whole[0]), pa.array(whole[1]),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * trees, pa.int32()),
                                          pa.array(prefix.T.ravel().view(np.int64)))],
                names=["doc", "source", "node", "check", "prefixes"])
    return sign


def _shared_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct shingles of each text, and how many every two texts share."""
    flat = FlatWords(texts)
    starts, text, ends = flat.windows(SHINGLE, short=True)
    shingles = flat.window_hashes(starts, ends)
    order = np.lexsort((text, shingles))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    sizes = np.bincount(text, minlength=len(texts))
    column = np.cumsum(np.diff(shingles, prepend=shingles[:1]) != 0)
    common = np.bincount(column)[column] > 1
    text, column = text[common], np.unique(column[common], return_inverse=True)[1]
    shared = np.zeros((len(texts), len(texts)))
    step = max(1, 4_000_000 // len(texts))
    for start in range(0, column[-1] + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [start, start + step])
        has = np.zeros((len(texts), step), np.float32)
        has[text[low:high], column[low:high] - start] = 1
        shared += has @ has.T
    return sizes, shared


def _compare_block(threshold: float) -> Callable:
    """Exact links inside one pair of blocks: per text its number of links and the block's smallest linked text."""
    def compare(block: pa.Table) -> pa.Table:
        node, part = block["node"].to_numpy(), block["part"].to_numpy()
        copies = block["copies"].to_numpy()
        sizes, shared = _shared_counts(block["text"].to_pylist())
        linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
        if block["left"][0].as_py() != block["right"][0].as_py():
            linked &= part[:, None] != part[None, :]
        np.fill_diagonal(linked, False)
        # Spread the smallest node along the links: a few rounds reach all of a block.
        root = node.copy()
        while True:
            best = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            lower = np.minimum(root, best)
            if (lower == root).all():
                break
            root = lower
        return pa.table({"node": node, "links": (linked * copies[None, :]).sum(axis=1).astype(np.int64), "root": root})
    return compare


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8, trees: int = 16, recall: float = 0.999,
                           key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its class of near duplicates and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles
    is at least ``threshold``; classes are the connected components of all links. Returns
    ``doc_id`` (the key), ``source`` (a hash of the text), ``class_id`` (the smallest key in
    the class), ``links`` and ``first`` (true for one key and text of each class). Equal texts are
    compared once, as one; a text of one to four words is a single shingle. Documents
    without words have no links and a class of their own, under their own key. Keys are integers;
    repeated rows each get a row.
    """
    short_batches(documents.sparkSession)
    depth = match_depth(threshold, trees, recall)
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.xxhash64(F.col(text)).alias("source"),
                             F.col(text).cast("binary").alias("text"))
    signed = materialize(texts.mapInArrow(_sign(trees, depth), "doc long, source long, node long, check long, "
                                          "prefixes array<long>"), "signatures")
    nodes = materialize(signed.groupBy("node", "check").agg(
        F.min(F.struct("doc", "source")).alias("first"), F.count(F.lit(1)).alias("copies"),
        F.any_value("prefixes").alias("prefixes")), "texts")

    meeting = nodes.select("node", F.posexplode("prefixes").alias("tree", "prefix"))
    hubs = (meeting.groupBy("tree", "prefix").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).drop("_n"))
    candidates = connected_components(meeting.join(hubs, ["tree", "prefix"])
                                      .select(F.col("node").alias("a"), F.col("hub").alias("b")))
    groups = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct())
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("parts"))
    members = (groups.join(sizes, "root").join(nodes.select("node", "first", "copies"), "node")
               .select("node", "root", "parts", "copies", F.col("first.doc").alias("doc"), F.col("first.source").alias("source")))

    # A group of many texts is cut into parts; every two parts meet in one task.
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
        F.least(i, F.col("part")).alias("left"), F.greatest(i, F.col("part")).alias("right")))
    full = (members.withColumnsRenamed({"doc": "_doc", "source": "_source"})
            .join(texts, F.col("_doc").eqNullSafe(F.col("doc")) & (F.col("_source") == F.col("source")))
            .dropDuplicates(["_doc", "_source"]))
    compared = materialize(
        full.withColumn("part", part).withColumn("pair", F.explode(others))
        .select("root", "pair.left", "pair.right", "part", "node", "copies", "text")
        .groupBy("root", "left", "right").applyInArrow(_compare_block(threshold), "node long, links long, root long"),
        "links")

    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("_others"))
    placed = (nodes.select("node", "first", "copies").join(classes, "node", "left").join(links, "node", "left")
              .select("node", F.coalesce("root", "node").alias("root"), "first",
                      (F.col("copies") - 1 + F.coalesce("_others", F.lit(0))).alias("links")))
    leaders = placed.groupBy("root").agg(F.min("first").alias("leader"))
    found = signed.select("doc", "source", "node").join(placed.join(leaders, "root").select("node", "leader", "links"), "node")
    rows = found.select(F.col("doc").alias("doc_id"), "source", F.col("leader.doc").alias("class_id"), "links",
                        F.struct("doc", "source").eqNullSafe(F.col("leader")).alias("first"))
    wordless = texts.filter(~F.coalesce(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return rows.unionByName(wordless.select(F.col("doc").alias("doc_id"), "source", F.col("doc").alias("class_id"),
                                            F.lit(0).cast("long").alias("links"), F.lit(True).alias("first")))


def keep_one_per_class(documents: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest key stays.

    Documents without words all stay; options as in :func:`near_duplicate_classes`.
    """
    firsts = (near_duplicate_classes(documents, key=key, text=text, **options).filter("first")
              .select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source")).distinct())
    # The documents travel as one column, so none of theirs can clash with those used here.
    whole = documents.select(F.struct("*").alias("_document"), F.col(key).cast("long").alias("_key"), F.xxhash64(F.col(text)).alias("_text_hash"))
    return (whole.join(firsts, F.col("_key").eqNullSafe(F.col("_doc")) & (F.col("_text_hash") == F.col("_source")))
            .dropDuplicates(["_doc", "_source"]).select(*[F.col("_document")[c].alias(c) for c in documents.columns]))
