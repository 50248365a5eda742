"""Named jobs over the text, page and vector tables; each takes ``(spark, root)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import decode_column, encode_column
from ledgerline.llm.contained_items import contained_items
from ledgerline.llm.flat_words import short_batches
from ledgerline.llm.hash_tree import audit_records, record_digest
from ledgerline.llm.languages import identify_language, language_profiles
from ledgerline.llm.main_text import main_text
from ledgerline.llm.near_duplicates import near_duplicate_classes
from ledgerline.llm.neighbours import nearest
from ledgerline.llm.periodic_runs import periodic_runs
from ledgerline.llm.repeated_passages import remove_repeats
from ledgerline.llm.secrets import NOVEL, identifier_dictionary, secret_spans
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.text_scores import score_texts
from ledgerline.llm.web_archives import read_packages, write_packages
from ledgerline.session import shared_dir

SHARDS = 24


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_vocabulary(folder: str | None = None) -> str:
    """Content of the word-level BPE vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, against all vectors."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, and where it would go with one more shard."""
    placed = assign_shards(table(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    vocabulary = word_vocabulary()
    encoded = table(spark, root, "documents").select("doc_id", encode_column("text", vocabulary).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_column("ids", vocabulary).cast("binary"), 256).alias("decoded_sha256"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 20 words seen earlier are gone."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "kept.n_words", "kept.n_removed", F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicate_classes(table(spark, root, "documents")).select("doc_id", "class_id", "links")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item it holds, with the share of the item found."""
    held = contained_items(table(spark, root, "benchmark"))
    return (table(spark, root, "documents").select("doc_id", F.explode(held).alias("leak"))
            .select("doc_id", "leak.item_id", "leak.share"))


def held_out(key: str, folds: int) -> Column:
    """True for the one document in ``folds`` that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    documents = table(spark, root, "documents").withColumn("held_out", held_out("doc_id", 4))
    guess = identify_language(language_profiles(documents.filter(~F.col("held_out"))))
    return (documents.select("doc_id", "held_out", guess.alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is to a model that learned from six sevenths of them."""
    scores = score_texts(table(spark, root, "documents"), ~held_out("doc_id", 7))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), *scores.columns[2:])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the web archive of all pages says of each, after writing it and reading it back."""
    path = f"{shared_dir(spark).rstrip('/')}/web-archives/{uuid.uuid4().hex}"
    write_packages(table(spark, root, "pages"), path)
    return read_packages(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, root, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def audited_documents(documents: DataFrame, presented_text: str) -> DataFrame:
    """Seal all documents under one root, then check each as it is presented later.

    ``presented_text`` names the column with the text of the copy under check; its other
    values are those of the sealed document. Each language has a tree of its own.
    """
    digest = lambda text: record_digest("doc_id", "source", "lang", "n_chars", text)
    return audit_records(documents, "doc_id", digest("text"), digest(presented_text), F.col("lang"))


def documents_without_loops(documents: DataFrame) -> DataFrame:
    """Every document's runs of repeated phrases, the most repeated one, and a digest of what is left.

    ``exponent_milli`` is the number of periods in thousandths, rounded down. Where several runs hold equally
    many periods, the first one counts, and of those the one with the shortest period.
    """
    found = documents.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.runs", "found.text")
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
                    digest(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")).alias("runs_sha256"),
                    digest(F.col("text")).alias("collapsed_sha256")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many credentials of each known form every document holds, and where these and further ones stand."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    found = documents.select("doc_id", secret_spans("text", identifier_dictionary(documents)).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != NOVEL)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
