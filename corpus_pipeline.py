"""Prepares a text corpus for training a language model.

Each stage takes ``(spark, docs, root)`` and returns what it keeps; ``root`` holds the other
tables. Between stages the documents are written to the shared folder and read again, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import encode_column
from ledgerline.llm.contained_items import contained_items
from ledgerline.llm.jobs import table, word_vocabulary
from ledgerline.llm.languages import UNDETERMINED, identify_language, language_profiles
from ledgerline.llm.near_duplicates import keep_one_per_class
from ledgerline.llm.repeated_passages import remove_repeats
from ledgerline.operators.lineage import materialize


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be made out, as they have no letters; NULL and empty texts go too.

    Missing labels cost no document: texts in a language or script without labelled rows stay.
    """
    letters = F.col("text").rlike(r"\p{L}")
    if docs.filter(letters & F.col("lang").isNotNull()).isEmpty():
        return docs.filter(letters)
    guess = identify_language(language_profiles(docs))
    # The guess isn't used after the filter, so that it is made once for each text.
    found = docs.select(F.struct("*").alias("doc"), guess.alias("guess")).filter(F.col("guess.lang") != UNDETERMINED)
    return found.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates; of repeated rows one, and all texts without words."""
    return keep_one_per_class(docs)


def new_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 20 words that stand earlier in the corpus; documents left without words go.

    Documents without repeats keep their text as it is, NULL included. ``n_chars`` follows the text.
    """
    parts = remove_repeats(docs.select("doc_id", "text", F.struct("*").alias("doc"))).select("doc", "kept")
    cut = F.col("kept.n_removed") > 0
    changed = {"text": F.when(cut, F.col("kept.text")).otherwise(F.col("doc.text"))}
    changed["n_chars"] = F.char_length(changed["text"]).cast("long")
    return (parts.filter(~cut | (F.col("kept.text") != ""))
            .select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item; a NULL or empty text holds none.

    Items under five words don't count, since documents that never saw the benchmark use such phrases too.
    """
    held = contained_items(table(spark, root, "benchmark"), min_words=5)
    return (docs.select(F.struct("*").alias("doc"), F.size(held).alias("held")).filter("held = 0")
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns]))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's token ids and their number (none for NULL); columns of these names are replaced."""
    return docs.withColumn("token_ids", encode_column("text", word_vocabulary())).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", new_passages),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
