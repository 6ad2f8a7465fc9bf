"""Whole jobs over the ``documents`` table under a root folder, taking (spark, root)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyvote.llm import (bit_fingerprints, fill_in_middle, mixing, near_copies, packing, phrases, quality_scorer,
                           quality_votes, repeated_passages, sharding, spot_signatures, surrogates, toxicity)
from moneyvote.sources.tables import load_table


def _digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them."""
    return spot_signatures.fingerprint_edits(load_table(spark, root, "documents"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with sources weighted 5, 2, 1 in turn takes."""
    return mixing.mix_sources(load_table(spark, root, "documents"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a scorer trained on weak labels."""
    return quality_scorer.score_quality(load_table(spark, root, "documents"))


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled rows that are not held out."""
    return toxicity.score_toxicity(load_table(spark, root, "documents"), load_table(spark, root, "labels"))


def replace_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets."""
    return surrogates.with_surrogates(load_table(spark, root, "documents").select("doc_id", "text"))


def classify_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_copies.near_copy_classes(load_table(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of earlier documents, as counts and a digest."""
    kept = repeated_passages.drop_repeated_passages(load_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest("kept_text").alias("kept_sha256"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document; shards have equal row counts and keep equal texts together."""
    placed = sharding.balanced_shards(load_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the weighted quality rules keep it."""
    return quality_votes.judge_quality(load_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training windows."""
    return packing.pack_documents(load_table(spark, root, "documents"))


def reshape_for_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut for filling in its middle, as lengths and digests of the result and of the text restored from it."""
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    reshaped = fill_in_middle.fill_in_middle(docs).drop("text").withColumn("output_sha256", _digest("output"))
    restored = fill_in_middle.restore_texts(reshaped)
    return restored.withColumn("restored_sha256", _digest("output")).drop("output")


def group_close_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the least document reached over fingerprints that differ in two bits or fewer."""
    groups = bit_fingerprints.fingerprint_groups(load_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def rank_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most, with the counts behind their scores."""
    return phrases.collocations(load_table(spark, root, "documents"))
