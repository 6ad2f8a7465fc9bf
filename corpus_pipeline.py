"""From raw documents to packed training windows.

``run(spark, root)`` filters, deduplicates, disguises, mixes and packs the ``documents``
table under ``root``. Each stage is written before the next one reads it, so a stopped
executor never costs more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyvote.llm import mixing, near_copies, packing, quality_votes, surrogates
from moneyvote.llm.saved import saved
from moneyvote.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the weighted quality rules reject."""
    return quality_votes.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.one_of_each(docs)


def disguise_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and secrets in all texts; ``n_chars`` follows the new text."""
    replaced = surrogates.with_surrogates(docs).drop("n_replaced")
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return replaced


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    return mixing.mixed_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize all texts and pack them into windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near copies", drop_near_copies),
    ("private data", disguise_private_data),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed windows of the documents under ``root``."""
    docs = load_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
