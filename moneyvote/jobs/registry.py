"""Jobs over the candidate registry. Each takes ``(spark, tables_root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneyvote.functions.values import decode_party
from moneyvote.operators import groups
from moneyvote.plans import candidates as cand
from moneyvote.sources.storage import new_run_dir
from moneyvote.sources.tables import Tables


def split_registry_names(spark: SparkSession, root: str) -> DataFrame:
    """Registry names ``LAST, FIRST M`` split into first, last and full name."""
    named = cand.with_names(Tables(spark, root).candidates)
    return named.select("cand_id", "file_yr", "cand_name", *cand.NAME_COLUMNS)


def decode_candidate_party(spark: SparkSession, root: str) -> DataFrame:
    """Registry party code decoded to the label results use."""
    c = Tables(spark, root).candidates
    return c.select("cand_id", "file_yr", "cand_pty_affiliation",
                    decode_party("cand_pty_affiliation").alias("party"))


def distinct_ids_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Distinct candidate ids per registry natural key."""
    return cand.distinct_ids_per_key(Tables(spark, root).candidates)


def ambiguous_candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys shared by several candidate ids, which linkage must drop."""
    return cand.ambiguous_candidate_keys(Tables(spark, root).candidates)


def distinct_candidate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Registry without exact repeated rows."""
    return groups.distinct_rows(Tables(spark, root).candidates)


def unambiguous_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows whose natural key names one id, deduplicated."""
    return cand.unambiguous_candidates(Tables(spark, root).candidates)


def latest_file_year(spark: SparkSession, root: str) -> DataFrame:
    """Newest filing cycle per candidate and election among unambiguous rows."""
    return cand.latest_file_year(cand.unambiguous_candidates(Tables(spark, root).candidates))


def latest_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Unambiguous rows of the newest cycle per candidate and election."""
    return cand.latest_candidates(cand.unambiguous_candidates(Tables(spark, root).candidates))


def current_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Clean registry, written as a Parquet table and returned from it."""
    clean = cand.current_candidates(Tables(spark, root).candidates)
    path = f"{new_run_dir(spark, 'current_candidates')}/current_candidates"
    clean.write.parquet(path)
    return spark.read.parquet(path)

