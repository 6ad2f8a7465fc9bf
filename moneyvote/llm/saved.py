"""Intermediate tables, written where every executor can read them again.

A written table cuts the lineage, so a lost executor costs only its own tasks,
and work that several later steps need is done once.

Sums per key that are joined back to their rows are also written first. Straight from
the aggregation they would already lie by key, and Spark could not split the rows of a
hot key over several tasks; a join of two fresh shuffles is split where it is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from moneyvote.sources.storage import new_run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
