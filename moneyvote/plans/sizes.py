"""How large contributions are, kept current without reading older cycles again.

Each committee and cycle keeps a quantile sketch: a summary of bounded size from which any
quantile can be estimated, and which merges with others. A new cycle, or late rows of an
old one, is summarised once and added to the store; quantiles up to a cycle come from the
merged summaries. Sketches are built in every task before the shuffle, so a committee with
a large share of all rows arrives as a few summaries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyvote.plans.finance import COMMITTEE_KEY

# Up to this many amounts are kept as they are; beyond, ranks are off by about 0.2 % of the rows.
SKETCH_SIZE = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SUMMARY = "cmte_id string, n bigint, sketch binary, file_yr string"


def add_to_store(contributions: DataFrame, folder: str, size: int = SKETCH_SIZE) -> None:
    """Summarise the positive amounts of ``contributions`` and add them to the store in ``folder``."""
    amount = F.col("transaction_amt").cast("bigint")
    summary = contributions.where("transaction_amt > 0").groupBy(*COMMITTEE_KEY).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint(amount, size).alias("sketch"))
    summary.write.mode("append").partitionBy("file_yr").parquet(folder)


def size_quantiles(spark: SparkSession, folder: str, quantiles: Mapping[str, float] = QUANTILES) -> DataFrame:
    """Number of contributions and quantiles of their sizes per committee up to each of its cycles."""
    store = spark.read.schema(_SUMMARY).parquet(folder)
    upto = store.select(*COMMITTEE_KEY).distinct().join(store.withColumnRenamed("file_yr", "earlier"), "cmte_id").where(
        "earlier <= file_yr")
    merged = upto.groupBy(*COMMITTEE_KEY).agg(F.sum("n").alias("n_contributions"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(*COMMITTEE_KEY, "n_contributions", *(
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name) for name, q in quantiles.items()))
