"""Analysis jobs on the matched reports. Each takes ``(spark, tables_root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneyvote.plans import linkage, model
from moneyvote.plans.pipeline import ElectionPipeline, Params
from moneyvote.sources.storage import new_run_dir


def money_win_model(spark: SparkSession, root: str) -> DataFrame:
    """Logistic model of winning from the share of race money, with predictions."""
    pipe = ElectionPipeline.from_tables(spark, root)
    folder = new_run_dir(spark, "money_win_model")
    pipe.with_saved_money(f"{folder}/stages")
    combined = pipe.save_stage("combined_reports", pipe.combined(), folder)
    return model.money_win_model(combined, pipe.top)


def fuzzy_candidate_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Tolerant matches of funded candidates to results, flagging rows exact keys miss."""
    pipe = ElectionPipeline.from_tables(spark, root, Params(cycles=None))
    funded = pipe.current.join(pipe.candidate_totals.select("cand_id", "cand_election_yr"),
                               ["cand_id", "cand_election_yr"], "left_semi")
    return linkage.fuzzy_linkage(funded, pipe.house_clean, pipe.senate_clean, pipe.president_clean)
