"""Physical plan checks: pruned scans, pushed filters, no Python, no cross products."""

from __future__ import annotations

import re

from moneyvote.plans import finance
from moneyvote.plans.pipeline import ElectionPipeline
from moneyvote.sources.tables import Tables


def plan_of(df) -> str:
    """The executed plan; after an adaptive run, its final part only."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


def test_committee_totals_reads_three_columns_and_aggregates_partially(spark, data_dir):
    plan = plan_of(finance.committee_totals(Tables(spark, f"{data_dir}/sf0.001").contributions))
    (scan,) = scans(plan, "contributions")
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["cmte_id", "file_yr", "transaction_amt"]
    assert "partial_sum" in plan


def test_report_plan_has_one_contribution_scan_and_no_python(spark, data_dir):
    pipe = ElectionPipeline.from_tables(spark, f"{data_dir}/sf0.001")
    combined = pipe.combined()
    combined.collect()
    plan = plan_of(combined)
    # The three report branches share the committee-totals stage: the
    # contributions are scanned once and the other branches reuse the exchange.
    assert "isFinalPlan=true" in plan
    assert len(scans(plan, "contributions")) == 1
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_cycle_filter_reaches_the_scan(spark, data_dir):
    pipe = ElectionPipeline.from_tables(spark, f"{data_dir}/sf0.001")
    plan = plan_of(pipe.current)
    (scan,) = scans(plan, "candidates")[:1]
    assert "PushedFilters" in scan and "file_yr" in scan.split("PushedFilters")[1]


def test_scale_settings_follow_input_size(spark, data_dir):
    from moneyvote.sources.tuning import apply_scale_settings, shuffle_partitions_for
    assert shuffle_partitions_for(100 * 2**40, 8000) == 4 * 8000
    assert shuffle_partitions_for(10, 8) == 8
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        settings = apply_scale_settings(spark, [f"{data_dir}/sf0.001"])
        assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= 1
    finally:
        for key in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"):
            spark.conf.unset(key)
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_tolerant_linkage_forms_pairs_only_by_equi_joins(spark, data_dir):
    from moneyvote.plans import linkage
    pipe = ElectionPipeline.from_tables(spark, f"{data_dir}/sf0.001")
    funded = pipe.current.join(pipe.candidate_totals.select("cand_id", "cand_election_yr"),
                               ["cand_id", "cand_election_yr"], "left_semi")
    plan = plan_of(linkage.fuzzy_linkage(funded, pipe.house_clean, pipe.senate_clean, pipe.president_clean))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan
