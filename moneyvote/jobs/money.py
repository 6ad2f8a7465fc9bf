"""Jobs attributing contribution money. Each takes ``(spark, tables_root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneyvote.plans import finance
from moneyvote.plans.pipeline import ElectionPipeline, Params
from moneyvote.sources.storage import new_run_dir
from moneyvote.sources.tables import Tables

# Money audits see every row of the tables, whatever its cycle.
ALL_CYCLES = Params(cycles=None)


def _pipeline(spark: SparkSession, root: str) -> ElectionPipeline:
    return ElectionPipeline.from_tables(spark, root, ALL_CYCLES)


def committee_totals(spark: SparkSession, root: str) -> DataFrame:
    """Net money per committee and cycle, written as a table and returned from it."""
    totals = finance.committee_totals(Tables(spark, root).contributions)
    path = f"{new_run_dir(spark, 'committee_totals')}/committee_totals"
    totals.write.parquet(path)
    return spark.read.parquet(path)


def link_committees(spark: SparkSession, root: str) -> DataFrame:
    """Clean candidates attached to their linked committees."""
    return _pipeline(spark, root).linked


def linked_committee_money(spark: SparkSession, root: str) -> DataFrame:
    """Each candidate-committee link with the committee's money of the link's cycle."""
    return _pipeline(spark, root).linked_money


def candidate_totals(spark: SparkSession, root: str) -> DataFrame:
    """Money per candidate and election."""
    return _pipeline(spark, root).candidate_totals


def candidate_money_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Money per candidate and election, by the cycle that carried it."""
    return finance.candidate_money_by_cycle(_pipeline(spark, root).linked_money)


def candidate_finances(spark: SparkSession, root: str) -> DataFrame:
    """Clean candidates with their attributed money."""
    return _pipeline(spark, root).finances


def race_max_amount(spark: SparkSession, root: str) -> DataFrame:
    """Largest money total per race."""
    return finance.race_max_amount(_pipeline(spark, root).finances)


def top_fundraisers(spark: SparkSession, root: str) -> DataFrame:
    """Finances with the race's top fundraiser flagged."""
    return _pipeline(spark, root).top


def shared_committees(spark: SparkSession, root: str) -> DataFrame:
    """Committees linked to several candidates in one cycle, with their money."""
    t = Tables(spark, root)
    return finance.shared_committees(t.committee_links, finance.committee_totals(t.contributions))


def unlinked_money_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle, money whose committee has no link in that cycle."""
    t = Tables(spark, root)
    return finance.unlinked_money_by_cycle(finance.committee_totals(t.contributions), t.committee_links)


def repeated_contribution_records(spark: SparkSession, root: str) -> DataFrame:
    """Contribution records present more than once, with the money counted twice."""
    return finance.repeated_contribution_records(Tables(spark, root).contributions)


def approx_distinct_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct contributors per committee and cycle."""
    return finance.approx_distinct_contributors(Tables(spark, root).contributions)


def money_by_contributor_state(spark: SparkSession, root: str) -> DataFrame:
    """Where each committee's money comes from, by contributor state."""
    return finance.money_by_contributor_state(Tables(spark, root).contributions)


def refund_share_by_committee(spark: SparkSession, root: str) -> DataFrame:
    """Share of each committee's gross receipts returned as refunds."""
    return finance.refund_share_by_committee(Tables(spark, root).contributions)


def late_filed_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Contributions dated before the cycle of the file that carried them."""
    return finance.late_filed_contributions(Tables(spark, root).contributions)


def fundraising_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Money per candidate, election and month, with its running total."""
    pipe = _pipeline(spark, root)
    return finance.fundraising_timeline(pipe.linked, pipe.contributions)


def home_state_money_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each House and Senate candidate's money given in the state of the race."""
    pipe = _pipeline(spark, root)
    return finance.home_state_money_share(pipe.current, pipe.committee_links,
                                          finance.money_by_contributor_state(pipe.contributions))


def top_fundraiser_recount(spark: SparkSession, root: str) -> DataFrame:
    """Races whose top fundraiser changes without memo entries and copied records.

    The committee totals and the clean registry are saved, as both counts read them.
    """
    pipe = _pipeline(spark, root)
    folder = new_run_dir(spark, "top_fundraiser_recount")
    totals = pipe.save_stage("committee_totals", finance.recounted_committee_totals(pipe.contributions), folder)
    current = pipe.save_stage("current_candidates", pipe.current, folder)
    linked = finance.link_committees(current, pipe.committee_links)

    def top(amounts: DataFrame) -> DataFrame:
        money = finance.candidate_totals(finance.linked_committee_money(linked, amounts))
        return finance.top_fundraisers(finance.candidate_finances(current, money))

    return finance.changed_top_fundraisers(top(totals.withColumnRenamed("amt_filed", "amt")),
                                           top(totals.where("remains").withColumnRenamed("amt_recount", "amt")))
