"""Jobs about who gives. Each takes ``(spark, tables_root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneyvote.plans import contributors, finance, giving, leaning, sizes
from moneyvote.plans.pipeline import ElectionPipeline, Params
from moneyvote.sources.storage import new_run_dir, saved
from moneyvote.sources.tables import Tables


def contributor_identities(spark: SparkSession, root: str) -> DataFrame:
    """Contribution records with the contributor they were judged to come from."""
    return contributors.contributor_identities(Tables(spark, root).contributions)


def largest_contributors(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest contributors of each committee and cycle."""
    return giving.largest_contributors(Tables(spark, root).contributions)


def contribution_bursts(spark: SparkSession, root: str) -> DataFrame:
    """People of one employer giving to one committee within days of each other."""
    return giving.contribution_bursts(Tables(spark, root).contributions)


def registry_at_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Each linked contribution beside the registry entry of its candidate at that time."""
    t = Tables(spark, root)
    return giving.registry_at_contribution(t.contributions, t.committee_links, t.candidates)


def contribution_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and large contribution sizes per committee up to each cycle, from stored summaries."""
    store = f"{new_run_dir(spark, 'contribution_sizes')}/summaries"
    sizes.add_to_store(Tables(spark, root).contributions, store)
    return sizes.size_quantiles(spark, store)


def committee_party_leaning(spark: SparkSession, root: str) -> DataFrame:
    """Party leaning of every committee, judged by where else its contributors give."""
    pipe = ElectionPipeline.from_tables(spark, root, Params(cycles=None))
    current = saved(pipe.current, "current_candidates")
    fixed = leaning.party_committees(finance.link_committees(current, pipe.committee_links), current)
    return leaning.committee_leanings(pipe.contributions, fixed)
