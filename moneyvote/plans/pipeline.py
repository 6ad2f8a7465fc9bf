"""The whole money-versus-votes pipeline over one set of input tables.

``ElectionPipeline`` wires the plans together once, so every job asks for the
stage it needs (clean registry, candidate totals, cleaned results, matches,
reports) and shares the same definitions. Stages are lazy DataFrames; a job
that feeds several outputs from one stage materialises it with
:meth:`ElectionPipeline.save_stage`, which writes it under the session's shared
checkpoint folder and reads it back, cutting the lineage so that each output
does not recompute the contribution scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyvote.operators import groups
from moneyvote.plans import candidates as cand
from moneyvote.plans import finance, reports, results
from moneyvote.sources.tables import Tables

DEFAULT_CYCLES = ("2008", "2010", "2012", "2014", "2016", "2018")


@dataclass(frozen=True)
class Params:
    """Rule parameters; the defaults are the established report settings."""

    cycles: tuple[str, ...] | None = DEFAULT_CYCLES
    parties: tuple[str, ...] = results.MAJOR_PARTIES
    first_year: int = results.FIRST_YEAR
    blocked_ids: tuple[str, ...] = cand.DEFAULT_BLOCKED_IDS
    forced_winner: tuple[str, str, str] | None = results.DEFAULT_FORCED_WINNER
    vetoed_surname: str | None = results.DEFAULT_VETOED_SURNAME
    # Plan of the group tests over the bounded tables (registry, results,
    # finances): "window" (one shuffle per key) or "aggregate" (partial
    # aggregation joined back; use it if one race or key could hold a large
    # share of those tables). Both give the same rows.
    group_strategy: str = groups.WINDOW


@dataclass
class ElectionPipeline:
    """Stages of the pipeline over given input DataFrames."""

    contributions: DataFrame
    committee_links: DataFrame
    candidates: DataFrame
    house_results: DataFrame | None = None
    senate_results: DataFrame | None = None
    president_results: DataFrame | None = None
    params: Params = field(default_factory=Params)

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, params: Params | None = None) -> ElectionPipeline:
        t = Tables(spark, root)
        return cls(t.contributions, t.committee_links, t.candidates, t.house_results,
                   t.senate_results, t.president_results, params or Params())

    def _cycles(self, df: DataFrame) -> DataFrame:
        cycles = self.params.cycles
        return df if cycles is None else df.where(F.col("file_yr").isin(list(cycles)))

    # registry and money ---------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return cand.current_candidates(self._cycles(self.candidates), self.params.blocked_ids,
                                       self.params.group_strategy)

    @cached_property
    def committee_totals(self) -> DataFrame:
        return finance.committee_totals(self._cycles(self.contributions))

    @cached_property
    def linked(self) -> DataFrame:
        return finance.link_committees(self.current, self._cycles(self.committee_links))

    @cached_property
    def linked_money(self) -> DataFrame:
        return finance.linked_committee_money(self.linked, self.committee_totals)

    @cached_property
    def candidate_totals(self) -> DataFrame:
        return finance.candidate_totals(self.linked_money)

    @cached_property
    def finances(self) -> DataFrame:
        return finance.candidate_finances(self.current, self.candidate_totals)

    @cached_property
    def top(self) -> DataFrame:
        return finance.top_fundraisers(self.finances, self.params.group_strategy)

    # results ----------------------------------------------------------------
    @cached_property
    def house_clean(self) -> DataFrame:
        p = self.params
        return results.clean_results(self.house_results, results.HOUSE, p.parties, p.first_year,
                                     p.group_strategy)

    @cached_property
    def senate_clean(self) -> DataFrame:
        p = self.params
        return results.clean_results(self.senate_results, results.SENATE, p.parties, p.first_year,
                                     p.group_strategy)

    @cached_property
    def president_clean(self) -> DataFrame:
        p = self.params
        return results.clean_president_results(self.president_results, p.parties, p.first_year,
                                               p.forced_winner, p.vetoed_surname, p.group_strategy)

    # linkage and reports ---------------------------------------------------
    @cached_property
    def match_house(self) -> DataFrame:
        return reports.match_house(self.current, self.house_clean)

    @cached_property
    def match_senate(self) -> DataFrame:
        return reports.match_senate(self.current, self.senate_clean)

    @cached_property
    def match_president(self) -> DataFrame:
        return reports.match_president(self.current, self.president_clean)

    def report(self, office: str) -> DataFrame:
        if office == "H":
            return reports.house_report(self.top, self.match_house)
        if office == "S":
            return reports.senate_report(self.top, self.match_senate)
        if office == "P":
            return reports.president_report(self.top, self.match_president)
        raise ValueError(f"unknown office {office!r}")

    def reports(self, offices: Sequence[str] = ("H", "S", "P")) -> dict[str, DataFrame]:
        return {o: self.report(o) for o in offices}

    def combined(self, offices: Sequence[str] = ("H", "S", "P")) -> DataFrame:
        return reports.combined_reports(self.reports(offices))

    # materialisation -------------------------------------------------------
    def save_stage(self, name: str, df: DataFrame, folder: str) -> DataFrame:
        """Write ``df`` as Parquet under ``folder`` and return the saved copy."""
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.parquet(path)

    def with_saved_money(self, folder: str) -> ElectionPipeline:
        """Save the clean registry, and from it the top fundraisers, so several reports share them."""
        self.__dict__["current"] = self.save_stage("current_candidates", self.current, folder)
        self.__dict__["top"] = self.save_stage("top_fundraisers", self.top, folder)
        return self

    def with_saved_totals(self, folder: str) -> ElectionPipeline:
        """Save the committee totals, the only stage that reads the contributions."""
        self.__dict__["committee_totals"] = self.save_stage("committee_totals", self.committee_totals, folder)
        return self

    def with_batch(self, rows: DataFrame) -> ElectionPipeline:
        """The pipeline once the contribution ``rows`` are added; only these are summed anew."""
        rows = rows.select(*self.contributions.columns)
        later = replace(self, contributions=self.contributions.unionByName(rows))
        later.__dict__["current"] = self.current
        later.__dict__["committee_totals"] = finance.merged_totals(
            self.committee_totals, finance.committee_totals(self._cycles(rows)))
        return later
