"""Linkage and report jobs. Each takes ``(spark, tables_root)``.

Report jobs save the report as Parquet in a fresh run folder under the shared
checkpoint root, write the CSV folder (one data file, header line, failing if
the folder exists) from that saved copy, and return the saved copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneyvote.jobs.ingest import save_split_lines
from moneyvote.plans import assignment, finance, reports, results
from moneyvote.plans.pipeline import ElectionPipeline, Params
from moneyvote.sources.files import (read_candidates, read_contributions, read_linkages, read_results,
                                     write_report_csv)
from moneyvote.sources.lines import good_of_split
from moneyvote.sources.storage import new_run_dir
from moneyvote.sources.tables import Tables

REPORT_NAMES = {"H": "house_report", "S": "senate_report", "P": "president_report"}


def _pipeline(spark: SparkSession, root: str) -> ElectionPipeline:
    return ElectionPipeline.from_tables(spark, root)


def _all_cycles(spark: SparkSession, root: str) -> ElectionPipeline:
    """Linkage audits cover every filing cycle; only the reports are limited to some."""
    return ElectionPipeline.from_tables(spark, root, Params(cycles=None))


def match_house(spark: SparkSession, root: str) -> DataFrame:
    """Clean House candidates linked to cleaned House results."""
    return _all_cycles(spark, root).match_house


def match_senate(spark: SparkSession, root: str) -> DataFrame:
    """Clean Senate candidates linked to cleaned Senate results."""
    return _all_cycles(spark, root).match_senate


def match_president(spark: SparkSession, root: str) -> DataFrame:
    """Clean presidential candidates linked to national totals."""
    return _all_cycles(spark, root).match_president


def save_report(report: DataFrame, folder: str, name: str) -> DataFrame:
    """Save a report as Parquet, write its CSV folder from the saved copy, return the copy."""
    spark = report.sparkSession
    saved_path = f"{folder}/{name}.parquet"
    report.write.parquet(saved_path)
    saved = spark.read.parquet(saved_path)
    write_report_csv(saved, f"{folder}/{name}.csv")
    return saved


def _office_report_job(spark: SparkSession, root: str, office: str) -> DataFrame:
    name = REPORT_NAMES[office]
    return save_report(_pipeline(spark, root).report(office), new_run_dir(spark, name), name)


def house_report(spark: SparkSession, root: str) -> DataFrame:
    """Money raised beside votes won for every funded House candidate."""
    return _office_report_job(spark, root, "H")


def senate_report(spark: SparkSession, root: str) -> DataFrame:
    """Money raised beside votes won for every funded Senate candidate."""
    return _office_report_job(spark, root, "S")


def president_report(spark: SparkSession, root: str) -> DataFrame:
    """Money raised beside national popular vote for every funded presidential candidate."""
    return _office_report_job(spark, root, "P")


def house_outcome_matrix(spark: SparkSession, root: str) -> DataFrame:
    """In House races, how often the top fundraiser won: winner by top-fundraiser counts."""
    return reports.outcome_matrix(_pipeline(spark, root).report("H"))


def all_reports(spark: SparkSession, root: str, folder: str | None = None) -> dict[str, DataFrame]:
    """Write the three reports and their outcome matrices in one run."""
    return write_all_reports(_pipeline(spark, root), folder or new_run_dir(spark, "election_reports"))


def write_all_reports(pipe: ElectionPipeline, folder: str) -> dict[str, DataFrame]:
    """Write the three reports and their outcome matrices under ``folder``.

    Candidate money and the clean registry are computed once and saved; the
    three reports read the saved stages. Returns the saved reports by office.
    """
    pipe = pipe.with_saved_money(f"{folder}/stages")
    saved = {}
    for office, name in REPORT_NAMES.items():
        saved[office] = save_report(pipe.report(office), folder, name)
        write_report_csv(reports.outcome_matrix(saved[office]), f"{folder}/{name}_outcome_matrix.csv")
    return saved


def election_reports_all_offices(spark: SparkSession, root: str) -> DataFrame:
    """All three reports from one run, stacked with numeric votes."""
    return reports.combined_reports(all_reports(spark, root))


def take_in_batch(pipe: ElectionPipeline, lines: DataFrame, folder: str) -> DataFrame:
    """Publish the reports anew with a batch of raw filing lines and list what changed.

    Rejected lines and their reasons are saved in ``<folder>/lines/kind=quarantine``, the
    new reports in ``<folder>/reports``. The stored contributions are summed once; the
    new reports add only the sums of the batch.
    """
    good = good_of_split(save_split_lines(lines, folder))
    before = pipe.with_saved_totals(f"{folder}/before").with_saved_money(f"{folder}/before")
    after = before.with_batch(good)
    write_all_reports(after, f"{folder}/reports")
    return reports.changed_standings(before.top, after.top)


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Candidates whose money or lead changes with the newly received filing lines."""
    return take_in_batch(_pipeline(spark, root), Tables(spark, root).bulk_lines, new_run_dir(spark, "report_changes"))


def outcome_matrix_by_office(spark: SparkSession, root: str) -> DataFrame:
    """Winner by top-fundraiser counts for the three reports."""
    return reports.outcome_matrix_by_office(_pipeline(spark, root).combined())


def report_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Per-office checksums of the three reports."""
    return reports.report_checksums(_pipeline(spark, root).combined())


def top_fundraiser_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of matched top fundraisers who won, per office and election year."""
    return reports.top_fundraiser_win_rate(_pipeline(spark, root).combined())


def unmatched_funded_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Funded candidates the name-based linkage could not match."""
    return reports.unmatched_funded_candidates(_pipeline(spark, root).reports())


def unfunded_result_winners(spark: SparkSession, root: str) -> DataFrame:
    """Election winners no funded candidate matched."""
    p = _all_cycles(spark, root)
    return reports.unfunded_result_winners(p.current, p.finances, p.house_clean, p.senate_clean,
                                           p.president_clean)


def winner_fundraising_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Where each election winner stood among the fundraisers of the race."""
    pipe = _all_cycles(spark, root).with_saved_money(new_run_dir(spark, "winner_fundraising_ranks"))
    return finance.winner_fundraising_ranks(
        pipe.top, reports.matched_winners(pipe.match_house, pipe.match_senate, pipe.match_president))


def reports_from_files(spark: SparkSession, raw: str, out: str) -> dict[str, DataFrame]:
    """The three reports straight from the raw files in folder ``raw``.

    ``raw`` holds ``itcontYY.txt``, ``cclYY.txt`` and ``cnYY.txt`` for every cycle
    and ``HouseResults.csv``, ``SenateResults.csv`` and ``PresidentResults.csv``.
    Each bulk family is read in one scan; reports and outcome matrices are
    written under ``out`` (which must not exist yet).
    """
    pipe = ElectionPipeline(
        read_contributions(spark, f"{raw}/itcont*.txt"),
        read_linkages(spark, f"{raw}/ccl*.txt"),
        read_candidates(spark, f"{raw}/cn*.txt"),
        read_results(spark, f"{raw}/HouseResults.csv"),
        read_results(spark, f"{raw}/SenateResults.csv"),
        read_results(spark, f"{raw}/PresidentResults.csv"),
    )
    return write_all_reports(pipe, out)


def candidate_result_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Best one-to-one match of registered candidates to ballot lines within each race."""
    pipe = _all_cycles(spark, root)
    lines = assignment.ballot_lines(pipe.house_results, pipe.senate_results, results.national_votes(pipe.president_results))
    return assignment.assign_results(pipe.current, lines)
