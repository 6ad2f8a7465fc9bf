"""Record linkage of candidates to results, and the money-versus-votes reports.

Registry and results share no identifier, so candidates are matched on natural
keys: House on party, year, state, office, numeric district and surname; Senate
the same without district; President on year and surname only (a namesake of a
nominee inherits the nominee's result). The registry side is not upper-cased.

Reports are driven by money: every funded candidate appears, matched or not;
a candidate without linked money is absent even when it won. NULL result
columns mean "unmatched", not "lost".
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneyvote.functions.values import lenient_integer
from moneyvote.plans.candidates import for_office

CANDIDATE_KEY = ["cand_id", "cand_election_yr"]

_CONGRESS_MATCH = [("party", "party"), ("cand_election_yr", "year"), ("cand_office_st", "state_po"),
                   ("cand_office", "cand_office"), ("last_name", "cand_last_name")]

# Report layout shared by the three offices; the vote columns differ.
_REPORT_HEAD = [("cand_id", "cand_id"), ("candidate", "candidate"),
                ("first_name", "cand_first_name"), ("last_name", "cand_last_name"),
                ("full_name", "cand_full_name"), ("party", "party"),
                ("cand_election_yr", "cand_election_yr"), ("cand_office_st", "cand_office_st"),
                ("cand_office", "cand_office"), ("cand_district", "cand_district"),
                ("cand_ici", "cand_ici"), ("cand_status", "cand_status"),
                ("cand_city", "cand_city"), ("cand_zip", "cand_zip"), ("amt", "amt")]
CONGRESS_VOTE_COLUMNS = ["candidatevotes", "totalvotes"]
PRESIDENT_VOTE_COLUMNS = ["votes"]


def _match(candidates: DataFrame, results: DataFrame, pairs, extra=None) -> DataFrame:
    """Inner equi-join of candidate columns to result columns; NULLs never match."""
    r = results.alias("r")
    c = candidates.alias("c")
    cond = [F.col(f"c.{a}") == F.col(f"r.{b}") for a, b in pairs]
    if extra is not None:
        cond.append(extra)
    return c.join(r, on=cond, how="inner")


def match_house(current: DataFrame, house_clean: DataFrame) -> DataFrame:
    """House candidates linked to clean House results on six natural keys."""
    res = house_clean.withColumn("__district", lenient_integer("district"))
    joined = _match(for_office(current, "H"), res, _CONGRESS_MATCH,
                    F.col("c.cand_district") == F.col("r.__district"))
    return joined.select("c.cand_id", "c.cand_election_yr", "r.candidate", "r.candidatevotes",
                         "r.totalvotes", "r.district", "r.year", "r.special", "r.office",
                         "r.stage", "r.is_winner")


def match_senate(current: DataFrame, senate_clean: DataFrame) -> DataFrame:
    """Senate candidates linked to clean Senate results on five natural keys."""
    joined = _match(for_office(current, "S"), senate_clean, _CONGRESS_MATCH)
    return joined.select("c.cand_id", "c.cand_election_yr", "r.candidate", "r.candidatevotes",
                         "r.totalvotes", "r.year", "r.special", "r.office", "r.stage",
                         "r.is_winner")


def match_president(current: DataFrame, president_clean: DataFrame) -> DataFrame:
    """Presidential candidates linked to national totals by year and surname only."""
    joined = _match(for_office(current, "P"), president_clean,
                    [("cand_election_yr", "year"), ("last_name", "cand_last_name")])
    return joined.select("c.cand_id", "c.cand_election_yr", "r.candidate", "r.votes", "r.year",
                         "r.is_winner")


def matched_winners(house: DataFrame, senate: DataFrame, president: DataFrame) -> DataFrame:
    """Candidates whose matches hold a winning result, by office, id and election year."""
    house, senate, president = (
        df.where(F.col("is_winner") == 1).select(F.lit(office).alias("cand_office"), *CANDIDATE_KEY)
        for office, df in (("H", house), ("S", senate), ("P", president)))
    return house.unionByName(senate).unionByName(president)


def report_columns(df: DataFrame, office: str) -> DataFrame:
    """The ordered report projection: 19 columns for House and Senate, 18 for President.

    Registry name parts are renamed ``cand_first_name``, ``cand_last_name`` and
    ``cand_full_name``; the flags are INT.
    """
    vote_columns = PRESIDENT_VOTE_COLUMNS if office == "P" else CONGRESS_VOTE_COLUMNS
    cols = [F.col(src).alias(dst) for src, dst in _REPORT_HEAD]
    cols += [F.col(v) for v in vote_columns]
    cols += [F.col("is_winner").cast("int").alias("is_winner"), F.col("is_max").cast("int").alias("is_max")]
    return df.select(*cols)


def office_report(top: DataFrame, matched: DataFrame, office: str,
                  vote_columns: list[str]) -> DataFrame:
    """Funded candidates of one office beside their matched results (left join)."""
    funded = for_office(top, office)
    m = matched.select(*CANDIDATE_KEY, "candidate", *vote_columns, "is_winner")
    return report_columns(funded.join(m, on=CANDIDATE_KEY, how="left"), office)


def house_report(top: DataFrame, matched: DataFrame) -> DataFrame:
    return office_report(top, matched, "H", CONGRESS_VOTE_COLUMNS)


def senate_report(top: DataFrame, matched: DataFrame) -> DataFrame:
    return office_report(top, matched, "S", CONGRESS_VOTE_COLUMNS)


def president_report(top: DataFrame, matched: DataFrame) -> DataFrame:
    return office_report(top, matched, "P", PRESIDENT_VOTE_COLUMNS)


def outcome_matrix(report: DataFrame) -> DataFrame:
    """Row counts by (is_winner, is_max); a NULL ``is_winner`` is its own group."""
    return report.groupBy("is_winner", "is_max").agg(F.count(F.lit(1)).alias("count"))


def report_votes(report: DataFrame) -> Column:
    """Numeric votes of a report row: lenient ``candidatevotes`` or national ``votes``."""
    if "votes" in report.columns:
        return F.col("votes").cast("bigint")
    return lenient_integer("candidatevotes")


def combined_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """The three reports stacked: office, candidate, money, numeric votes and flags."""
    parts = [rep.select(F.lit(code).alias("cand_office"), "cand_id", "cand_election_yr", "amt",
                        report_votes(rep).alias("votes"), "is_winner", "is_max")
             for code, rep in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outcome_matrix_by_office(combined: DataFrame) -> DataFrame:
    """Winner by top-fundraiser counts per office."""
    return (combined.groupBy("cand_office", "is_winner", "is_max")
            .agg(F.count(F.lit(1)).alias("count")))


def report_checksums(combined: DataFrame, offices=("H", "S", "P")) -> DataFrame:
    """Per-office row count, money sum, flag counts and outcome-matrix size."""
    cells = combined.groupBy("cand_office", "is_winner", "is_max").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    every = combined.sparkSession.createDataFrame([(o,) for o in offices], "cand_office string")
    return every.join(cells, "cand_office", "left").groupBy("cand_office").agg(
        total(F.col("n")).alias("n_rows"),
        F.sum("amt").cast("bigint").alias("sum_amt"),
        total(F.when(F.col("is_winner").isNotNull(), F.col("n"))).alias("n_is_winner"),
        total(F.col("is_winner") * F.col("n")).alias("sum_is_winner"),
        total(F.col("is_max") * F.col("n")).alias("sum_is_max"),
        F.count("n").alias("matrix_rows"))


def _standings(top: DataFrame) -> DataFrame:
    """Money and lead of every candidate in the reports; a candidate may have several rows."""
    return (top.where(F.col("cand_office").isin("H", "S", "P")).groupBy("cand_office", *CANDIDATE_KEY)
            .agg(F.any_value("amt").cast("bigint").alias("amt"), F.max("is_max").cast("int").alias("is_max")))


def changed_standings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Candidates whose money or lead differs between two states of the top fundraisers.

    New candidates are listed too, with NULL before. Added contributions never take a
    candidate out of the reports, so ``after`` holds every candidate of ``before``.
    """
    old = _standings(before).select("cand_office", *CANDIDATE_KEY, F.col("amt").alias("amt_before"),
                                    F.col("is_max").alias("is_max_before"), F.lit(True).alias("__known"))
    both = _standings(after).join(old, ["cand_office", *CANDIDATE_KEY], "left")
    same = F.col("amt").eqNullSafe(F.col("amt_before")) & F.col("is_max").eqNullSafe(F.col("is_max_before"))
    return both.where(F.col("__known").isNull() | ~same).select(
        "cand_office", *CANDIDATE_KEY, "amt_before", F.col("amt").alias("amt_after"),
        "is_max_before", F.col("is_max").alias("is_max_after"))


def top_fundraiser_win_rate(combined: DataFrame) -> DataFrame:
    """Share of matched top fundraisers who won, per office and election year."""
    tops = combined.where((F.col("is_max") == 1) & F.col("is_winner").isNotNull())
    return (tops.groupBy("cand_office", "cand_election_yr")
            .agg(F.count(F.lit(1)).alias("n_top"),
                 F.sum(F.when(F.col("is_winner") == 1, 1).otherwise(0)).cast("bigint").alias("n_top_won"))
            .withColumn("win_share", F.col("n_top_won").cast("double") / F.col("n_top")))


def unmatched_funded_candidates(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Funded candidates the name-based linkage could not match, per office."""
    parts = [rep.where(F.col("candidate").isNull())
             .select(F.lit(code).alias("cand_office"), "cand_id", "cand_election_yr", "amt", "is_max")
             for code, rep in reports.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.groupBy("cand_office", "cand_id", "cand_election_yr")
            .agg(F.any_value("amt").alias("amt"), F.max("is_max").alias("is_max"),
                 F.count(F.lit(1)).alias("n_rows")))


def unfunded_result_winners(current: DataFrame, finances: DataFrame, house_clean: DataFrame,
                            senate_clean: DataFrame, president_clean: DataFrame) -> DataFrame:
    """Winning result lines that no funded candidate matches, per office.

    A winner is kept when no candidate present in the finances joins it with
    the office's own match keys (an anti-join, so every winner row is judged
    on its own and rows equal after upper-casing stay separate).
    """
    funded = current.join(finances.select(*CANDIDATE_KEY).distinct(), CANDIDATE_KEY, "left_semi")

    def unmatched(clean, code, pairs, extra_cols):
        w = clean.where(F.col("is_winner") == 1)
        if code == "H":
            w = w.withColumn("__district", lenient_integer("district"))
        cands = for_office(funded, code)
        cond = [F.col(f"w.{b}") == F.col(f"c.{a}") for a, b in pairs]
        if code == "H":
            cond.append(F.col("w.__district") == F.col("c.cand_district"))
        kept = w.alias("w").join(cands.alias("c"), on=cond, how="left_anti")
        cols = [F.lit(code).alias("cand_office"), F.col("year")]
        for c in ("state_po", "district"):
            cols.append(F.col(c) if c in extra_cols else F.lit(None).cast("string").alias(c))
        return kept.select(*cols, "candidate", "party")

    h = unmatched(house_clean, "H", _CONGRESS_MATCH, ("state_po", "district"))
    s = unmatched(senate_clean, "S", _CONGRESS_MATCH, ("state_po",))
    p = unmatched(president_clean, "P", [("cand_election_yr", "year"), ("last_name", "cand_last_name")], ())
    return h.unionByName(s).unionByName(p)
