"""Election results: winners, unique natural keys, and the cleaned tables for linkage.

House and Senate results have one row per ballot line. A race's winner is
picked among *all* general-election lines (minor parties and write-ins
included) before the party filter, so a race won by a third party has no major
party winner. Presidential results are summed nationally per name, party line
and spelling, and the popular-vote leader is then corrected by a fixed override
and veto.

Result tables are bounded (one row per ballot line; a race holds a handful of
lines), so the group tests over races and natural keys run as window
functions. Repeated natural keys are dropped whole (every member, even the winner) so the
later name-based join matches one to one. Upper-casing comes after that rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyvote.functions.names import split_ballot_name, split_inverted_name
from moneyvote.functions.values import lenient_integer, uppercase_columns
from moneyvote.operators import groups

MAJOR_PARTIES = ("democrat", "republican")
FIRST_YEAR = 2008
GENERAL_STAGE = "gen"

# Presidential winner correction: a forced winner (year, surname, party) and a
# vetoed surname, applied to the popular-vote leader flag.
DEFAULT_FORCED_WINNER = ("2016", "Trump", "republican")
DEFAULT_VETOED_SURNAME = "Clinton"


@dataclass(frozen=True)
class OfficeSpec:
    """What differs between House and Senate handling."""

    code: str
    race: tuple[str, ...]
    unique_key: tuple[str, ...]


HOUSE = OfficeSpec("H", ("state", "district", "year"),
                   ("year", "state_po", "office", "district", "party", "cand_last_name"))
SENATE = OfficeSpec("S", ("state", "year"),
                    ("year", "state_po", "office", "party", "cand_last_name"))
PRESIDENT_UNIQUE_KEY = ("year", "cand_office", "party", "cand_last_name")


def general_stage_only(df: DataFrame, stage: str = GENERAL_STAGE) -> DataFrame:
    """Keep general-election lines (exact, case-sensitive)."""
    return df.where(F.col("stage") == stage)


def major_parties_only(df: DataFrame, parties: Sequence[str] = MAJOR_PARTIES) -> DataFrame:
    """Lines of the given parties, compared exactly (case-sensitive)."""
    return df.where(F.col("party").isin(list(parties)))


def since_year(df: DataFrame, year: int = FIRST_YEAR, numeric: bool = False) -> DataFrame:
    """Lines with ``year >= year``: as text by default, or as a lenient integer."""
    if numeric:
        return df.where(lenient_integer("year") >= year)
    return df.where(F.col("year") >= F.lit(str(year)))


def major_parties_since(df: DataFrame, parties: Sequence[str] = MAJOR_PARTIES,
                        first_year: int = FIRST_YEAR) -> DataFrame:
    """Major-party lines with ``year >= first_year`` compared as text."""
    return since_year(major_parties_only(df, parties), first_year)


def votes_of(col: str = "candidatevotes"):
    """Lenient 64-bit vote count of a free-text column."""
    return lenient_integer(col)


def with_ballot_names(results: DataFrame, code: str) -> DataFrame:
    """Results with ``cand_office`` and the first and last name pieces."""
    return split_ballot_name(results.withColumn("cand_office", F.lit(code)), "candidate")


def race_max_votes(results: DataFrame, spec: OfficeSpec) -> DataFrame:
    """Highest lenient vote count per general-election race (non-NULL race parts)."""
    gen = general_stage_only(results).withColumn("__votes", votes_of())
    return groups.group_max(gen, list(spec.race), "__votes", "mx_votes")


def winners(results: DataFrame, spec: OfficeSpec, strategy: str = groups.WINDOW) -> DataFrame:
    """General-election lines with names and ``is_winner`` (ties all win)."""
    gen = with_ballot_names(general_stage_only(results), spec.code)
    return groups.flag_group_max(gen, list(spec.race), votes_of(), "is_winner", strategy)


def house_winners(house: DataFrame) -> DataFrame:
    """House general-election lines with ``is_winner`` per (state, district, year)."""
    return winners(house, HOUSE)


def senate_winners(senate: DataFrame) -> DataFrame:
    """Senate general-election lines with ``is_winner`` per (state, year)."""
    return winners(senate, SENATE)


def singleton_result_keys(winners_df: DataFrame, spec: OfficeSpec,
                          parties: Sequence[str] = MAJOR_PARTIES,
                          first_year: int = FIRST_YEAR) -> DataFrame:
    """Natural keys that occur exactly once among major-party lines since ``first_year``."""
    return groups.singleton_keys(major_parties_since(winners_df, parties, first_year),
                                 list(spec.unique_key))


def unique_results(winners_df: DataFrame, spec: OfficeSpec, parties: Sequence[str] = MAJOR_PARTIES,
                   first_year: int = FIRST_YEAR, strategy: str = groups.WINDOW) -> DataFrame:
    """Major-party lines since ``first_year`` whose natural key is not repeated."""
    return groups.keep_unique_keys(major_parties_since(winners_df, parties, first_year),
                                   list(spec.unique_key), strategy)


def unique_house_results(house_winners_df: DataFrame) -> DataFrame:
    """Major-party House lines since 2008 whose natural key is not repeated."""
    return unique_results(house_winners_df, HOUSE)


def unique_senate_results(senate_winners_df: DataFrame) -> DataFrame:
    """Major-party Senate lines since 2008 whose natural key is not repeated."""
    return unique_results(senate_winners_df, SENATE)


def clean_results(results: DataFrame, spec: OfficeSpec, parties: Sequence[str] = MAJOR_PARTIES,
                  first_year: int = FIRST_YEAR, strategy: str = groups.WINDOW) -> DataFrame:
    """House or Senate results ready for linkage: winners, unique keys, upper case."""
    return uppercase_columns(unique_results(winners(results, spec, strategy), spec, parties, first_year,
                                            strategy))


def national_votes(president: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """National popular vote per year, name parts, party line and spelling.

    Year is compared as a lenient integer; NULL grouping parts group together.
    """
    rows = (split_inverted_name(since_year(president, first_year, numeric=True), "candidate")
            .withColumn("cand_office", F.lit("P")))
    keys = ["year", "cand_first_name", "cand_last_name", "cand_office", "party", "candidate"]
    return rows.groupBy(*keys).agg(F.sum(votes_of()).alias("votes"))


def yearly_presidential_max(votes: DataFrame) -> DataFrame:
    """Largest national total per year."""
    return votes.groupBy("year").agg(F.max("votes").alias("mx_votes"))


def popular_vote_leaders(votes: DataFrame, strategy: str = groups.WINDOW) -> DataFrame:
    """National totals plus ``is_winner_most`` for each year's largest total."""
    return groups.flag_group_max(votes, ["year"], "votes", "is_winner_most", strategy)


def override_winners(leaders: DataFrame, forced: tuple[str, str, str] | None = DEFAULT_FORCED_WINNER,
                     vetoed: str | None = DEFAULT_VETOED_SURNAME) -> DataFrame:
    """``is_winner``: leader or forced winner, unless the surname is vetoed.

    Both tests are exact and case-sensitive. A NULL surname gives 0.
    """
    win = F.col("is_winner_most") == 1
    if forced is not None:
        year, surname, party = forced
        win = win | ((F.col("year") == year) & (F.col("cand_last_name") == surname)
                     & (F.col("party") == party))
    keep = F.col("cand_last_name").isNotNull()
    if vetoed is not None:
        keep = keep & (F.col("cand_last_name") != vetoed)
    return leaders.withColumn("is_winner", F.when(win & keep, 1).otherwise(0).cast("int"))


def president_winners(president: DataFrame, first_year: int = FIRST_YEAR,
                      forced: tuple[str, str, str] | None = DEFAULT_FORCED_WINNER,
                      vetoed: str | None = DEFAULT_VETOED_SURNAME,
                      strategy: str = groups.WINDOW) -> DataFrame:
    """National totals with the leader flag and the corrected winner flag."""
    leaders = popular_vote_leaders(national_votes(president, first_year), strategy)
    return override_winners(leaders, forced, vetoed)


def unique_president_results(winners_df: DataFrame, parties: Sequence[str] = MAJOR_PARTIES,
                             first_year: int = FIRST_YEAR, strategy: str = groups.WINDOW) -> DataFrame:
    """Major-party national totals since ``first_year`` whose key is not repeated."""
    return groups.keep_unique_keys(major_parties_since(winners_df, parties, first_year),
                                   list(PRESIDENT_UNIQUE_KEY), strategy)


def clean_president_results(president: DataFrame, parties: Sequence[str] = MAJOR_PARTIES,
                            first_year: int = FIRST_YEAR,
                            forced: tuple[str, str, str] | None = DEFAULT_FORCED_WINNER,
                            vetoed: str | None = DEFAULT_VETOED_SURNAME,
                            strategy: str = groups.WINDOW) -> DataFrame:
    """Presidential totals ready for linkage: winners, unique keys, upper case."""
    w = president_winners(president, first_year, forced, vetoed, strategy)
    return uppercase_columns(unique_president_results(w, parties, first_year, strategy))


def third_party_winners(house_winners_df: DataFrame, senate_winners_df: DataFrame,
                        president_winners_df: DataFrame, parties: Sequence[str] = MAJOR_PARTIES) -> DataFrame:
    """Winning lines of any party but the major ones, each once.

    Party names are compared without case and outer blanks; lines without a party are left
    out. State and district are NULL where the office has none.
    """
    no_text = F.lit(None).cast("string")
    layouts = ((house_winners_df, F.col("state_po"), F.col("district"), votes_of()),
               (senate_winners_df, F.col("state_po"), no_text, votes_of()),
               (president_winners_df, no_text, no_text, F.col("votes")))
    house, senate, president = (
        df.where((F.col("is_winner") == 1) & ~F.lower(F.trim("party")).isin(list(parties)))
        .select("cand_office", "year", state.alias("state_po"), district.alias("district"), "candidate", "party",
                votes.alias("votes"))
        for df, state, district, votes in layouts)
    return house.unionByName(senate).unionByName(president).distinct()


def dropped_keys(rows: DataFrame, code: str, key: Sequence[str]) -> DataFrame:
    """Keys removed by the no-repeated-key rule for one office, with row counts.

    Output columns are the common audit layout; key parts an office does not
    have are NULL.
    """
    audit = groups.repeated_keys(rows, list(key), "n_rows")
    cols = []
    for c in ("year", "state_po", "office", "district", "party", "cand_last_name"):
        cols.append(F.col(c) if c in key else F.lit(None).cast("string").alias(c))
    return audit.select(F.lit(code).alias("cand_office"), *cols, "n_rows")


def result_votes_all(house: DataFrame, senate: DataFrame, president: DataFrame) -> DataFrame:
    """Raw and lenient vote counts of every row of the three result tables."""
    parts = [df.select(F.lit(code).alias("cand_office"), "candidatevotes")
             for code, df in (("H", house), ("S", senate), ("P", president))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("votes", votes_of())
