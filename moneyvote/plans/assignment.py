"""The best one-to-one match of registered candidates to ballot lines.

Matching by surname gives namesakes in one race the same result. Here every candidate
takes at most one ballot line and every line goes to at most one candidate, so that the
names and parties of a race agree as well as they can together.

Spark finds and scores the possible pairs and deals them out by race. A race has a few
dozen candidates and lines, however many races there are, and is settled within its task.
"""

from __future__ import annotations

import math
from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyvote.functions.values import lenient_integer
from moneyvote.plans.results import general_stage_only

RACE = ["cand_office", "cand_election_yr", "cand_office_st", "cand_district"]
WORD_SCORE = 2
PARTY_SCORE = 1


def words(text: str) -> Column:
    """The distinct runs of letters, in upper case."""
    return F.array_distinct(F.regexp_extract_all(F.upper(text), F.lit(r"(\p{L}+)"), 1))


def ballot_lines(house: DataFrame, senate: DataFrame, national: DataFrame) -> DataFrame:
    """Race, candidate and ballot_party of every different line of the general elections."""
    def lines(results: DataFrame, office: str, state: Column, district: Column) -> DataFrame:
        return results.where("candidate is not null").select(
            F.lit(office).alias("cand_office"), F.col("year").alias("cand_election_yr"), state.alias("cand_office_st"),
            district.cast("int").alias("cand_district"), F.upper(F.trim("candidate")).alias("candidate"),
            F.upper(F.trim("party")).alias("ballot_party"))

    nowhere, whole_state = F.lit(""), F.lit(0)
    return lines(general_stage_only(house), "H", F.col("state_po"), lenient_integer("district")).unionByName(
        lines(general_stage_only(senate), "S", F.col("state_po"), whole_state)).unionByName(
        lines(national, "P", nowhere, whole_state)).distinct()


def best_assignment(scores: dict[str, dict[int, int]]) -> dict[str, int]:
    """Give each key at most one of the lines it has a score for, with the greatest total.

    Keys join one by one. A new key may take a line from another, which then looks for a
    line itself, and so on; the chain of moves that gains most is carried out.
    """
    holders: dict[int, str] = {}
    for new in scores:
        gain, moved = {new: 0}, {}  # gain if this key is left without a line, and who took it
        best, last, free = 0, new, None
        todo = deque([new])
        while todo:
            key = todo.popleft()
            for line, score in scores[key].items():
                holder, total = holders.get(line), gain[key] + score
                if holder is None:
                    if total > best:
                        best, last, free = total, key, line
                elif holder != key and total - scores[holder][line] > gain.get(holder, -math.inf):
                    gain[holder], moved[holder] = total - scores[holder][line], (key, line)
                    if gain[holder] > best:
                        best, last, free = gain[holder], holder, None
                    todo.append(holder)
        if free is not None:
            holders[free] = last
        while last != new:
            last, line = moved[last]
            holders[line] = last
    return {key: line for line, key in holders.items()}


def _settle(race: pd.DataFrame) -> pd.DataFrame:
    race = race.sort_values(["cand_id", "candidate", "ballot_party"], ignore_index=True)
    line = race.groupby(["candidate", "ballot_party"], dropna=False, sort=False).ngroup()
    scores: dict[str, dict[int, int]] = {}
    for key, number, score in zip(race["cand_id"], line, race["score"]):
        scores.setdefault(key, {})[number] = score
    return race[line == race["cand_id"].map(best_assignment(scores))]


def assign_results(current: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per race and candidate of ``current``, with the ballot line assigned or NULLs.

    A line is possible if it holds every word of the surname. It scores two for each word
    shared with the whole name and one for the same party; ``race_score`` is the total of
    the race. The parts that a race doesn't need are NULL: the district of a Senate race,
    state and district of a presidential one. A missing part that it needs matches nothing.
    """
    used = current.select(
        "cand_office", "cand_election_yr", F.when(F.col("cand_office") == "P", "").otherwise(F.col("cand_office_st")).alias("cand_office_st"),
        F.when(F.col("cand_office") == "H", F.col("cand_district")).otherwise(0).alias("cand_district"),
        "cand_id", "party", words("cand_name").alias("name"), words("last_name").alias("surname"))
    ballot = lines.withColumn("words", words("candidate"))
    pairs = used.join(ballot, RACE).where("size(surname) > 0 and size(array_except(surname, words)) = 0")
    score = WORD_SCORE * F.size(F.array_intersect("name", "words")) + F.when(F.col("party") == F.col("ballot_party"), PARTY_SCORE).otherwise(0)
    pairs = pairs.groupBy(*RACE, "cand_id", "candidate", "ballot_party").agg(F.max(score).alias("score"))
    settled = pairs.groupBy(*RACE).applyInPandas(_settle, pairs.schema)

    everyone = used.select(*RACE, "cand_id").distinct().join(settled, [*RACE, "cand_id"], "left")
    total = F.coalesce(F.sum("score").over(Window.partitionBy(*RACE)), F.lit(0))
    return everyone.select(
        "cand_office", "cand_election_yr", F.when(F.col("cand_office") != "P", F.col("cand_office_st")).alias("cand_office_st"),
        F.when(F.col("cand_office") == "H", F.col("cand_district")).alias("cand_district"),
        "cand_id", "candidate", "ballot_party", "score", total.cast("bigint").alias("race_score"))
