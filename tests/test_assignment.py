"""Candidates and ballot lines matched one to one, against brute force and on made-up races."""

from __future__ import annotations

import random
from itertools import permutations

from moneyvote.plans.assignment import assign_results, best_assignment, ballot_lines
from tests.conftest import rows_of


def test_best_assignment_beats_every_other():
    r = random.Random(4)
    for _ in range(400):
        lines = range(r.randrange(1, 6))
        scores = {f"c{k}": {n: r.randrange(1, 9) for n in lines if r.random() < 0.6} for k in range(r.randrange(1, 6))}
        found = best_assignment(scores)
        assert len(set(found.values())) == len(found)
        best = max(sum(scores[c].get(n, 0) for c, n in zip(scores, order))
                   for order in permutations([*lines, *range(-len(scores), 0)], len(scores)))
        assert sum(scores[c][n] for c, n in found.items()) == best


REGISTRY = "cand_office string, cand_election_yr string, cand_office_st string, cand_district int, cand_id string, party string, cand_name string, last_name string"
RESULTS = "year string, state_po string, district string, stage string, candidate string, party string"


def test_namesakes_get_lines_of_their_own(spark):
    house = [("2016", "NY", "1", "gen", "Ann B. Doe", "democrat"), ("2016", "NY", "1.0", "gen", "Ann B. Doe ", "Democrat"),
             ("2016", "NY", "1", "gen", "Bob Doe", "republican"), ("2016", "NY", "1", "pri", "Carl Doe", "other"),
             ("2016", "NY", "2", "gen", "Ann Doe", None), ("2016", "NY", None, "gen", "Ann Doe", None), ("2016", "NY", "1", "gen", None, None)]
    national = [("2016", "ROE, EVE", "green")]
    people = [("H", "2016", "NY", 1, "A", "DEMOCRAT", "DOE, ANN", "DOE"), ("H", "2016", "NY", 1, "A", "DEMOCRAT", "DOE, ANN B", "DOE"),
              ("H", "2016", "NY", 1, "B", "DEMOCRAT", "DOE, BOB", "DOE"), ("H", "2016", "NY", 1, "C", "NA", "DOE, CARL", "DOE"),
              ("H", "2016", "NY", None, "D", "NA", "DOE, ANN", "DOE"), ("H", "2016", "NY", 2, "E", "NA", "DOE-SMITH, ANN", "DOE-SMITH"),
              ("S", "2016", "NY", 1, "F", "NA", "DOE, ANN", "DOE"), ("P", "2016", "US", 0, "G", "NA", "ROE, EVE", "ROE"),
              ("P", "2016", "NY", 0, "G", "NA", "ROE, EVE", "ROE"), ("P", "2016", "US", 0, "H", "NA", "!", "!")]
    lines = ballot_lines(spark.createDataFrame(house, RESULTS), spark.createDataFrame([], RESULTS),
                         spark.createDataFrame(national, "year string, candidate string, party string"))
    found = rows_of(assign_results(spark.createDataFrame(people, REGISTRY), lines))
    race = ("H", "2016", "NY", 1)
    assert set(found) == {
        (*race, "A", "ANN B. DOE", "DEMOCRAT", 7, 11), (*race, "B", "BOB DOE", "REPUBLICAN", 4, 11), (*race, "C", None, None, None, 11),
        ("H", "2016", "NY", None, "D", None, None, None, 0), ("H", "2016", "NY", 2, "E", None, None, None, 0),
        ("S", "2016", "NY", None, "F", None, None, None, 0),
        ("P", "2016", None, None, "G", "ROE, EVE", "GREEN", 4, 4), ("P", "2016", None, None, "H", None, None, None, 4)}
    assert len(found) == 8
