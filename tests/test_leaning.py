"""Committee leanings against the exact solution of their equations, on made-up ties."""

from __future__ import annotations

import random

import numpy as np
import pytest

from moneyvote.plans.leaning import committee_leanings, party_committees
from tests.conftest import rows_of

SCHEMA = "cmte_id string, file_yr string, name string, zip_code string, transaction_amt int"


def _exact(ties, fixed):
    """Solve all equations of one cycle at once; committees without a chain to a fixed one are None."""
    givers, committees = {}, {}
    for c, who in ties:
        givers.setdefault(who, []).append(c)
        committees.setdefault(c, []).append(who)
    reached = set(fixed) & set(committees)
    while more := {c for r in reached for who in committees[r] for c in givers[who]} - reached:
        reached |= more
    order = {c: k for k, c in enumerate(sorted(reached))}
    a, b = np.eye(len(order)), np.zeros(len(order))
    for c, k in order.items():
        if c in fixed:
            b[k] = fixed[c]
            continue
        for who in committees[c]:
            for other in givers[who]:
                a[k, order[other]] -= 1 / len(committees[c]) / len(givers[who])
    return {c: None for c in committees} | dict(zip(order, np.linalg.solve(a, b).tolist()))


def test_leanings_solve_all_equations(spark):
    r = random.Random(6)
    ties = {(f"C{r.randrange(30)}", f"W{r.randrange(60)}") for _ in range(110)} | {("C1", "U1"), ("U", "U1"), ("V", "V1"), ("X", "V1")}
    ties |= {(f"L{k}", f"K{j}") for k in range(6) for j in (k, k + 1)} | {("C0", "K0")}  # a long chain
    fixed = {"C0": 1.0, "C5": 7.0, "C9": 7.0, "absent": 1.0}
    rows = [(c, "2016", who, "1", r.randrange(1, 9)) for c, who in ties for _ in range(2)]
    rows += [("V", "2016", "W1", "1", -5), ("V", "2016", None, "1", 5), ("V", "2016", "W2", "1", None), ("C0", "2018", "V1", "1", 5), ("V", "2018", "V1", "1", 5)]
    found = {(c, y): x for c, y, x in rows_of(committee_leanings(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c, "2016", x) for c, x in fixed.items()], "cmte_id string, file_yr string, fixed double")))}
    want = {(c, "2016"): x for c, x in _exact(sorted(ties), fixed).items()} | {("C0", "2018"): None, ("V", "2018"): None}
    assert found.keys() == want.keys() and want["V", "2016"] is None and want["L5", "2016"] is not None
    for key, value in want.items():
        assert found[key] == (None if value is None else pytest.approx(value, abs=0.001)), key


def test_only_committees_of_one_party_are_fixed(spark):
    linked = spark.createDataFrame([("D1", "2016", "A", "2016"), ("D2", "2016", "A", "2016"), ("D1", "2016", "B", "2016"), ("R1", "2016", "B", "2016"),
                                    ("R1", "2016", "C", "2014"), ("N1", "2016", "D", "2016")],
                                   "cand_id string, cand_election_yr string, cmte_id string, link_file_yr string")
    current = spark.createDataFrame([("D1", "2016", "DEMOCRAT"), ("D2", "2016", "DEMOCRAT"), ("R1", "2016", "REPUBLICAN"), ("N1", "2016", "NA")],
                                    "cand_id string, cand_election_yr string, party string")
    assert rows_of(party_committees(linked, current)) == [("A", "2016", 1.0), ("C", "2014", 7.0)]
