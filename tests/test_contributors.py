"""Contributor identities on people made up for the test: the rules, brute force and known identities."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from moneyvote.plans import contributors
from moneyvote.plans.contributors import agreement_rates, contributor_identities

SCHEMA = "sub_id long, name string, city string, state string, zip_code string, employer string, occupation string"
HOME, JOB = ("ELMDALE", "NY", "10001"), ("ACME LLC", "WRITER")
AWAY, NEW_JOB = ("OAKPORT", "TX", "70002"), ("ZETA INC", "CEO")


def _identities(spark, rows):
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], SCHEMA).repartition(3)
    return dict(sorted(tuple(r) for r in contributor_identities(table).collect()))


def test_what_links_and_what_separates(spark):
    rows = [("DOE, JOHN A", *HOME, *JOB), (" doe, John A ", "elmdale", "NY", "100019999", "Acme LLC", "writer"),
            ("DOE, JOHN", *HOME, *JOB), ("DOE, JOHN A", *AWAY, *JOB), ("DOE, JOHN A", *HOME, *NEW_JOB),
            ("DOE, JOHN A", None, None, "10001", *JOB), ("DOE, JOHN A", *HOME, None, None),
            ("DOE, MARY A", *HOME, *JOB),
            ("ROE, ANN", *HOME, *JOB), ("ROE, ANN", *AWAY, *NEW_JOB), ("ROE, ANN", None, None, None, None, None),
            ("ROE, ANN", None, None, None, None, None), ("ROE, ANN", "", " ", None, "", None),
            ("THE DOE TRUST", *HOME, *JOB), ("The Doe Trust", *HOME, None, "WRITER"), (None, *HOME, *JOB), ("  ", *HOME, *JOB)]
    found = _identities(spark, rows)
    assert found == {**dict.fromkeys(range(7), 0), 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12, 13: 13, 14: 13}
    assert _identities(spark, []) == {}


def test_copies_give_one_row(spark):
    table = spark.createDataFrame([(5, "DOE, JOHN", *HOME, *JOB)] * 3 + [(4, "DOE, JOHN", *HOME, *JOB)], SCHEMA)
    assert sorted(tuple(r) for r in contributor_identities(table).collect()) == [(4, 4), (5, 4)]


def _brute_force(rows, rates):
    """Compare all pairs of equal names by the odds that what they share proves one person."""
    profiles = {}
    for k, (name, city, state, zip_code, employer, occupation) in enumerate(rows):
        profiles.setdefault((name, zip_code or "", f"{city}, {state}" if city and state else "", employer or "", occupation or ""), k)
    total = len(profiles) + contributors.UNSEEN
    shares = [Counter(p[f] for p in profiles) for f in range(5)]
    people = {name: max(1, len({p[1] for p in profiles if p[0] == name and p[1]})) for name in {p[0] for p in profiles}}

    def proven(p, q):
        best = 0
        for place, employer, occupation in ((a, b, c) for a in (0, 1, 2) for b in (0, 3) for c in (0, 4)):
            used = [f for f in (place, employer, occupation) if f]
            if not used or any(not p[f] or p[f] != q[f] for f in used):
                continue
            odds = 1 / people[p[0]]
            for f in used:
                odds *= rates[("place", "place", "employer", "occupation")[f - 1]] / max(shares[f][p[f]] / total, contributors.COMMON_SHARE)
            if not place:
                odds *= max(0.1, 1 - rates["place"])
            gone = [1 - rates[n] for n, f in (("employer", employer), ("occupation", occupation)) if not f]
            best = max(best, odds * (max(0.1, *gone) if gone else 1))
        return best >= 1

    group = {k: k for k in profiles.values()}
    for (p, a), (q, b) in combinations(profiles.items(), 2):
        if p[0] == q[0] and proven(p, q) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    return group, profiles


def _home(r, places):
    return f"TOWN{r.randrange(places)}", r.choice(["NY", "TX"]), str(10000 + r.randrange(places))


def _job(r, places):
    return r.choice(["RETIRED", *(f"FIRM{r.randrange(places)}" for _ in range(9))]), r.choice(["RETIRED", "CEO", "COOK"])


def _people(r, n, places):
    """Records of ``n`` people, some of whom share a name, with moves, new jobs and gaps."""
    rows, who = [], []
    for person in range(n):
        name = f"{r.choice(['DOE', 'ROE'])}, {r.choice(['ANN', 'BOB'])}" if person % 3 == 0 else f"P{person}, ANN"
        at, works = _home(r, places), _job(r, places)
        for _ in range(r.randrange(1, 9)):
            at, works = (_home(r, places) if r.random() < 0.05 else at), (_job(r, places) if r.random() < 0.05 else works)
            rows.append((name, *(v if r.random() > 0.06 else None for v in (*at, *works))))
            who.append(person)
    return rows, who


def test_brute_force(spark, monkeypatch):
    rates = {"place": 0.9, "employer": 0.8, "occupation": 0.95}
    monkeypatch.setattr(contributors, "agreement_rates", lambda *_: rates)
    monkeypatch.setattr(contributors, "UNSEEN", 50)
    rows, _ = _people(random.Random(1), 90, 40)
    group, profiles = _brute_force(rows, rates)
    found = _identities(spark, rows)
    assert {k: found[k] for k in group} == group
    assert 20 < len(set(group.values())) < len(profiles)


def test_known_identities(spark):
    rows, who = _people(random.Random(7), 400, 3000)
    found = _identities(spark, rows)
    pairs = [{(a, b) for group in _groups(ids).values() for a, b in combinations(group, 2)}
             for ids in (dict(enumerate(who)), found)]
    shared = len(pairs[0] & pairs[1])
    assert shared / len(pairs[1]) > 0.95 and shared / len(pairs[0]) > 0.9


def _groups(ids):
    groups = {}
    for k, g in ids.items():
        groups.setdefault(g, []).append(k)
    return groups


def test_agreement_rates_are_recovered():
    true, chance = {"place": 0.7, "employer": 0.8, "occupation": 0.6}, {"place": 0.01, "employer": 0.05, "occupation": 0.2}
    patterns = []
    for place, employer, occupation in ((a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)):
        p = {"place": place, "employer": employer, "occupation": occupation, "doublings": 0}
        same, other = (50_000 * _product(rates, p) for rates in (true, chance))
        patterns.append({**p, "count": same + other})
    assert agreement_rates(patterns, chance) == pytest.approx(true, abs=0.05)


def _product(rates, pattern):
    out = 1.0
    for f, rate in rates.items():
        out *= rate if pattern[f] else 1 - rate
    return out
