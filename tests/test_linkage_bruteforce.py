"""Tolerant linkage against a brute-force Python version on real tables.

The brute force looks at every candidate-result pair of each race block (fine
for a test on small data); the Spark job only ever forms pairs that share a key.
"""

from __future__ import annotations

import re

import pytest

from moneyvote.functions.values import lenient_integer
from moneyvote.plans.linkage import (ACCENTED, METHOD_RANK, PARTICLES, PLAIN, SUFFIXES, fuzzy_linkage,
                                     fuzzy_match, inverted_surname as inverted_surname_column)
from moneyvote.plans.pipeline import ElectionPipeline

_FOLD = str.maketrans(ACCENTED, PLAIN)
# American Soundex digits for A..Z; '7' marks H and W, which are skipped.
_SOUNDEX = "01230127022455012623017202"


def fold(s):
    return s.upper().translate(_FOLD)


def letters(s):
    return re.sub("[^A-Z]", "", s)


def soundex(s):
    if not s:
        return None
    out, last = s[0], _SOUNDEX[ord(s[0]) - 65]
    for ch in s[1:]:
        code = _SOUNDEX[ord(ch) - 65]
        if code == "7":
            continue
        if code != "0" and code != last:
            out += code
            if len(out) == 4:
                break
        last = code
    return out.ljust(4, "0")


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def keys(surname):
    norm = letters(fold(surname))
    parts = [p for p in re.split(r"[\- ]+", re.sub(r"[^A-Z\- ]", "", fold(surname)))
             if p and p not in PARTICLES + SUFFIXES]
    out = {("normalized", norm), ("phonetic", soundex(norm))} | {("hyphen_part", p) for p in parts}
    return {(m, k) for m, k in out if k}


def ballot_surname(name):
    text = re.sub(r'"[^"]*"', " ", fold(name))
    words = [w for w in re.split(r"\s+", text.strip(" ")) if w and re.sub(r"[.,]", "", w) not in SUFFIXES]
    return words[-1] if words else None


def inverted_surname(name):
    return fold(name).split(",", 1)[0].strip(" ")


def brute_force(cands, results, block, surname_of):
    by_cand = {}
    for c in cands:
        if c["last_name"] is None:
            continue
        ck, cn = keys(c["last_name"]), letters(fold(c["last_name"]))
        pairs = []
        for r in results:
            if any(c[a] is None or c[a] != r[b] for a, b in block) or r["candidate"] is None:
                continue
            rs = surname_of(r["candidate"])
            if rs is None:
                continue
            rn = letters(rs)
            dist = levenshtein(cn, rn)
            methods = {m for m, k in ck & keys(rs) if m != "phonetic" or dist <= min(2, min(len(cn), len(rn)) // 4)}
            if methods:
                pairs.append((min(METHOD_RANK[m] for m in methods), r, dist, c["last_name"] == r["cand_last_name"]))
        if pairs:
            key = (c["cand_office"], c["cand_id"], c["cand_election_yr"])
            by_cand.setdefault(key, []).extend(pairs)
    out = set()
    names = {v: k for k, v in METHOD_RANK.items()}
    for key, pairs in by_cand.items():
        best = min(p[0] for p in pairs)
        recovered = not any(p[3] for p in pairs)
        for rank, r, dist, _ in pairs:
            if rank == best:
                out.add((*key, r["candidate"], names[rank], dist, r["is_winner"], recovered))
    return out


def test_fuzzy_linkage_matches_brute_force(spark, data_dir):
    pipe = ElectionPipeline.from_tables(spark, f"{data_dir}/sf0.01")
    funded = pipe.current.join(pipe.candidate_totals.select("cand_id", "cand_election_yr"),
                               ["cand_id", "cand_election_yr"], "left_semi")
    got = {tuple(r) for r in fuzzy_linkage(funded, pipe.house_clean, pipe.senate_clean,
                                           pipe.president_clean).collect()}
    cands = [r.asDict() for r in funded.collect()]
    house = [r.asDict() for r in pipe.house_clean.withColumn("__district", lenient_integer("district")).collect()]
    senate = [r.asDict() for r in pipe.senate_clean.collect()]
    pres = [dict(r.asDict(), cand_office="P") for r in pipe.president_clean.collect()]
    congress = [("party", "party"), ("cand_election_yr", "year"), ("cand_office_st", "state_po"),
                ("cand_office", "cand_office")]
    want = (brute_force([c for c in cands if c["cand_office"] == "H"], house,
                        congress + [("cand_district", "__district")], ballot_surname)
            | brute_force([c for c in cands if c["cand_office"] == "S"], senate, congress, ballot_surname)
            | brute_force([c for c in cands if c["cand_office"] == "P"], pres,
                          [("cand_election_yr", "year"), ("cand_office", "cand_office")], inverted_surname))
    assert got == want
    assert any(row[-1] for row in got)


@pytest.mark.parametrize("registered, ballot, same", [
    # Made-up pairs, judged by hand.
    ("LOW", "LEE, BO", False),
    ("LAW", "LEE, BO", False),
    ("VAN HOLLEN", "VAN BUREN, M", False),
    ("DE LEON", "DE LA CRUZ, R", False),
    ("SMITH JR", "JONES JR, A", False),
    ("VAN HOLLEN", "HOLLEN, C", True),
    ("O'NEIL", "ONEIL, T", True),
    ("SMITH-JONES", "JONES, A", True),
    ("PETERSEN", "PETERSON, K", True),
    ("IBÁÑEZ", "IBANEZ, L", True),
    ("LEE", "LEE, BO", True),
])
def test_hand_labelled_surnames(spark, registered, ballot, same):
    funded = spark.createDataFrame([("P", "P1", "2016", registered)],
                                   "cand_office string, cand_id string, cand_election_yr string, last_name string")
    results = spark.createDataFrame([("P", "2016", ballot, ballot.split(",")[0], 1)],
                                    "cand_office string, year string, candidate string, "
                                    "cand_last_name string, is_winner int")
    found = fuzzy_match(funded, results, [("cand_office", "cand_office"), ("cand_election_yr", "year")],
                        inverted_surname_column(results["candidate"]))
    assert (found.count() == 1) == same
