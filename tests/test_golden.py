"""A hand-worked case through the whole pipeline, one row per rule being shown.

All names, ids, amounts and vote counts are made up for the test.
"""

from __future__ import annotations

import pytest

from moneyvote.plans.pipeline import ElectionPipeline
from moneyvote.sources import schemas

CAND_COLS = ["file_yr", "cand_id", "cand_name", "cand_pty_affiliation", "cand_election_yr", "cand_office_st",
             "cand_office", "cand_office_district", "cand_city"]
CANDIDATES = [
    ("2014", "H1", "ADAMS, ANN", "DEM", "2016", "WA", "H", "01", "OLD"),
    ("2016", "H1", "ADAMS, ANN", "DEM", "2016", "WA", "H", "01", "NEW"),
    ("2016", "H2", "BAKER, BOB", "REP", "2016", "WA", "H", "01", "NEW"),
    ("2016", "H2", "BAKER, BOB", "REP", "2016", "WA", "H", "01", "NEW"),
    ("2016", "H3", "COLE, CY", "DEM", "2016", "WA", "H", "02", "NEW"),
    ("2016", "H4", "COLE, DI", "DEM", "2016", "WA", "H", "02", "NEW"),
    ("2014", "H4", "COLE, DI", "DEM", "2016", "WA", "H", "02", "OLD"),
    ("2016", "H5", "DIAZ, ED, JR", "REP", "2016", "WA", "H", "02", "NEW"),
    ("2016", "H6", "EVE", "IND", "2016", "WA", "H", "02", "NEW"),
    ("2016", "H7", "FOX, FAY", "DEM", "2016", "WA", "H", None, "NEW"),
    ("2016", "H8", "GRAY, GUS", "REP", "2016", "WA", "H", "03", "NEW"),
    ("2016", "H9", "MCCOY, MO", "DEM", "2016", "WA", "H", "03", "NEW"),
    ("2016", "S1", "HILL, HAL", "DEM", "2016", "OR", "S", "00", "NEW"),
    ("2016", "S2", "IVES, IDA", "REP", "2016", "OR", "S", "00", "NEW"),
    ("2016", "P1", "CLINTON, HILLARY", "DEM", "2016", "US", "P", "00", "NEW"),
    ("2016", "P2", "TRUMP, DONALD J.", "REP", "2016", "US", "P", "00", "NEW"),
    ("2016", "P60018835", "TRUMP, OTHER", "REP", "2016", "US", "P", "00", "NEW"),
    ("2016", "P3", "CLINTON, PAT", "IND", "2016", "US", "P", "00", "NEW"),
    ("2012", "P4", "ROE, AL", "DEM", "2012", "US", "P", "00", "NEW"),
]
LINKS = [
    ("2014", "H1", "2016", "C1", "1"), ("2016", "H1", "2016", "C1", "2"), ("2016", "H2", "2016", "C2", "3"),
    ("2016", "H2", "2016", "C2", "4"), ("2016", "H3", "2016", "C3", "5"), ("2016", "H4", "2016", "C3", "6"),
    ("2016", "H5", "2016", "C4", "7"), ("2016", "H6", "2016", "C4", "8"), ("2016", "H7", "2016", "C4", "9"),
    ("2016", "H8", "2016", "C0", "10"), ("2016", "H9", "2016", "C5", "11"), ("2016", "S1", "2016", "C6", "12"),
    ("2016", "S2", "2016", "C7", "13"), ("2016", "P1", "2016", "C8", "14"), ("2016", "P2", "2016", "C9", "15"),
    ("2016", "P3", "2016", "C3", "16"), ("2012", "P4", "2012", "C8", "17"),
]
CONTRIBUTIONS = [
    ("2014", "C1", 100), ("2016", "C1", 500), ("2016", "C1", -50), ("2018", "C1", 999), ("2016", "C2", 300),
    ("2016", "C3", 40), ("2016", "C4", 70), ("2016", "C5", None), ("2016", "C6", 2000000000),
    ("2016", "C6", 1000000000), ("2016", "C7", 800), ("2016", "C8", 5000), ("2016", "C9", 3000),
    ("2012", "C8", 20),
]
HOUSE = [
    ("2016", "WA", "1", "gen", "Ann Adams", "democrat", "1000"),
    ("2016", "WA", "1", "gen", "Bob Baker", "republican", "900"),
    ("2016", "WA", "1", "pri", "Bob Baker", "republican", "5000"),
    ("2006", "WA", "1", "gen", "Ann Adams", "democrat", "1"),
    ("2016", "WA", "2", "gen", "Cy Cole", "democrat", "10"),
    ("2016", "WA", "2", "gen", "Di Cole", "democrat", "20"),
    ("2016", "WA", "2", "gen", "Ed Diaz Jr.", "republican", "70"),
    ("2016", "WA", "3", "gen", "Gus Gray", "republican", "30"),
    ("2016", "WA", "3", "gen", "Mo McCoy", "democrat", "40"),
    ("2016", "WA", "3", "gen", "Mo MCCOY", "democrat", "NA"),
    ("2016", "WA", "3", "gen", "Zed Zane", "green", "50"),
]
SENATE = [
    ("2016", "OR", "gen", "FALSE", "Hal Hill", "democrat", "500"),
    ("2016", "OR", "gen", "FALSE", "Jo Jones", "green", "500"),
    ("2016", "OR", "gen", "TRUE", "Ida Ives", "republican", "400"),
]
PRESIDENT = [
    ("2016", "WA", "Clinton, Hillary", "democrat", "600"),
    ("2016", "OR", "Clinton, Hillary", "democrat", "500"),
    ("2016", "WA", "Clinton, Hillary", "other", "10"),
    ("2016", "WA", "Trump, Donald J.", "republican", "500"),
    ("2016", "OR", "Trump, Donald J.", "republican", "500"),
    ("2016", "OR", None, None, "5"),
    ("2012", "WA", "Roe, Al", "democrat", "9"),
    ("2012", "OR", "Roe, Al B.", "democrat", "8"),
]
EXPECTED = {
    ("H1", "ANN ADAMS", "DEMOCRAT", "NEW", 550, 1000, 1, 0),
    ("H2", "BOB BAKER", "REPUBLICAN", "NEW", 600, 900, 0, 1),
    ("H4", None, "DEMOCRAT", "OLD", 40, None, None, 0),
    ("H5", None, "REPUBLICAN", "NEW", 70, None, None, 1),
    ("H6", None, "NA", "NEW", 70, None, None, 1),
    ("H9", "MO MCCOY", "DEMOCRAT", "NEW", None, 40, 0, 0),
    ("H9", "MO MCCOY", "DEMOCRAT", "NEW", None, None, 0, 0),
    ("S1", "HAL HILL", "DEMOCRAT", "NEW", 3000000000, 500, 1, 1),
    ("S2", "IDA IVES", "REPUBLICAN", "NEW", 800, 400, 0, 0),
    ("P1", "CLINTON, HILLARY", "DEMOCRAT", "NEW", 5000, 1100, 0, 1),
    ("P2", "TRUMP, DONALD J.", "REPUBLICAN", "NEW", 3000, 1000, 1, 0),
    ("P3", "CLINTON, HILLARY", "NA", "NEW", 40, 1100, 0, 0),
    ("P4", None, "DEMOCRAT", "NEW", 20, None, None, 1),
}


def _frame(spark, rows, cols, full_cols, extra=None):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    from pyspark.sql import functions as F
    extra = extra or {}
    return df.select([
        (F.col(c) if c in cols else (extra[c] if c in extra else F.lit(None).cast("string"))).alias(c)
        for c in full_cols])


@pytest.fixture(scope="module")
def golden(spark):
    from pyspark.sql import functions as F
    cands = _frame(spark, CANDIDATES, CAND_COLS, schemas.CANDIDATE_COLUMNS)
    links = _frame(spark, LINKS, ["file_yr", "cand_id", "cand_election_yr", "cmte_id", "linkage_id"],
                   schemas.LINKAGE_COLUMNS)
    contrib = spark.createDataFrame(CONTRIBUTIONS, "file_yr string, cmte_id string, transaction_amt int")
    contrib = contrib.select([F.col(c) if c in contrib.columns else F.lit(None).cast(t).alias(c)
                              for c, t in [(f.name, f.dataType) for f in
                                           schemas.struct_of(schemas.CONTRIBUTION_FIELDS, True).fields]])
    h_cols = ["year", "state_po", "district", "stage", "candidate", "party", "candidatevotes"]
    house = _frame(spark, HOUSE, h_cols,
                   ["year", "state", "state_po", "office", "district", "stage", "special", "candidate", "party",
                    "candidatevotes", "totalvotes"],
                   {"state": F.col("state_po"), "office": F.lit("US House")})
    s_cols = ["year", "state_po", "stage", "special", "candidate", "party", "candidatevotes"]
    senate = _frame(spark, SENATE, s_cols,
                    ["year", "state", "state_po", "office", "district", "stage", "special", "candidate", "party",
                     "candidatevotes", "totalvotes"],
                    {"state": F.col("state_po"), "office": F.lit("US Senate")})
    pres = _frame(spark, PRESIDENT, ["year", "state_po", "candidate", "party", "candidatevotes"],
                  ["year", "state", "state_po", "office", "candidate", "party", "candidatevotes"],
                  {"state": F.col("state_po"), "office": F.lit("US PRESIDENT")})
    return ElectionPipeline(contrib, links, cands, house, senate, pres)


def test_golden_reports(golden):
    got = set()
    for office in ("H", "S", "P"):
        rep = golden.report(office)
        vote = "votes" if office == "P" else "candidatevotes"
        for r in rep.collect():
            v = r[vote]
            v = int(v) if v is not None and str(v).isdigit() else None
            got.add((r["cand_id"], r["candidate"], r["party"], r["cand_city"], r["amt"], v,
                     r["is_winner"], r["is_max"]))
    assert got == EXPECTED


def test_golden_absent_candidates(golden):
    ids = {r["cand_id"] for o in ("H", "S", "P") for r in golden.report(o).select("cand_id").collect()}
    assert not ids & {"H3", "H7", "H8", "P60018835"}


def test_golden_registry_names_untrimmed(golden):
    r = golden.report("H").where("cand_id = 'H5'").first()
    assert (r["cand_first_name"], r["cand_last_name"], r["cand_full_name"]) == (" ED", "DIAZ", " ED DIAZ")


def test_golden_tied_snapshots_multiply(spark, golden):
    """Two differing rows of one snapshot cycle both stay and double the money."""
    from moneyvote.plans import finance
    extra = golden.candidates.where("cand_id = 'S2'").withColumn("cand_city", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit("OTHER"))
    pipe = ElectionPipeline(golden.contributions, golden.committee_links, golden.candidates.unionByName(extra),
                            golden.house_results, golden.senate_results, golden.president_results)
    totals = {r["cand_id"]: r["amt"] for r in finance.candidate_totals(pipe.linked_money).collect()}
    assert totals["S2"] == 1600
    assert pipe.report("S").where("cand_id = 'S2'").count() == 4


def test_both_group_plans_give_the_same_reports(spark, data_dir):
    """The window and aggregate-join plans of the group tests agree on real tables."""
    from moneyvote.operators import groups
    from moneyvote.plans.pipeline import Params
    from tests.conftest import rows_of
    root = f"{data_dir}/odd"
    a = ElectionPipeline.from_tables(spark, root, Params(group_strategy=groups.WINDOW)).combined()
    b = ElectionPipeline.from_tables(spark, root, Params(group_strategy=groups.AGGREGATE)).combined()
    assert rows_of(a) == rows_of(b)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_golden_same_with_ansi_on_and_off(spark, golden, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        test_golden_reports(golden)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_empty_inputs_give_empty_reports(spark, golden):
    empty = ElectionPipeline(golden.contributions.limit(0), golden.committee_links.limit(0),
                             golden.candidates.limit(0), golden.house_results.limit(0),
                             golden.senate_results.limit(0), golden.president_results.limit(0))
    for office in ("H", "S", "P"):
        assert empty.report(office).count() == 0
    assert empty.house_clean.count() == 0 and empty.president_clean.count() == 0
