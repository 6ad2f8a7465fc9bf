"""Result rules on small made-up rows: veto and override, NULL race keys, order of steps."""

from __future__ import annotations

from moneyvote.plans import results

PRES_COLS = "year string, state string, state_po string, office string, candidate string, party string, " \
            "candidatevotes string"


def test_veto_holds_every_year_and_override_only_its_row(spark):
    rows = [
        ("2012", "WA", "WA", "US PRESIDENT", "Clinton, Bill", "democrat", "900"),
        ("2012", "WA", "WA", "US PRESIDENT", "Roe, Al", "republican", "800"),
        ("2016", "WA", "WA", "US PRESIDENT", "Trump, Donald J.", "republican", "100"),
        ("2016", "WA", "WA", "US PRESIDENT", "Doe, Jo", "democrat", "500"),
        ("2020", "WA", "WA", "US PRESIDENT", "Trump, Donald J.", "republican", "100"),
        ("2020", "WA", "WA", "US PRESIDENT", "Poe, Ed", "democrat", "500"),
        ("2016", "WA", "WA", "US PRESIDENT", None, None, "5"),
    ]
    df = spark.createDataFrame(rows, PRES_COLS)
    got = {(r["year"], r["cand_last_name"]): (r["is_winner_most"], r["is_winner"])
           for r in results.president_winners(df).collect()}
    assert got[("2012", "Clinton")] == (1, 0)
    assert got[("2012", "Roe")] == (0, 0)
    assert got[("2016", "Trump")] == (0, 1)
    assert got[("2016", "Doe")] == (1, 1)
    assert got[("2020", "Trump")] == (0, 0)
    assert got[("2016", None)] == (0, 0)


def test_override_and_veto_are_parameters(spark):
    rows = [("2012", "WA", "WA", "US PRESIDENT", "Clinton, Bill", "democrat", "900")]
    df = spark.createDataFrame(rows, PRES_COLS)
    r = results.president_winners(df, forced=None, vetoed=None).first()
    assert (r["is_winner_most"], r["is_winner"]) == (1, 1)


def test_null_race_key_never_wins_and_winner_picked_before_party_filter(spark):
    cols = ("year string, state string, state_po string, office string, district string, stage string, "
            "candidate string, party string, candidatevotes string")
    rows = [
        ("2016", None, "WA", "US House", "1", "gen", "Ann Adams", "democrat", "10"),
        ("2016", "WA", "WA", "US House", "2", "gen", "Bo Bee", "democrat", "10"),
        ("2016", "WA", "WA", "US House", "2", "gen", "Zed Zane", "green", "50"),
        ("2016", "WA", "WA", "US House", "2", "GEN", "Cy Cole", "republican", "90"),
    ]
    w = results.house_winners(spark.createDataFrame(rows, cols))
    got = {r["candidate"]: r["is_winner"] for r in w.collect()}
    assert got == {"Ann Adams": 0, "Bo Bee": 0, "Zed Zane": 1}
    clean = results.clean_results(spark.createDataFrame(rows, cols), results.HOUSE)
    # The race key has no state for Ann Adams, but the natural key does not use state.
    assert {r["candidate"]: r["is_winner"] for r in clean.collect()} == {"ANN ADAMS": 0, "BO BEE": 0}


def test_case_variants_survive_dedupe_then_become_equal(spark):
    cols = ("year string, state string, state_po string, office string, district string, stage string, "
            "candidate string, party string, candidatevotes string")
    rows = [
        ("2016", "WA", "WA", "US House", "3", "gen", "Mo McCoy", "democrat", "40"),
        ("2016", "WA", "WA", "US House", "3", "gen", "Mo MCCOY", "democrat", "NA"),
        ("2016", "WA", "WA", "US House", "3", "gen", "Al Lee", "democrat", "5"),
        ("2016", "WA", "WA", "US House", "3", "gen", "Bo Lee", "democrat", "6"),
    ]
    clean = results.clean_results(spark.createDataFrame(rows, cols), results.HOUSE)
    assert sorted(r["candidate"] for r in clean.collect()) == ["MO MCCOY", "MO MCCOY"]
