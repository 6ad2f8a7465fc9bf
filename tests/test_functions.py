"""Column expressions: names, lenient numbers, party codes, upper case, line checks."""

from __future__ import annotations

import pytest

from moneyvote.functions.names import split_ballot_name, split_inverted_name, split_registry_name
from moneyvote.functions.values import decode_party, lenient_integer, uppercase_columns


def test_registry_names_keep_blanks_and_nulls(spark):
    df = spark.createDataFrame([("DIAZ, ED, JR",), ("EVE",), (None,), ("ROE,",)], "cand_name string")
    got = {r[0]: tuple(r[1:]) for r in split_registry_name(df).collect()}
    assert got["DIAZ, ED, JR"] == (" ED", "DIAZ", " ED DIAZ")
    assert got["EVE"] == (None, "EVE", None)
    assert got[None] == (None, None, None)
    assert got["ROE,"] == ("", "ROE", " ROE")


def test_ballot_names(spark):
    df = spark.createDataFrame([("Ed Diaz Jr.",), ("Cher",), (None,), ("Ann  Lee",), ("Bo Smith-Jones",)],
                               "candidate string")
    got = {r["candidate"]: (r["cand_first_name"], r["cand_last_name"])
           for r in split_ballot_name(df).collect()}
    assert got["Ed Diaz Jr."] == ("Ed", "Jr.")
    assert got["Cher"] == ("Cher", "Cher")
    assert got[None] == (None, None)
    assert got["Ann  Lee"] == ("Ann", "Lee")
    assert got["Bo Smith-Jones"] == ("Bo", "Smith-Jones")


def test_inverted_names(spark):
    df = spark.createDataFrame([("Trump, Donald J.",), ("Roe, Al B.",), ("Prince",), (None,)], "candidate string")
    got = {r["candidate"]: (r["cand_first_name"], r["cand_last_name"])
           for r in split_inverted_name(df).collect()}
    assert got["Trump, Donald J."] == ("J.", "Trump")
    assert got["Roe, Al B."] == ("B.", "Roe")
    assert got["Prince"] == ("Prince", "Prince")
    assert got[None] == (None, None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_integer_same_in_both_ansi_modes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = ["123.0", " 567", "12.7", "NA", None, "", "+4", "-3", "1e5", "99999999999999999999", "7."]
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = dict(df.select("v", lenient_integer("v").alias("n")).collect())
        assert got == {"123.0": 123, " 567": 567, "12.7": 12, "NA": None, None: None, "": None,
                       "+4": 4, "-3": -3, "1e5": None, "99999999999999999999": None, "7.": 7}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_decode_party_is_exact(spark):
    df = spark.createDataFrame([("DEM",), ("REP",), ("dem",), ("DEM ",), (None,), ("LIB",)], "p string")
    got = [r[0] for r in df.select(decode_party("p")).collect()]
    assert got == ["DEMOCRAT", "REPUBLICAN", "NA", "NA", "NA", "NA"]


def test_uppercase_columns_only_strings(spark):
    df = spark.createDataFrame([("straße", 3, " mc coy")], "a string, b int, c string")
    row = uppercase_columns(df).first()
    assert row["a"] == "STRASSE" and row["b"] == 3 and row["c"] == " MC COY"


def test_canonical_names(spark):
    from moneyvote.functions.values import canonical_names
    df = spark.createDataFrame([("a", "b")], "CAND_ID string, First_Name string")
    assert canonical_names(df, {"first_name": "cand_first_name"}).columns == ["cand_id", "cand_first_name"]


def test_since_year_text_and_numeric(spark):
    from moneyvote.plans.results import since_year
    df = spark.createDataFrame([("2008",), ("2010.0",), ("NA",), ("998",)], "year string")
    assert sorted(r[0] for r in since_year(df, 2008).collect()) == ["2008", "2010.0", "998", "NA"]
    assert sorted(r[0] for r in since_year(df, 2008, numeric=True).collect()) == ["2008", "2010.0"]
