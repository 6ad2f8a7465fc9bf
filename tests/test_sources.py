"""File readers and writers on small made-up files, odd lines included."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from moneyvote.sources import schemas
from moneyvote.sources.files import (read_candidates, read_contributions, read_report_csv, read_results,
                                     write_report_csv)
from tests.conftest import rows_of


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def _line(**over):
    vals = {n: "" for n, _ in schemas.CONTRIBUTION_FIELDS}
    vals.update({"cmte_id": "C1", "image_num": "1", "transaction_amt": "10", "sub_id": "5", "name": "DOE, JO"})
    vals.update(over)
    return "|".join(vals[n] for n, _ in schemas.CONTRIBUTION_FIELDS)


def test_contribution_files_one_scan_with_cycle(spark, scratch):
    # Made-up filing lines, with the odd cases a raw file holds.
    lines08 = [_line(), _line(transaction_amt="12.50"), _line(transaction_amt="3000000000"),
               _line(name='"DOE, AL|X'), "", _line(sub_id="9") + "\r", "C2|N|x"]
    lines10 = [_line(cmte_id="C3", transaction_amt="-4") + "|extra|more"]
    _write(f"{scratch}/itcont08.txt", "\n".join(lines08) + "\n")
    _write(f"{scratch}/itcont10.txt", "\n".join(lines10) + "\n")
    df = read_contributions(spark, [f"{scratch}/itcont08.txt", f"{scratch}/itcont10.txt"])
    assert df.columns == schemas.CONTRIBUTION_COLUMNS
    rows = df.select("cmte_id", "transaction_amt", "name", "sub_id", "file_yr").collect()
    assert len(rows) == 7
    assert sorted({r["file_yr"] for r in rows}) == ["2008", "2010"]
    amts = sorted((r["transaction_amt"] is None, r["transaction_amt"] or 0) for r in rows)
    assert amts.count((True, 0)) == 4  # 12.50, beyond INT, swallowed by the quote, short row
    unclosed = [r for r in rows if r["name"] and r["name"].startswith("DOE, AL")][0]
    assert unclosed["sub_id"] is None
    assert any(r["sub_id"] == 9 for r in rows)
    short = [r for r in rows if r["cmte_id"] == "C2"][0]
    assert short["transaction_amt"] is None


def test_candidate_files_keep_values(spark, scratch):
    _write(f"{scratch}/cn16.txt", "H1|ADAMS, ANN|DEM|2016|WA|H|01||||| x |||\n"
                                  "H2|EVE||2016|WA|H||||||||| \n")
    df = read_candidates(spark, f"{scratch}/cn16.txt")
    rows = {r["cand_id"]: r for r in df.collect()}
    assert rows["H1"]["cand_st2"] == " x " and rows["H1"]["file_yr"] == "2016"
    assert rows["H2"]["cand_pty_affiliation"] is None and rows["H2"]["cand_zip"] == " "


def test_result_file_by_header(spark, scratch):
    _write(f"{scratch}/HouseResults.csv",
           'year,state,candidate,party,candidatevotes,extra\n2016,WA," Ann Adams",democrat,"1,000",z\n')
    df = read_results(spark, f"{scratch}/HouseResults.csv", office="H")
    r = df.first()
    assert r["candidate"] == " Ann Adams" and r["candidatevotes"] == "1,000" and r["extra"] == "z"
    assert r["cand_office"] == "H"


def test_report_csv_single_file_and_no_overwrite(spark, scratch):
    df = spark.createDataFrame([("H1", " ED", 3000000000, None)], "cand_id string, first string, amt bigint, w int")
    path = f"{scratch}/report"
    write_report_csv(df, path)
    data_files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(data_files) == 1
    with open(f"{path}/{data_files[0]}") as fh:
        assert fh.readline().strip() == "cand_id,first,amt,w"
    back = read_report_csv(spark, path, df.schema)
    assert rows_of(back) == rows_of(df)
    with pytest.raises(Exception):
        write_report_csv(df, path)


def test_file_year_from_spark_written_folder(spark, scratch):
    df = spark.createDataFrame([("H1", "X, Y")], "cand_id string, cand_name string")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                       for c, _ in schemas.CANDIDATE_FIELDS])
    full.write.option("sep", "|").csv(f"{scratch}/cn18.txt")
    got = read_candidates(spark, f"{scratch}/cn18.txt")
    assert [r["file_yr"] for r in got.collect()] == ["2018"]


def test_reports_from_raw_files(spark, scratch):
    """A tiny made-up filing set, from raw files to the three CSV reports."""
    from moneyvote.jobs.reports import reports_from_files
    raw = f"{scratch}/raw"
    cn = "H1|ADAMS, ANN|DEM|2016|WA|H|01||||||||\nS1|HILL, HAL|DEM|2016|OR|S|00||||||||\n"
    _write(f"{raw}/cn16.txt", cn)
    _write(f"{raw}/ccl16.txt", "H1|2016|2016|C1|H|P|1\nS1|2016|2016|C2|S|P|2\n")
    _write(f"{raw}/itcont16.txt", _line(cmte_id="C1", transaction_amt="500") + "\n"
           + _line(cmte_id="C2", transaction_amt="70") + "\n")
    _write(f"{raw}/HouseResults.csv", "year,state,state_po,office,district,stage,special,candidate,party,"
           "candidatevotes,totalvotes\n2016,WA,WA,US House,1,gen,FALSE,Ann Adams,democrat,10,12\n"
           "2016,WA,WA,US House,1,gen,FALSE,Bo Bee,republican,2,12\n")
    _write(f"{raw}/SenateResults.csv", "year,state,state_po,office,district,stage,special,candidate,party,"
           "candidatevotes,totalvotes\n2016,OR,OR,US Senate,statewide,gen,FALSE,Hal Hill,democrat,5,9\n")
    _write(f"{raw}/PresidentResults.csv", "year,state,state_po,office,candidate,party,candidatevotes,totalvotes\n"
           "2016,WA,WA,US PRESIDENT,\"Roe, Al\",democrat,3,3\n")
    saved = reports_from_files(spark, raw, f"{scratch}/out")
    house = saved["H"].first()
    assert (house["cand_id"], house["candidate"], house["amt"], house["is_winner"], house["is_max"]) == \
        ("H1", "ANN ADAMS", 500, 1, 1)
    assert saved["S"].first()["is_winner"] == 1
    assert saved["P"].count() == 0
    assert os.path.isdir(f"{scratch}/out/house_report.csv")


def test_union_cycles_keeps_duplicates_and_office_tag(spark):
    from moneyvote.sources.files import tag_office, union_cycles
    a = spark.createDataFrame([("C1", 5)], "cmte_id string, amt int")
    b = spark.createDataFrame([(5, "C1")], "amt int, cmte_id string")
    out = union_cycles([a, b, a])
    assert rows_of(out) == [("C1", 5)] * 3
    assert tag_office(a, "H").columns == ["cmte_id", "amt", "cand_office"]
    with pytest.raises(ValueError):
        union_cycles([])


def test_result_headers_in_any_case(spark, scratch):
    with open(f"{scratch}/results.csv", "w") as f:
        f.write("Year,STATE_PO,candidate\n2016,IA,Pat Doe\n")
    got = read_results(spark, f"{scratch}/results.csv", office="H")
    assert got.columns == ["year", "state_po", "candidate", "cand_office"]
    assert tuple(got.first()) == ("2016", "IA", "Pat Doe", "H")
