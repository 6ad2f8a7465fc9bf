"""Largest contributors, bursts and registry periods on hand-worked rows."""

from __future__ import annotations

from datetime import date

from moneyvote.plans import giving
from moneyvote.sources.tables import Tables
from tests.conftest import rows_of
from tests.test_plans import plan_of

SCHEMA = ("sub_id long, cmte_id string, file_yr string, name string, zip_code string, employer string, "
          "transaction_dt string, transaction_amt int")


def _given(spark, *rows):
    return spark.createDataFrame([(k, "C", "2016", name, "10001", employer, day, amt)
                                  for k, (name, employer, day, amt) in enumerate(rows)], SCHEMA)


def test_tied_contributors_share_a_rank(spark):
    table = _given(spark, ("A", "", "", 50), ("a ", "", "", 20), ("B", "", "", 70), ("D", "", "", 9), ("E", "", "", None),
                   ("F", "", "", 99), ("F", "", "", -99))
    assert rows_of(giving.largest_contributors(table, top=2)) == [
        ("C", "2016", "A", "10001", 70, 1), ("C", "2016", "B", "10001", 70, 1)]


def test_bursts_end_after_a_gap(spark):
    table = _given(spark, ("A", "Acme ", "01012016", 1), ("B", "ACME", "01082016", 2), ("A", "acme", "01152016", 3),
                   ("A", "acme", "01232016", 4), ("A", "acme", "2016-01-24", 5),  # eight days later, and alone
                   ("A", "Retired", "01012016", 1), ("B", "retired", "01012016", 1), ("Z", "acme", "01012016", -1),
                   ("Y", "acme", "02302016", 1), ("X", None, "01012016", 1))
    burst = ("C", "ACME", date(2016, 1, 1), date(2016, 1, 15), 2, 3, 6)
    assert rows_of(giving.contribution_bursts(table.union(table))) == [burst]
    assert len(rows_of(giving.contribution_bursts(table, gap_days=6))) == 0


def test_bursts_of_odd_records(spark):
    table = spark.createDataFrame([
        (1, "C", "A", None, "03102016", 1), (2, "C", "A", "10001", "03172016", 2),  # two contributors, one without an address
        (3, "D", "A", "10001", "03102016", 4), (3, "D", "A", "10001", "03102016", 4),  # a copy is no second contribution
        (4, "E", "A", "10001", "03102016", 1), (4, "E", "B", "10001", "03102016", 1),  # one id, two records
        (5, None, "A", "10001", "03102016", 1), (6, None, "B", "10001", "03102016", 1), (None, "F", "A", "1", "03102016", 1),
        (None, "F", "B", "1", "03102016", 1), (7, "G", "A", "1", None, 1), (8, "G", "B", "1", "03102016", None)],
        "sub_id long, cmte_id string, name string, zip_code string, transaction_dt string, transaction_amt int").selectExpr(
        "*", "'ACME' as employer")
    day = date(2016, 3, 10)
    assert rows_of(giving.contribution_bursts(table)) == [
        ("C", "ACME", day, date(2016, 3, 17), 2, 2, 3), ("E", "ACME", day, day, 2, 2, 2), ("F", "ACME", day, day, 2, 2, 2)]
    assert rows_of(giving.contribution_bursts(table.limit(0))) == []


def test_names_are_shuffled_once_until_lone_contributions_are_left_out(spark, data_dir):
    plan = plan_of(giving.contribution_bursts(Tables(spark, f"{data_dir}/sf0.001").contributions))
    before_join = plan.split("Join", 1)[1].split("FileScan")[0]
    assert before_join.count("Exchange hashpartitioning") <= 1


def test_entry_in_force(spark):
    links = spark.createDataFrame([("C", "2016", "X", "2018"), ("C", "2016", "new", "2018")],
                                  "cmte_id string, file_yr string, cand_id string, cand_election_yr string")
    registry = spark.createDataFrame([("X", "2018", y, n, "DEM", "C", "TOWN") for y, n in (
        ("2014", "old"), ("2014", "old"), ("2014", "other"), ("2018", "late"))],
        "cand_id string, cand_election_yr string, file_yr string, cand_name string, cand_pty_affiliation string, "
        "cand_status string, cand_city string")
    given = _given(spark, ("A", "", "12312012", 1), ("A", "", "01012013", 2), ("A", "", "12312016", 3), ("A", "", "01012017", 4),
                   ("A", "", "soon", 5))
    found = rows_of(giving.registry_at_contribution(given, links, registry).where("cand_id = 'X'").select("sub_id", "registry_yr", "cand_name"))
    assert set(found) == {(0, None, None), (1, "2014", "old"), (1, "2014", "other"), (2, "2014", "old"), (2, "2014", "other"),
                          (3, "2018", "late"), (4, None, None)}
    unknown = giving.registry_at_contribution(given, links, registry).where("cand_id = 'new'")
    assert unknown.count() == 5 and unknown.where("registry_yr is null").count() == 5


def test_entries_of_copies_and_busy_committees(spark, monkeypatch):
    columns = "sub_id long, cmte_id string, file_yr string, transaction_dt string, transaction_amt int"
    given = spark.createDataFrame([(k, "C", "2016", "01012016", k) for k in range(20)] + [
        (3, "C", "2016", "01012016", 3), (3, "C", "2016", "2016-01-01", 3), (30, "C", "2016", None, None), (30, "C", "2016", None, None),
        (31, "C", "2018", "01012016", 1), (32, None, "2016", "01012016", 1), (33, "D", "2016", "01012016", 1), (34, "D", None, "01012016", 1)], columns)
    links = spark.createDataFrame([("C", "2016", "X", "2016"), ("C", "2016", "X", "2016"), ("C", "2016", "Y", "2016"), ("D", "2016", None, "2016"),
                                   (None, "2016", "X", "2016")], "cmte_id string, file_yr string, cand_id string, cand_election_yr string")
    registry = spark.createDataFrame([("X", "2016", "2016", "x", None, "C", "TOWN")] * 2, "cand_id string, cand_election_yr string, "
                                     "file_yr string, cand_name string, cand_pty_affiliation string, cand_status string, cand_city string")

    expected = {(k, "X", "x") for k in range(20)} | {(k, "Y", None) for k in (*range(20), 30)} | {(30, "X", None), (33, None, None)}
    for most_busy, parts in ((1, []), (10, [9]), (1000, [36, 36, 36, 36, 858])):
        monkeypatch.setattr(giving, "MOST_BUSY", most_busy)
        assert sorted(r.parts for r in giving._busy_committees(given).collect()) == parts
        found = [tuple(r) for r in giving.registry_at_contribution(given, links, registry).select("sub_id", "cand_id", "cand_name").collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert giving.registry_at_contribution(given.limit(0), links, registry).count() == 0


def test_contributions_are_shuffled_once_to_meet_their_entries(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many links
    try:
        plan = plan_of(giving.registry_at_contribution(t.contributions, t.committee_links, t.candidates))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    to_scan = plan.split("FileScan")[0]
    assert "SortMergeJoin" in to_scan and to_scan.count("Exchange hashpartitioning") == 1
