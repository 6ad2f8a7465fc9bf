"""Money audits on hand-worked rows."""

from __future__ import annotations

from moneyvote.plans import finance
from tests.conftest import rows_of

SCHEMA = "sub_id long, cmte_id string, file_yr string, state string, transaction_dt string, transaction_amt int"
ROWS = [(1, "C1", "2016", "NY", "12312014", 100), (1, "C1", "2016", "NY", "12312014", 100),
        (2, "C1", "2016", None, "2015-01-01", -50), (3, "C1", "2016", "NY", "02302014", 7),
        (4, "C2", "2018", "ZZ", " 2016-02-29 ", None), (5, "C2", "2018", "ZZ", None, -5)]


def test_money_audits(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    assert set(rows_of(finance.money_by_contributor_state(table))) == {
        ("C1", "2016", "NY", 207), ("C1", "2016", None, -50), ("C2", "2018", "ZZ", -5)}
    assert set(rows_of(finance.refund_share_by_committee(table))) == {
        ("C1", "2016", 207, 50, round(50 / 207, 9)), ("C2", "2018", 0, 5, None)}
    assert set(rows_of(finance.late_filed_contributions(table))) == {("C1", "2016", 2, 200), ("C2", "2018", 1, None)}


def test_timeline_counts_undated_money_apart(spark):
    linked = spark.createDataFrame([("A", "2016", "C1", "2016"), ("A", "2016", "C2", "2018")],
                                   "cand_id string, cand_election_yr string, cmte_id string, link_file_yr string")
    assert set(rows_of(finance.fundraising_timeline(linked, spark.createDataFrame(ROWS, SCHEMA)))) == {
        ("A", "2016", "2014-12", 200, 200), ("A", "2016", "2015-01", -50, 150), ("A", "2016", "2016-02", 0, 150),
        ("A", "2016", None, 2, None)}


def test_home_money_needs_the_state_of_the_race(spark):
    current = spark.createDataFrame([("A", "2016", "H", "NY"), ("B", "2016", "S", None), ("P", "2016", "P", "NY")],
                                    "cand_id string, cand_election_yr string, cand_office string, cand_office_st string")
    links = spark.createDataFrame([(c, "2016", "C1", "2016") for c in "ABP"],
                                  "cand_id string, cand_election_yr string, cmte_id string, file_yr string")
    by_state = finance.money_by_contributor_state(spark.createDataFrame(ROWS, SCHEMA))
    assert rows_of(finance.home_state_money_share(current, links, by_state)) == [
        ("A", "2016", 207, 0, -50, 1.0), ("B", "2016", 0, 207, -50, 0.0)]


def finances(spark, rows):
    return spark.createDataFrame([("H", "NY", "01", "2016", *r) for r in rows],
                                 "cand_office string, cand_office_st string, cand_office_district string, "
                                 "cand_election_yr string, cand_id string, amt long")


def test_recount_leaves_out_memo_entries_and_copies(spark):
    table = spark.createDataFrame([(1, "C1", "2016", 60, None), (1, "C1", "2016", 60, None), (2, "C2", "2016", 90, "x"),
                                   (3, "C3", "2016", 5, "X"), (4, "C4", "2016", None, None)],
                                  "sub_id long, cmte_id string, file_yr string, transaction_amt int, memo_cd string")
    assert rows_of(finance.recounted_committee_totals(table)) == [
        ("C1", "2016", 120, 60, True), ("C2", "2016", 90, 90, True), ("C3", "2016", 5, None, False),
        ("C4", "2016", None, None, True)]
    filed = finance.top_fundraisers(finances(spark, [("A", 120), ("B", 90), ("C", 5)]))
    recount = finance.top_fundraisers(finances(spark, [("A", 60), ("B", 90)]))
    race = ("H", "NY", "01", "2016")
    assert rows_of(finance.changed_top_fundraisers(filed, recount)) == [(*race, "A", 120, 60, 1, 0), (*race, "B", 90, 90, 0, 1)]
    assert rows_of(finance.changed_top_fundraisers(filed, filed)) == []
    assert rows_of(finance.changed_top_fundraisers(filed, recount.limit(0))) == [(*race, "A", 120, None, 1, 0)]


def test_winners_rank_among_all_fundraisers_of_the_race(spark):
    money = finances(spark, [("A", 50), ("A", 50), ("B", 50), ("C", 20), ("D", None)])
    winners = spark.createDataFrame([("H", c, "2016") for c in "BCDE"],
                                    "cand_office string, cand_id string, cand_election_yr string")
    assert [r[4:] for r in rows_of(finance.winner_fundraising_ranks(money, winners))] == [
        ("B", 50, 50, 4, 1), ("C", 20, 50, 4, 3), ("D", None, 50, 4, None)]


def test_repeated_records_are_counted_without_sorting(spark):
    repeated = finance.repeated_contribution_records(spark.createDataFrame(ROWS, SCHEMA))
    assert rows_of(repeated) == [(1, "C1", "2016", 100, 2, 100)]
    assert "SortAggregate" not in repeated._jdf.queryExecution().executedPlan().toString()
