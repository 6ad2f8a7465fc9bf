"""Corrected totals over several micro-batches and restarts, on record versions made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from moneyvote.streaming import corrections
from moneyvote.streaming.corrections import run_corrected_totals, totals_of
from moneyvote.streaming.totals import latest_snapshot, read_stream
from tests.conftest import rows_of

SCHEMA = "line_id long, received_at timestamp, sub_id long, file_num int, cmte_id string, file_yr string, transaction_amt int"
BIG = 2**53 + 1  # not exact as a floating-point number


def _version(line, day, record, file_num, committee, amount):
    return line, datetime(2020, 1, 1) + timedelta(days=day), record, file_num, committee, "2016", amount


def test_older_versions_leave_no_trace(spark, scratch):
    batches = [
        [_version(1, 1, BIG, 5, "A", 100), _version(2, 1, BIG + 1, None, "A", 7), _version(3, 1, None, None, "B", None)],
        [_version(4, 2, BIG, 6, "B", 40), _version(5, 2, BIG + 1, None, "A", None), _version(6, 0, 8, 1, "C", 5)],
        [_version(7, 9, BIG, 4, "C", 999), _version(4, 2, BIG, 6, "B", 40), _version(8, 3, 8, 1, None, -5)],
    ]
    wanted = [
        [("A", "2016", 2, 107), ("B", "2016", 1, None)],
        [("A", "2016", 1, None), ("B", "2016", 2, 40), ("C", "2016", 1, 5)],
        [("A", "2016", 1, None), ("B", "2016", 2, 40), (None, "2016", 1, -5)],
    ]
    for rows, totals in zip(batches, wanted):
        # Each batch runs as a query of its own that resumes from the last one's state.
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = read_stream(spark, f"{scratch}/in", spark.createDataFrame([], SCHEMA).schema)
        run_corrected_totals(stream, f"{scratch}/out").awaitTermination()
        assert set(rows_of(totals_of(latest_snapshot(spark, f"{scratch}/out")))) == set(totals)


def test_records_share_entries_of_the_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(corrections, "GROUPS", 3, raising=False)
    versions = [[_version(100 * k + r, k, r, (r * k) % 4, f"C{(r + k) % 5}", 10 * r + k) for r in range(100)] for k in range(3)]
    newest, totals = {}, {}
    for rows in versions:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = run_corrected_totals(read_stream(spark, f"{scratch}/in", spark.createDataFrame([], SCHEMA).schema), f"{scratch}/out")
        stream.awaitTermination()
        assert stream.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    for line, received, record, file_num, committee, _, amount in sum(versions, []):
        newest[record] = max(newest.get(record, (-1,)), (file_num, received, line, committee, amount))
    for *_, committee, amount in newest.values():
        n, money = totals.get(committee, (0, 0))
        totals[committee] = n + 1, money + amount
    assert rows_of(totals_of(latest_snapshot(spark, f"{scratch}/out"))) == sorted((c, "2016", *t) for c, t in totals.items())
