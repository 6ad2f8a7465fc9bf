"""Jobs that write: what lands in the run folder under the checkpoint root."""

from __future__ import annotations

import os

import pytest

from moneyvote.jobs import money, registry, reports
from moneyvote.sources.storage import checkpoint_root


def _new_run_folder(spark, prefix, before):
    root = checkpoint_root(spark).replace("file:", "")
    after = {d for d in os.listdir(root) if d.startswith(prefix)}
    (folder,) = after - before
    return os.path.join(root, folder)


def _runs(spark, prefix):
    root = checkpoint_root(spark).replace("file:", "")
    return {d for d in os.listdir(root) if d.startswith(prefix)} if os.path.isdir(root) else set()


@pytest.fixture()
def local_root(spark):
    root = checkpoint_root(spark)
    if not (root.startswith("/") or root.startswith("file:")):
        pytest.skip("checkpoint root is not on the local file system")
    return root


def _data_files(path):
    return [f for f in os.listdir(path) if f.startswith("part-")]


def test_house_report_writes_one_csv_file_with_header(spark, data_dir, local_root):
    before = _runs(spark, "house_report-")
    saved = reports.house_report(spark, f"{data_dir}/sf0.001")
    folder = _new_run_folder(spark, "house_report-", before)
    csv_dir = os.path.join(folder, "house_report.csv")
    (data,) = _data_files(csv_dir)
    with open(os.path.join(csv_dir, data)) as fh:
        header = fh.readline().strip().split(",")
        rows = sum(1 for _ in fh)
    assert header == saved.columns
    assert rows == saved.count()


def test_all_offices_run_writes_reports_and_matrices(spark, data_dir, local_root):
    before = _runs(spark, "election_reports-")
    reports.election_reports_all_offices(spark, f"{data_dir}/sf0.001")
    folder = _new_run_folder(spark, "election_reports-", before)
    names = set(os.listdir(folder))
    for office in ("house", "senate", "president"):
        assert f"{office}_report.csv" in names and f"{office}_report_outcome_matrix.csv" in names
    assert {"top_fundraisers", "current_candidates"} <= set(os.listdir(os.path.join(folder, "stages")))


def test_tables_are_written_and_returned(spark, data_dir, local_root):
    for prefix, job in (("committee_totals-", money.committee_totals),
                        ("current_candidates-", registry.current_candidates)):
        before = _runs(spark, prefix)
        df = job(spark, f"{data_dir}/sf0.001")
        folder = _new_run_folder(spark, prefix, before)
        table = os.path.join(folder, prefix.rstrip("-"))
        assert os.path.exists(os.path.join(table, "_SUCCESS"))
        assert df.count() == spark.read.parquet(table).count()


def test_command_line_writes_reports(spark, data_dir, scratch, capsys):
    from moneyvote.__main__ import main
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.files.maxPartitionBytes")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        main(["reports", "--tables", f"{data_dir}/sf0.001", "--out", f"{scratch}/cli"])
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert {"house_report.csv", "senate_report.csv", "president_report.csv"} <= set(os.listdir(f"{scratch}/cli"))
    assert "office H" in capsys.readouterr().out
