"""Command line: ``spark-submit -m moneyvote`` style entry for the reports.

    python -m moneyvote reports --tables ROOT [--out DIR]
    python -m moneyvote reports --raw DIR --out DIR

``--tables`` reads the curated Parquet tables under ROOT; ``--raw`` reads the
bulk filing files and result CSVs. The three CSV reports and their outcome
matrices are written under ``--out`` (default: a fresh folder under the
session's checkpoint folder), and the outcome matrices are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from moneyvote.jobs.reports import all_reports, reports_from_files
from moneyvote.plans.reports import outcome_matrix
from moneyvote.sources.tuning import apply_scale_settings


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moneyvote")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="write the House, Senate and President reports")
    src = rep.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables", help="folder holding the curated Parquet tables")
    src.add_argument("--raw", help="folder holding the raw bulk files and result CSVs")
    rep.add_argument("--out", help="output folder (must not exist)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("moneyvote").getOrCreate()
    apply_scale_settings(spark, [args.raw or args.tables])
    if args.raw:
        if not args.out:
            parser.error("--raw needs --out")
        saved = reports_from_files(spark, args.raw, args.out)
    else:
        saved = all_reports(spark, args.tables, args.out)
    for office, report in saved.items():
        print(f"office {office}")
        outcome_matrix(report).orderBy("is_winner", "is_max").show()


if __name__ == "__main__":
    main()
