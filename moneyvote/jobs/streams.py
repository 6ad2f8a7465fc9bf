"""Streaming jobs over the tables. Each takes ``(spark, tables_root)``.

Each job runs its stream over everything present (``availableNow``) and
returns the final table it maintained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneyvote.plans import finance
from moneyvote.plans.candidates import current_candidates
from moneyvote.sources.storage import new_run_dir
from moneyvote.sources.tables import BULK_LINES, CONTRIBUTIONS, KNOWN_SCHEMAS, Tables, table_path
from moneyvote.streaming import totals as st


def _table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stream over one table, stored as a file, a folder or partition folders.

    Without ``basePath`` Spark would take each folder that the pattern matches for
    the table's top, and lose columns that only partition folders carry.
    """
    return st.read_stream(spark, st.stream_source(table_path(root, name)), KNOWN_SCHEMAS[name],
                          {"basePath": root})


def committee_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Committee totals kept current while contributions stream in."""
    out = new_run_dir(spark, "committee_totals_stream")
    q = st.run_totals_stream(st.committee_totals_stream(_table_stream(spark, root, CONTRIBUTIONS)), out)
    q.awaitTermination()
    return st.latest_snapshot(spark, out, "cmte_id string, file_yr string, amt bigint")


def candidate_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Candidate totals kept current as contributions stream in against fixed links."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "candidate_totals_stream")
    # The fixed side is saved once, so micro-batches read it instead of
    # re-deriving the clean registry each time.
    finance.link_committees(current_candidates(t.candidates), t.committee_links) \
        .write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    q = st.run_candidate_totals_stream(_table_stream(spark, root, CONTRIBUTIONS), links, out)
    q.awaitTermination()
    return st.latest_snapshot(spark, out, "cand_id string, cand_election_yr string, amt bigint")


def contribution_lines_stream(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines parsed as they arrive: good lines to contributions, bad to quarantine."""
    folder = new_run_dir(spark, "contribution_lines_stream")
    st.ingest_lines(_table_stream(spark, root, BULK_LINES), f"{folder}/lines", f"{folder}/_checkpoint").awaitTermination()
    return st.read_ingested(spark, f"{folder}/lines")
