"""Streams, saved stages and merges: restarts never lose or double-count rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from moneyvote.jobs import money, streams
from moneyvote.plans import finance
from moneyvote.plans.candidates import current_candidates
from moneyvote.plans.staged import STAGES, StageStopped, candidate_totals_staged
from moneyvote.sources.tables import Tables
from moneyvote.streaming import totals as st
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/odd")


def _land_batches(df, folder, n):
    """Write ``df`` as ``n`` separate files, one per arriving batch."""
    parts = df.withColumn("__b", F.abs(F.xxhash64("sub_id", "cmte_id")) % n)
    paths = []
    for b in range(n):
        p = f"{folder}/batch-{b}"
        parts.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_committee_totals_stream_survives_restart(spark, tables, scratch):
    contributions = tables.contributions
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    staged = _land_batches(contributions, f"{scratch}/staged", 3)
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def run():
        stream = st.read_stream(spark, landing, contributions.schema,
                                {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"})
        st.run_totals_stream(st.committee_totals_stream(stream), out, ck).awaitTermination()

    # First two batches arrive, the query stops; the third arrives and it restarts.
    for p in staged[:2]:
        os.rename(p, f"{landing}/{os.path.basename(p)}")
    run()
    os.rename(staged[2], f"{landing}/{os.path.basename(staged[2])}")
    run()
    run()
    assert rows_of(st.latest_snapshot(spark, out)) == rows_of(finance.committee_totals(contributions))


def test_candidate_totals_stream_survives_restart(spark, tables, scratch):
    links = finance.link_committees(current_candidates(tables.candidates), tables.committee_links)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    staged = _land_batches(tables.contributions, f"{scratch}/staged", 4)
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def run():
        stream = st.read_stream(spark, landing, tables.contributions.schema,
                                {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"})
        st.run_candidate_totals_stream(stream, links, out, ck).awaitTermination()

    for p in staged[:3]:
        os.rename(p, f"{landing}/{os.path.basename(p)}")
    run()
    os.rename(staged[3], f"{landing}/{os.path.basename(staged[3])}")
    run()
    batch = finance.attribute_money(current_candidates(tables.candidates), tables.committee_links,
                                    tables.contributions)
    assert rows_of(st.latest_snapshot(spark, out)) == rows_of(batch)


def test_staged_totals_resume_after_every_stage(spark, tables, scratch):
    t = tables
    full = rows_of(candidate_totals_staged(spark, t.contributions, t.committee_links, t.candidates,
                                           f"{scratch}/runs", "full"))
    for i, stage in enumerate(STAGES):
        run = f"stopped-{i}"
        with pytest.raises(StageStopped):
            candidate_totals_staged(spark, t.contributions, t.committee_links, t.candidates,
                                    f"{scratch}/runs", run, stop_after=stage)
        resumed = candidate_totals_staged(spark, t.contributions, t.committee_links, t.candidates,
                                          f"{scratch}/runs", run, resume=True)
        assert rows_of(resumed) == full


def test_staged_totals_ignore_partial_stage(spark, tables, scratch):
    t = tables
    folder = f"{scratch}/runs"
    # A stage folder without a commit marker, as a stopped write leaves it.
    os.makedirs(f"{folder}/stopped/candidate_totals/attempt-partial")
    resumed = candidate_totals_staged(spark, t.contributions, t.committee_links, t.candidates, folder,
                                      "stopped", resume=True)
    fresh = finance.attribute_money(current_candidates(t.candidates), t.committee_links, t.contributions)
    assert rows_of(resumed) == rows_of(fresh)


def test_resumed_run_reads_no_other_runs_stages(spark, tables, scratch):
    t = tables
    amount_type = t.contributions.schema["transaction_amt"].dataType
    newer = t.contributions.withColumn("transaction_amt", F.lit(7).cast(amount_type))

    def totals(contributions, run, **how):
        return candidate_totals_staged(spark, contributions, t.committee_links, t.candidates, scratch, run, **how)

    old = rows_of(totals(t.contributions, "older"))
    with pytest.raises(StageStopped):
        totals(newer, "newer", stop_after="contributions")
    resumed = rows_of(totals(newer, "newer", resume=True))
    assert resumed == rows_of(finance.attribute_money(current_candidates(t.candidates), t.committee_links, newer))
    assert resumed != old
    with pytest.raises(ValueError):
        totals(newer, "older")


def test_committee_stream_replays_a_published_batch(spark, tables, scratch):
    """The query stopped after publishing a batch and before Spark noted it as done."""
    contributions = tables.contributions
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _land_batches(contributions, landing, 2)

    def run():
        stream = st.read_stream(spark, landing, contributions.schema,
                                {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"})
        st.run_totals_stream(st.committee_totals_stream(stream), out, ck).awaitTermination()

    run()
    last = max(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    _land_batches(contributions, f"{landing}/later", 1)
    run()
    expected = finance.committee_totals(contributions.unionByName(contributions))
    assert rows_of(st.latest_snapshot(spark, out)) == rows_of(expected)


@pytest.mark.parametrize("job, batch_job", [
    (streams.committee_totals_stream, money.committee_totals),
    (streams.candidate_totals_stream, money.candidate_totals),
])
def test_streams_read_contributions_partitioned_by_cycle(spark, tables, data_dir, scratch, job,
                                                          batch_job):
    tables.contributions.write.partitionBy("file_yr").parquet(f"{scratch}/contributions.parquet")
    tables.candidates.write.parquet(f"{scratch}/candidates.parquet")
    tables.committee_links.write.parquet(f"{scratch}/committee_links.parquet")
    assert rows_of(job(spark, scratch)) == rows_of(batch_job(spark, f"{data_dir}/odd"))


def test_totals_stream_before_any_batch_is_empty(spark, tables, scratch):
    landing = f"{scratch}/empty"
    os.makedirs(landing)
    stream = st.read_stream(spark, landing, tables.contributions.schema)
    st.run_totals_stream(st.committee_totals_stream(stream), f"{scratch}/out").awaitTermination()
    snap = st.latest_snapshot(spark, f"{scratch}/out", "cmte_id string, file_yr string, amt bigint")
    assert snap.count() == 0 and snap.columns == ["cmte_id", "file_yr", "amt"]
