"""Candidate money totals with saved stages, so a stopped run resumes.

Stages, in order: contributions, committee totals, linked committees, linked
money, candidate totals. Each is written as Parquet into its own attempt folder
``<folder>/<run>/<stage>/attempt-<id>``; an attempt counts only once Spark has
committed it (its ``_SUCCESS`` marker exists), so a partly written stage is
never read. Nothing is ever deleted: a stopped attempt is simply ignored and a
new attempt is written next to it.

Each run has a name, such as its date. A new run recomputes every stage from the
sources, so new contribution data is never ignored. With ``resume=True`` the named
run goes on: a stage that it committed is read back, and only the stages after the
last complete one run again. Stages of other runs are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moneyvote.plans import candidates as cand
from moneyvote.plans import finance
from moneyvote.sources import schemas
from moneyvote.sources.files import read_checkpoint, write_checkpoint
from moneyvote.sources.storage import is_complete, list_children

STAGES = ("contributions", "committee_totals", "linked_committees", "linked_money", "candidate_totals")

# Saved contributions are partitioned by cycle so later reads can prune cycles;
# the schema keeps ``file_yr`` as text when read back.
_CONTRIBUTIONS_SCHEMA = T.StructType(schemas.CONTRIBUTIONS.fields
                                     + [T.StructField(schemas.FILE_YEAR, T.StringType(), True)])


class StageStopped(RuntimeError):
    """Raised when a run is asked to stop after a given stage."""


def complete_attempt(spark: SparkSession, folder: str, stage: str) -> str | None:
    """Path of a committed attempt of ``stage``, or None."""
    base = f"{folder}/{stage}"
    for name in list_children(spark, base):
        if name.startswith("attempt-") and is_complete(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def candidate_totals_staged(spark: SparkSession, contributions: DataFrame, links: DataFrame,
                            candidates: DataFrame, folder: str, run: str, resume: bool = False,
                            stop_after: str | None = None) -> DataFrame:
    """Candidate totals computed through the saved stages of ``run`` under ``folder``.

    Starting a run under a name already used raises ``ValueError``: its stages may
    come from other data.
    ``stop_after`` names a stage after whose save the run stops with
    :class:`StageStopped` (used to exercise resuming).
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}")
    run_folder = f"{folder}/{run}"
    if not resume and list_children(spark, run_folder):
        raise ValueError(f"run {run!r} was started before: resume it, or name a new run")
    saved: dict[str, DataFrame] = {}

    def save(stage: str, df: DataFrame) -> DataFrame:
        path = f"{run_folder}/{stage}/attempt-{uuid.uuid4().hex}"
        if stage == "contributions":
            write_checkpoint(df, path, partition_by=[schemas.FILE_YEAR])
            out = read_checkpoint(spark, path, _CONTRIBUTIONS_SCHEMA)
        else:
            write_checkpoint(df, path)
            out = read_checkpoint(spark, path)
        if stop_after == stage:
            raise StageStopped(stage)
        return out

    builders: dict[str, Callable[[], DataFrame]] = {
        "contributions": lambda: contributions.select(*schemas.CONTRIBUTION_COLUMNS),
        "committee_totals": lambda: finance.committee_totals(stage("contributions")),
        "linked_committees": lambda: finance.link_committees(cand.current_candidates(candidates), links),
        "linked_money": lambda: finance.linked_committee_money(stage("linked_committees"),
                                                               stage("committee_totals")),
        "candidate_totals": lambda: finance.candidate_totals(stage("linked_money")),
    }

    def stage(name: str) -> DataFrame:
        if name in saved:
            return saved[name]
        done = complete_attempt(spark, run_folder, name) if resume else None
        if done is not None:
            saved[name] = (read_checkpoint(spark, done, _CONTRIBUTIONS_SCHEMA)
                           if name == "contributions" else read_checkpoint(spark, done))
        else:
            saved[name] = save(name, builders[name]())
        return saved[name]

    if not resume:
        # Build every stage in order, so each one is saved even when a later
        # stage would not need it.
        for name in STAGES:
            stage(name)
    return stage("candidate_totals")
