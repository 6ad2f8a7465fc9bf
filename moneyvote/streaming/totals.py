"""Streaming jobs: running money totals and raw-line ingestion.

Committee totals use Structured Streaming's own state: a streaming
aggregation keeps the running sums in the state store, which is checkpointed
with the source offsets, so a restarted query resumes exactly where the last
committed micro-batch ended without losing or double-counting rows. No
watermark is set, so no row is ever dropped for arriving late. After each
micro-batch the full totals table is published as a new snapshot
(``outputMode("complete")``); the table is bounded by the number of committee
keys, not by the number of contributions.

Candidate totals credit each committee's money through its links. Joining raw
rows to the links first would shuffle a hot committee into one task, so each
micro-batch is summed per committee first and the per-candidate delta is added
to the previous snapshot instead.

Snapshots go to ``<out>/snapshots/batch=<n>/attempt-<id>``. A stopped write leaves
an attempt without ``_SUCCESS`` that readers skip. A micro-batch replayed after a
restart may find its snapshot already committed: the committee stream then writes
an equal attempt (Spark only keeps the running sums of a batch that was consumed),
the candidate stream, which holds no such state, skips the write.

Line ingestion writes through Spark's file sink, which is exactly-once by
itself: a restarted query never writes a committed batch twice, and readers of
the sink folder see only committed files. Good and bad lines go to two
partitions of one sink, so each line is read, checked and parsed once.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moneyvote.plans.finance import CANDIDATE_KEY, COMMITTEE_KEY, sum_money
from moneyvote.plans.finance import committee_totals as finance_committee_totals
from moneyvote.streaming.merge import add_nullable
from moneyvote.sources import schemas
from moneyvote.sources.lines import KIND_GOOD, bad_of_split, good_of_split, split_lines
from moneyvote.sources.storage import is_complete, list_children, path_exists


# Layout of the ingestion sink: split_lines columns, partitioned by kind.
_INGESTED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
     T.StructField("line_no", T.LongType()), T.StructField("reason", T.StringType())]
    + schemas.CONTRIBUTIONS.fields
    + [T.StructField(schemas.FILE_YEAR, T.StringType()), T.StructField("kind", T.StringType())])


def stream_source(path: str) -> str:
    """A pattern a file stream can watch that matches exactly ``path``.

    A file stream source needs a folder or a pattern; a dataset stored as a
    single file is neither, so its last character is put in brackets. The
    pattern matches a folder just as well.
    """
    trimmed = path.rstrip("/")
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                options: Mapping[str, str] | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(path)


def snapshot_dir(out: str, batch_id: int) -> str:
    return f"{out}/snapshots/batch={batch_id:012d}"


def committed_snapshot(spark: SparkSession, out: str, batch_id: int) -> str | None:
    base = snapshot_dir(out, batch_id)
    for name in list_children(spark, base):
        if name.startswith("attempt-") and is_complete(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def _publish_snapshots(out: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{snapshot_dir(out, batch_id)}/attempt-{uuid.uuid4().hex}")
    return publish


def latest_snapshot(spark: SparkSession, out: str, empty_schema: str | None = None) -> DataFrame:
    """The newest committed totals snapshot written by a totals stream.

    Before any micro-batch has run there is no snapshot: with ``empty_schema``
    an empty table of that schema is returned, otherwise an error is raised.
    """
    for name in reversed(list_children(spark, f"{out}/snapshots")):
        if name.startswith("batch="):
            path = committed_snapshot(spark, out, int(name.split("=", 1)[1]))
            if path is not None:
                return spark.read.parquet(path)
    if empty_schema is not None:
        return spark.createDataFrame([], empty_schema)
    raise RuntimeError(f"no committed snapshot under {out}")


def run_totals_stream(totals: DataFrame, out: str, checkpoint: str | None = None,
                      available_now: bool = True):
    """Start a streaming aggregation that publishes snapshots under ``out``.

    With ``available_now`` the query processes everything present and stops.
    Returns the streaming query.
    """
    writer = (totals.writeStream.outputMode("complete")
              .foreachBatch(_publish_snapshots(out))
              .option("checkpointLocation", checkpoint or f"{out}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def committee_totals_stream(contributions: DataFrame) -> DataFrame:
    """Running committee totals over a contributions stream."""
    return contributions.groupBy(*COMMITTEE_KEY).agg(sum_money("transaction_amt").alias("amt"))


def candidate_totals_delta(batch: DataFrame, links: DataFrame) -> DataFrame:
    """Candidate money carried by one batch of contributions.

    The batch is first summed per committee and cycle (partial aggregation, so
    a committee holding a large share of the rows never lands whole in one
    task), then credited through ``links`` (``cand_id, cand_election_yr,
    cmte_id, link_file_yr``: one row per link of the clean registry) and summed
    per candidate and election.
    """
    per_committee = finance_committee_totals(batch)
    credited = links.select(*CANDIDATE_KEY, "cmte_id", F.col("link_file_yr").alias("file_yr")) \
        .join(per_committee, on=COMMITTEE_KEY, how="inner")
    return credited.groupBy(*CANDIDATE_KEY).agg(sum_money("amt").alias("amt"))


def previous_snapshot(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """The snapshot of the batch before ``batch_id``; None for the first batch.

    Spark starts a batch only after the one before it has ended, so that
    snapshot exists and no older one has to be looked for.
    """
    if batch_id == 0:
        return None
    path = committed_snapshot(spark, out, batch_id - 1)
    if path is None:
        raise RuntimeError(f"the snapshot before batch {batch_id} is missing under {out}")
    return spark.read.parquet(path)


def _merge_deltas(out: str, keys: list[str], to_delta):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed_snapshot(spark, out, batch_id) is not None:
            return  # a replay of a batch whose snapshot was already published
        delta = to_delta(batch).withColumnRenamed("amt", "__new")
        prev = previous_snapshot(spark, out, batch_id)
        if prev is None:
            snapshot = delta.withColumnRenamed("__new", "amt")
        else:
            snapshot = (prev.withColumnRenamed("amt", "__old").join(delta, on=keys, how="full_outer")
                        .select(*keys, add_nullable(F.col("__old"), F.col("__new")).alias("amt")))
        snapshot.write.parquet(f"{snapshot_dir(out, batch_id)}/attempt-{uuid.uuid4().hex}")
    return merge


def run_candidate_totals_stream(contributions: DataFrame, links: DataFrame, out: str,
                                checkpoint: str | None = None, available_now: bool = True):
    """Keep candidate totals current over a contributions stream.

    Each micro-batch is reduced to a per-candidate delta
    (:func:`candidate_totals_delta`) and added to the previous snapshot by a
    full outer join on the candidate key; the result is published as the
    batch's snapshot. A replayed batch whose snapshot is committed is skipped,
    and one whose snapshot is missing is rebuilt from the snapshot before it,
    so restarts neither lose nor double-count rows.
    """
    writer = (contributions.select("cmte_id", "file_yr", "transaction_amt").writeStream
              .foreachBatch(_merge_deltas(out, list(CANDIDATE_KEY),
                                          lambda b: candidate_totals_delta(b, links)))
              .option("checkpointLocation", checkpoint or f"{out}/_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_lines(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start exactly-once ingestion of raw lines into ``out``.

    One file-sink query checks and parses each line once
    (:func:`moneyvote.sources.lines.split_lines`) and writes it partitioned by
    ``kind``: parsed good lines under ``kind=contributions``, bad lines with
    their reason under ``kind=quarantine``. The file sink commits each
    micro-batch in its metadata log, so a restarted query never writes a batch
    twice; read the results with :func:`read_ingested`. Returns the query.
    """
    writer = (split_lines(lines).writeStream.format("parquet").outputMode("append")
              .partitionBy("kind")
              .option("path", out)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, out: str, kind: str = KIND_GOOD) -> DataFrame:
    """Committed rows of one kind written by :func:`ingest_lines`.

    The sink folder is read as a whole (so only files in its commit log are
    seen) and pruned to the ``kind`` partition.
    """
    if not path_exists(spark, out):
        empty = spark.createDataFrame([], _INGESTED_SCHEMA)
        return good_of_split(empty) if kind == KIND_GOOD else bad_of_split(empty)
    split = spark.read.schema(_INGESTED_SCHEMA).parquet(out)
    return good_of_split(split) if kind == KIND_GOOD else bad_of_split(split)
