"""Committee totals that take back a record's old amount when a corrected version arrives.

A filing can be amended: the new version of a record replaces the old one, which may have
been counted already, perhaps for another committee. The stream remembers the newest
version of every record in Structured Streaming's keyed state, which is checkpointed with
the source offsets. When a newer version arrives, it sends on two changes: the old amount
taken back and the new one added. Older versions that arrive late change nothing.

Records are spread by hash over a fixed number of groups, and each group keeps its records
as one table. So versions are compared by the table, not one record at a time. A micro-batch
rewrites the tables of the groups that it touches.

The changes of a micro-batch are summed per committee and cycle and added to the snapshot
of the batch before, so the table of totals never depends on the number of records. A
replayed batch finds its snapshot and writes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from io import BytesIO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from moneyvote.plans.finance import COMMITTEE_KEY
from moneyvote.streaming.totals import committed_snapshot, previous_snapshot, snapshot_dir

# What makes a version newer, in this order; a missing filing number is the lowest.
VERSION = ["file_num", "received_us", "line_id"]
LOWEST = -(2**63)
GROUPS = 1024  # a stream that has begun must keep its number
_SUMS = ["n_records", "n_amounts", "amt"]
_CHANGES = "cmte_id string, file_yr string, n_records long, n_amounts long, amt long"


def _record() -> Column:
    """A record is known by its id; a line without one is a record of its own."""
    return F.coalesce(F.concat(F.lit("record "), "sub_id"), F.concat(F.lit("line "), "line_id"))


def _replace(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Remember the newest version of each record of a group and give the changes that this makes."""
    versions = pd.concat(batches).drop(columns="group").assign(known=False)
    old = versions[:0]
    if state.exists:
        old = pd.read_feather(BytesIO(state.get[0])).assign(known=True)
        versions = pd.concat([versions, old])
    # Of equal versions the known one stays, so a repeated line changes nothing.
    newest = versions.sort_values([*VERSION, "known"]).drop_duplicates("record", keep="last")
    added = newest[~newest["known"]]
    if added.empty:
        return
    table = BytesIO()
    newest.drop(columns="known").reset_index(drop=True).to_feather(table)
    state.update((table.getvalue(),))
    removed = old[old["record"].isin(added["record"])]
    yield pd.concat([added, removed.assign(**{c: -removed[c] for c in _SUMS})])[[*COMMITTEE_KEY, *_SUMS]]


def corrections(versions: DataFrame) -> DataFrame:
    """Changes to committee totals that a stream of record versions makes.

    ``versions`` has line_id, received_at, sub_id, file_num, cmte_id, file_yr and
    transaction_amt. The same version may come again, under any line.
    """
    amount = F.col("transaction_amt").cast("long")
    # Without nulls, whole numbers stay whole in pandas.
    prepared = versions.select(
        _record().alias("record"), F.coalesce(F.col("file_num").cast("long"), F.lit(LOWEST)).alias("file_num"),
        F.unix_micros("received_at").alias("received_us"), "line_id", "cmte_id", "file_yr", F.lit(1).cast("long").alias("n_records"),
        amount.isNotNull().cast("long").alias("n_amounts"), F.coalesce(amount, F.lit(0)).alias("amt"))
    return prepared.withColumn("group", F.pmod(F.xxhash64("record"), F.lit(GROUPS))).groupBy("group").applyInPandasWithState(
        _replace, _CHANGES, "newest binary", "update", GroupStateTimeout.NoTimeout)


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*COMMITTEE_KEY).agg(*(F.sum(c).alias(c) for c in _SUMS))


def run_corrected_totals(versions: DataFrame, out: str, checkpoint: str | None = None, available_now: bool = True):
    """Start the stream; it publishes a snapshot of the totals per micro-batch under ``out``."""
    def publish(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        if committed_snapshot(spark, out, batch_id) is not None:
            return
        before = previous_snapshot(spark, out, batch_id)
        change = _summed(changes)
        totals = change if before is None else _summed(before.unionByName(change))
        totals.where("n_records > 0").write.parquet(f"{snapshot_dir(out, batch_id)}/attempt-{uuid.uuid4().hex}")

    writer = corrections(versions).writeStream.outputMode("update").foreachBatch(publish).option(
        "checkpointLocation", checkpoint or f"{out}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def totals_of(snapshot: DataFrame) -> DataFrame:
    """Counting records and their money per committee and cycle; NULL money if no record has an amount."""
    return snapshot.select(*COMMITTEE_KEY, "n_records", F.when(F.col("n_amounts") > 0, F.col("amt")).alias("amt"))
