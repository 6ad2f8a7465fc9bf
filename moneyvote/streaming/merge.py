"""A committee-totals table that takes batches of raw filing lines.

The table is versioned on plain Parquet (no table format needed). Each merge writes
under a tag of its own:

* ``<root>/versions/tag=<tag>/`` - the full totals (``cmte_id, file_yr, amt``);
* ``<root>/merged/tag=<tag>/``   - the ``line_id`` values it merged, by ``file_name``;
* ``<root>/commits/<n>.json``    - names the tag that became version ``n``, created
  *after* both folders are written and never overwritten.

The current table is the version with the highest number, so a merge is all or
nothing: one that stops before its commit leaves folders no reader ever looks at. A
rerun of the same batch finds its ``line_id`` values already merged and adds nothing.
Of two merges that overlap, one gets the next version number; the other starts again
from that version, so both count once.

Each merge sums only the batch per key (partial aggregation absorbs hot
committees) and combines it with the current totals by a full outer join on the
key, so the work per batch is bounded by the number of committee-cycle keys,
not by the history of contributions.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moneyvote.plans.finance import COMMITTEE_KEY, committee_totals
from moneyvote.sources.lines import KIND_GOOD, split_lines
from moneyvote.sources.storage import newest_commit, path_exists, write_if_absent

_COMMITS_SCHEMA = "version long, tag string"
_MERGED_SCHEMA = "line_id long, tag string, file_name string"


def add_nullable(old: Column, new: Column) -> Column:
    """``old + new`` where a NULL side counts as absent; two NULLs stay NULL."""
    return F.when(old.isNull(), new).when(new.isNull(), old).otherwise(old + new)


@dataclass
class TotalsTable:
    """Versioned committee totals under ``root``."""

    spark: SparkSession
    root: str

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(_COMMITS_SCHEMA).json(f"{self.root}/commits")

    def _head(self) -> Row | None:
        return newest_commit(self.spark, f"{self.root}/commits", _COMMITS_SCHEMA)

    def _totals(self, tag: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/versions/tag={tag}")

    def version(self) -> int | None:
        head = self._head()
        return None if head is None else int(head["version"])

    def read(self) -> DataFrame:
        """The current totals."""
        head = self._head()
        if head is None:
            raise RuntimeError(f"no committed totals under {self.root}")
        return self._totals(head["tag"])

    def merged_line_ids(self) -> DataFrame:
        """The lines merged by committed versions (``line_id, file_name``).

        Folders of merges that never committed have no match among the commits.
        """
        if not path_exists(self.spark, f"{self.root}/merged"):
            return self.spark.createDataFrame([], "line_id long, file_name string")
        return (self.spark.read.schema(_MERGED_SCHEMA).parquet(f"{self.root}/merged")
                .join(self._commits(), "tag", "left_semi").select("line_id", "file_name"))

    def _commit(self, version: int, tag: str) -> bool:
        """Make the totals written under ``tag`` version ``version``, unless it is taken."""
        return write_if_absent(self.spark, f"{self.root}/commits/{version:010d}.json",
                               json.dumps({"version": version, "tag": tag}))

    def create(self, totals: DataFrame) -> None:
        """Start the table from existing totals (version 0)."""
        tag = uuid.uuid4().hex
        if self.version() is None:
            totals.select(*COMMITTEE_KEY, "amt").write.parquet(f"{self.root}/versions/tag={tag}")
            if self._commit(0, tag):
                return
        raise RuntimeError(f"totals table under {self.root} already exists")

    def merge_lines(self, lines: DataFrame) -> bool:
        """Merge a batch of raw lines; returns False when nothing new was merged.

        Bad lines (see :mod:`moneyvote.sources.lines`) are skipped; lines
        already merged by an earlier version are skipped too.
        """
        if self.version() is None:
            raise RuntimeError(f"create the totals table under {self.root} first")
        # Each line is checked and parsed once, in the write of the staged batch.
        staged = f"{self.root}/staging/{uuid.uuid4().hex}"
        split_lines(lines).write.partitionBy("kind").parquet(staged)
        good = self.spark.read.parquet(staged).where(F.col("kind") == KIND_GOOD)
        merged = self._merge_once(good)
        while merged is None:  # another merge took the version: go on from its totals
            merged = self._merge_once(good)
        return merged

    def _merge_once(self, good: DataFrame) -> bool | None:
        """Merge what no version has yet; None if another merge took the next version.

        The head is read before the merged lines: a merge that commits in between can
        only make this one lose the version and start again.
        """
        head = self._head()
        tag = uuid.uuid4().hex
        # Only the history of the batch's own files can hold its lines. Lines without a
        # file name come apart, as Spark skips partitions only for a plain equality.
        merged = self.merged_line_ids()
        history = merged.join(good.select("file_name").distinct(), "file_name", "left_semi").unionByName(
            merged.where("file_name is null"))
        # The new lines are saved, so the anti-join with the history runs once.
        fresh = f"{self.root}/staging/{tag}"
        good.join(history.select("line_id"), "line_id", "left_anti").write.parquet(fresh)
        batch = self.spark.read.schema(good.schema).parquet(fresh)
        if batch.isEmpty():
            return False
        delta = committee_totals(batch).withColumnRenamed("amt", "new_amt")
        old = self._totals(head["tag"]).withColumnRenamed("amt", "old_amt")
        (old.join(delta, on=COMMITTEE_KEY, how="full_outer")
         .select(*COMMITTEE_KEY, add_nullable(F.col("old_amt"), F.col("new_amt")).alias("amt"))
         .write.parquet(f"{self.root}/versions/tag={tag}"))
        (batch.select("line_id", "file_name").write.partitionBy("file_name")
         .parquet(f"{self.root}/merged/tag={tag}"))
        return True if self._commit(int(head["version"]) + 1, tag) else None
