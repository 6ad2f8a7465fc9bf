"""Generic group operators: compare each row with an aggregate of its group.

Each operator is written as *aggregate, then join back on the group key*:

* the aggregate runs as partial (map-side) plus final aggregation, so a hot key
  holding a large share of the rows is reduced inside every map task before the
  shuffle and never lands whole in one task;
* the join back is an equi-join on the key. Adaptive execution broadcasts the
  aggregate when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
  and otherwise runs a sort-merge join whose skewed partitions it splits.

An equi-join never matches a NULL key, which is exactly the rule these operators
need: a row with any NULL key part never counts as a group member.

``strategy="window"`` computes the same result with a window over the key
instead: one scan and one shuffle, but every group is sorted whole inside one
task. That is the cheaper plan for bounded tables (the candidate registry,
election results, per-candidate finances), whose groups are races or natural
keys of a few rows; it is the wrong plan for a table that grows with volume,
where one key may hold a large share of all rows. Windows group NULL keys
together, so the window forms carry an explicit non-NULL guard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneyvote.functions.values import all_not_null

_AGG = "__group_agg"
_FLAG = "__group_flag"


AGGREGATE = "aggregate"
WINDOW = "window"


def _key_cols(keys: Sequence[str]) -> list[str]:
    if not keys:
        raise ValueError("a group key needs at least one column")
    return list(keys)


def _check(strategy: str) -> None:
    if strategy not in (AGGREGATE, WINDOW):
        raise ValueError(f"unknown strategy {strategy!r}")


def flag_group_max(df: DataFrame, keys: Sequence[str], value: str | Column, out: str,
                   strategy: str = AGGREGATE) -> DataFrame:
    """Add ``out`` = 1 on every row whose value equals its group's maximum, else 0.

    All rows are kept. Ties all get 1. A NULL value, or a NULL key part, gives 0.
    """
    keys = _key_cols(keys)
    _check(strategy)
    value_col = F.col(value) if isinstance(value, str) else value
    cols = df.columns
    if strategy == WINDOW:
        top = F.max(value_col).over(Window.partitionBy(*keys))
        flag = F.when(all_not_null(keys) & value_col.isNotNull() & (value_col == top), 1).otherwise(0)
        return df.select(*cols, flag.cast("int").alias(out))
    tagged = df.select(*cols, value_col.alias(_AGG))
    maxima = (tagged.where(all_not_null(keys)).groupBy(*keys)
              .agg(F.max(_AGG).alias(f"{_AGG}_max")))
    joined = tagged.join(maxima, on=keys, how="left")
    flag = F.when(F.col(_AGG).isNotNull() & (F.col(_AGG) == F.col(f"{_AGG}_max")), 1).otherwise(0)
    return joined.select(*cols, flag.cast("int").alias(out))


def group_max(df: DataFrame, keys: Sequence[str], value: str | Column, out: str) -> DataFrame:
    """One row per group with all key parts non-NULL: the group's maximum value."""
    keys = _key_cols(keys)
    value_col = F.col(value) if isinstance(value, str) else value
    return df.where(all_not_null(keys)).groupBy(*keys).agg(F.max(value_col).alias(out))


def singleton_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (all parts non-NULL) that occur in exactly one row of ``df``."""
    keys = _key_cols(keys)
    return (df.where(all_not_null(keys)).groupBy(*keys).count()
            .where(F.col("count") == 1).drop("count"))


def keep_unique_keys(df: DataFrame, keys: Sequence[str], strategy: str = AGGREGATE) -> DataFrame:
    """Keep the rows whose key occurs exactly once; repeated keys are dropped whole.

    This is not ``dropDuplicates``: no member of a repeated key survives. A row
    with a NULL key part is dropped too.
    """
    _check(strategy)
    cols = df.columns
    if strategy == WINDOW:
        keys = _key_cols(keys)
        n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        # NULL keys form their own window groups, so filtering them after the
        # count leaves the counts of complete keys unchanged.
        counted = df.select(*cols, n.alias(_AGG))
        return counted.where(all_not_null(keys) & (F.col(_AGG) == 1)).select(*cols)
    return df.join(singleton_keys(df, keys), on=list(keys), how="left_semi").select(*cols)


def repeated_keys(df: DataFrame, keys: Sequence[str], out: str = "n_rows") -> DataFrame:
    """Keys that occur more than once or have a NULL part, with their row counts.

    NULL parts group together here, since the point is to audit what
    :func:`keep_unique_keys` drops.
    """
    keys = _key_cols(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    return counted.where((F.col(out) > 1) | ~all_not_null(keys))


def distinct_ids_per_key(df: DataFrame, keys: Sequence[str], id_col: str,
                         out: str = "n_ids", ids_out: str | None = None) -> DataFrame:
    """Number of distinct ``id_col`` values per key (all parts non-NULL).

    With ``ids_out`` the distinct ids are also listed, sorted by code point. The
    list is bounded by the number of ids sharing one natural key.
    """
    keys = _key_cols(keys)
    aggs = [F.count_distinct(id_col).alias(out)]
    if ids_out:
        aggs.append(F.sort_array(F.collect_set(id_col)).alias(ids_out))
    return df.where(all_not_null(keys)).groupBy(*keys).agg(*aggs)


def ambiguous_keys(df: DataFrame, keys: Sequence[str], id_col: str,
                   out: str = "n_ids", ids_out: str = "ids") -> DataFrame:
    """Keys shared by two or more distinct ids, with the ids."""
    return (distinct_ids_per_key(df, keys, id_col, out=out, ids_out=ids_out)
            .where(F.col(out) > 1))


def keep_unambiguous(df: DataFrame, keys: Sequence[str], id_col: str,
                     strategy: str = AGGREGATE) -> DataFrame:
    """Keep rows whose key (all parts non-NULL) carries exactly one distinct id.

    ``min(id) == max(id)`` over the non-NULL ids is the same test as one distinct
    id, and aggregates in a single shuffle where a distinct count needs two.
    """
    keys = _key_cols(keys)
    _check(strategy)
    if strategy == WINDOW:
        w = Window.partitionBy(*keys)
        cols = df.columns
        rows = df.where(all_not_null(keys) & F.col(id_col).isNotNull())
        flagged = rows.select(*cols, (F.min(id_col).over(w) == F.max(id_col).over(w)).alias(_FLAG))
        return flagged.where(F.col(_FLAG)).select(*cols)
    one_id = (df.where(all_not_null(keys) & F.col(id_col).isNotNull()).groupBy(*keys)
              .agg((F.min(id_col) == F.max(id_col)).alias(_FLAG))
              .where(F.col(_FLAG)).drop(_FLAG))
    return (df.where(F.col(id_col).isNotNull()).join(one_id, on=keys, how="left_semi")
            .select(*df.columns))


def keep_latest(df: DataFrame, keys: Sequence[str], version: str, strategy: str = AGGREGATE) -> DataFrame:
    """Keep every row at the greatest ``version`` of its key; ties all stay.

    Rows with a NULL key part or version are dropped.
    """
    keys = _key_cols(keys)
    _check(strategy)
    if strategy == WINDOW:
        cols = df.columns
        newest = F.max(version).over(Window.partitionBy(*keys))
        # NULL keys form their own window groups; they are removed afterwards.
        ranked = df.select(*cols, newest.alias(_AGG))
        return ranked.where(all_not_null(keys) & (F.col(version) == F.col(_AGG))).select(*cols)
    newest = group_max(df.where(F.col(version).isNotNull()), keys, version, _AGG)
    return (df.join(newest, on=keys, how="inner")
            .where(F.col(version) == F.col(_AGG))
            .select(*df.columns))


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Greatest ``version`` per key (all key parts non-NULL)."""
    return group_max(df, keys, version, version)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows (NULL equal to NULL)."""
    return df.distinct()
