"""Group operators: NULL keys, ties, and properties."""

from __future__ import annotations

import pytest

from moneyvote.operators import groups
from tests.conftest import rows_of

STRATEGIES = pytest.mark.parametrize("strategy", [groups.AGGREGATE, groups.WINDOW])


@STRATEGIES
def test_flag_group_max_ties_nulls_and_row_count(spark, strategy):
    df = spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 10), ("a", 1, 5), ("a", 2, None), (None, 1, 99), ("b", None, 3)],
        "k string, j int, v int")
    out = groups.flag_group_max(df, ["k", "j"], "v", "is_max", strategy)
    assert out.count() == df.count()
    assert sorted(r["is_max"] for r in out.collect()) == [0, 0, 0, 0, 1, 1]
    assert out.columns == ["k", "j", "v", "is_max"]


@STRATEGIES
def test_keep_unique_keys_drops_repeated_groups_whole(spark, strategy):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    out = groups.keep_unique_keys(df, ["k"], strategy)
    assert rows_of(out) == [("b", 3)]
    assert rows_of(groups.keep_unique_keys(out, ["k"], strategy)) == rows_of(out)


@STRATEGIES
def test_keep_unambiguous(spark, strategy):
    df = spark.createDataFrame([("k1", "A"), ("k1", "A"), ("k2", "A"), ("k2", "B"), (None, "C"), ("k3", None)],
                               "k string, id string")
    out = groups.keep_unambiguous(df, ["k"], "id", strategy)
    assert rows_of(out) == [("k1", "A"), ("k1", "A")]


@STRATEGIES
def test_keep_latest_keeps_ties(spark, strategy):
    df = spark.createDataFrame([("x", "2014", 1), ("x", "2016", 2), ("x", "2016", 3), ("y", None, 4)],
                               "k string, ver string, v int")
    out = groups.keep_latest(df, ["k"], "ver", strategy)
    assert rows_of(out) == [("x", "2016", 2), ("x", "2016", 3)]
    assert rows_of(groups.keep_latest(out, ["k"], "ver", strategy)) == rows_of(out)


def test_repeated_keys_groups_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert rows_of(groups.repeated_keys(df, ["k"])) == [("a", 2), (None, 2)]


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"k{i % 7}", i % 5) for i in range(200)], "k string, v int")
    a = rows_of(groups.flag_group_max(df, ["k"], "v", "m"))
    b = rows_of(groups.flag_group_max(df.repartition(13), ["k"], "v", "m"))
    assert a == b
