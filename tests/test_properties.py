"""Properties of the group operators against plain Python, on random small rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moneyvote.operators import groups
from moneyvote.plans import finance
from moneyvote.sources.tables import Tables
from tests.conftest import rows_of, sort_key

KEYS = st.sampled_from(["a", "b", "c", None])
VALUES = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
ROWS = st.lists(st.tuples(KEYS, KEYS, VALUES), min_size=0, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "k1 string, k2 string, v int"


def expected_flags(rows):
    best = defaultdict(lambda: None)
    for k1, k2, v in rows:
        if k1 is not None and k2 is not None and v is not None:
            best[(k1, k2)] = v if best[(k1, k2)] is None else max(best[(k1, k2)], v)
    return sorted(((k1, k2, v, int(k1 is not None and k2 is not None and v is not None
                                   and v == best[(k1, k2)])) for k1, k2, v in rows), key=sort_key)


@SETTINGS
@given(rows=ROWS)
def test_flag_group_max_matches_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    for strategy in (groups.AGGREGATE, groups.WINDOW):
        assert rows_of(groups.flag_group_max(df, ["k1", "k2"], "v", "m", strategy)) == expected_flags(rows)


@SETTINGS
@given(rows=ROWS)
def test_keep_unique_keys_matches_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    counts = Counter((k1, k2) for k1, k2, _ in rows)
    want = sorted((r for r in rows if r[0] is not None and r[1] is not None and counts[(r[0], r[1])] == 1),
                  key=sort_key)
    for strategy in (groups.AGGREGATE, groups.WINDOW):
        assert rows_of(groups.keep_unique_keys(df, ["k1", "k2"], strategy)) == want


@SETTINGS
@given(rows=ROWS)
def test_keep_latest_and_unambiguous_match_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    newest = {}
    ids = defaultdict(set)
    for k1, k2, v in rows:
        if k1 is not None and v is not None:
            newest[k1] = v if k1 not in newest else max(newest[k1], v)
        if k1 is not None and k2 is not None:
            ids[k1].add(k2)
    want_latest = sorted((r for r in rows if r[0] is not None and r[2] is not None and r[2] == newest[r[0]]),
                         key=sort_key)
    want_unamb = sorted((r for r in rows if r[0] is not None and r[1] is not None and len(ids[r[0]]) == 1),
                        key=sort_key)
    for strategy in (groups.AGGREGATE, groups.WINDOW):
        assert rows_of(groups.keep_latest(df, ["k1"], "v", strategy)) == want_latest
        assert rows_of(groups.keep_unambiguous(df, ["k1"], "k2", strategy)) == want_unamb


def test_committee_totals_preserve_the_grand_total(spark, data_dir):
    c = Tables(spark, f"{data_dir}/odd").contributions
    totals = finance.committee_totals(c)
    assert totals.agg(F.sum("amt")).first()[0] == c.agg(F.sum("transaction_amt")).first()[0]
    assert totals.count() == c.select("cmte_id", "file_yr").distinct().count()
