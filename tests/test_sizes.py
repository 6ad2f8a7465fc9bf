"""Quantiles from stored summaries against exact ranks."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

from moneyvote.jobs.contributors import contribution_size_quantiles
from moneyvote.plans.sizes import QUANTILES, add_to_store, size_quantiles
from tests.conftest import rows_of

SCHEMA = "cmte_id string, file_yr string, transaction_amt int"


def _check(found, rows):
    keys = {(c, y) for c, y, amt in rows if amt is not None and amt > 0}
    assert {r[:2] for r in found} == keys and len(found) == len(keys)
    for committee, year, n, *values in found:
        amounts = sorted(amt for c, y, amt in rows if c == committee and y <= year and amt is not None and amt > 0)
        assert n == len(amounts) and values == sorted(values) and amounts[0] <= values[0] and values[-1] <= amounts[-1]
        for q, value in zip(QUANTILES.values(), values):
            assert bisect_left(amounts, value) / n <= q + 0.005 and bisect_right(amounts, value) / n >= q - 0.005


def test_cycles_added_one_by_one(spark, scratch):
    r = random.Random(2)
    rows = [("big", y, int(r.paretovariate(1.1) * 20)) for y in ("2008", "2010", "2012") for _ in range(15000)]
    rows += [("small", y, r.choice([5, 5, 10, -5, None])) for y in ("2010", "2012") for _ in range(40)] + [("none", "2012", -1)]
    for part in ([x for x in rows if x[1] == "2012"][::2], [x for x in rows if x[1] < "2012"], [x for x in rows if x[1] == "2012"][1::2]):
        add_to_store(spark.createDataFrame(part, SCHEMA).repartition(5), scratch)
    _check(rows_of(size_quantiles(spark, scratch)), rows)


def test_job(spark, data_dir):
    for name in ("odd", "sf0.01"):
        rows = [tuple(x) for x in spark.read.parquet(f"{data_dir}/{name}/contributions.parquet").select(
            "cmte_id", "file_yr", "transaction_amt").collect()]
        _check(rows_of(contribution_size_quantiles(spark, f"{data_dir}/{name}")), rows)
