"""Party leaning of committees, judged by where else their contributors give.

Committees whose candidates are all of one party are fixed at one end of the scale. Every
other committee leans as its contributors do on average, and contributors lean as the
committees that they give to. That makes one equation for each committee. They are solved
together by conjugate gradients: each round sends the current direction over the ties from
committees to contributors and back, and long chains of committees take few rounds.

Ties that can't change the result are left out: those of contributors to a single
committee, and those to fixed committees, which become a sum per contributor. What is kept
from round to round is one row per committee and cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyvote.plans.finance import CANDIDATE_KEY, COMMITTEE_KEY, contributor_key
from moneyvote.sources.storage import saved

DEMOCRATIC, REPUBLICAN = 1.0, 7.0
TOLERANCE = 1e-7  # by how much a committee may still differ from the mean of its contributors


def party_committees(linked: DataFrame, current: DataFrame) -> DataFrame:
    """Committees whose linked candidates are all of one major party, with its end of the scale."""
    parties = linked.join(current.select(*CANDIDATE_KEY, "party"), CANDIDATE_KEY).groupBy(
        "cmte_id", F.col("link_file_yr").alias("file_yr")).agg(F.min("party").alias("party"), F.max("party").alias("other"))
    value = F.when(F.col("party") == "DEMOCRAT", DEMOCRATIC).when(F.col("party") == "REPUBLICAN", REPUBLICAN)
    return parties.where("party = other").select(*COMMITTEE_KEY, value.alias("fixed")).dropna()


def committee_leanings(contributions: DataFrame, fixed: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """cmte_id, file_yr and leaning of every committee that a named contributor gave money to.

    ``fixed`` is :func:`party_committees`. The leaning is NULL if no chain of contributors
    leads to a fixed committee.
    """
    ties = saved(contributions.where("transaction_amt > 0 and name is not null").select(
        *COMMITTEE_KEY, contributor_key().alias("who")).distinct().join(fixed, COMMITTEE_KEY, "left"), "giving-ties")
    givers = saved(ties.groupBy("file_yr", "who").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("fixed"), F.lit(0.0)).alias("fixed_sum")).where("n > 1"), "givers")
    free = saved(ties.where("fixed is null").select(*COMMITTEE_KEY, "who").join(givers, ["file_yr", "who"]), "open-ties")
    solved = _solve(free, tolerance)
    return ties.select(*COMMITTEE_KEY, "fixed").distinct().join(solved, COMMITTEE_KEY, "left").select(
        *COMMITTEE_KEY, F.coalesce("fixed", "leaning").alias("leaning"))


def _solve(free: DataFrame, tolerance: float) -> DataFrame:
    """Leanings of the open committees from their ties (with each contributor's number of ties and sum of fixed leanings).

    ``x`` is the solution so far, ``r`` what the equations still miss and ``p`` the direction
    to go. Committees that no fixed one reaches stay at 0, off the scale.
    """
    state = free.groupBy(*COMMITTEE_KEY).agg(F.count("*").alias("givers"), F.sum(F.expr("fixed_sum / n")).alias("r")).withColumns(
        {"x": F.lit(0.0), "p": F.col("r") / F.col("givers")})
    while True:
        state = saved(state, "leanings")
        shared = free.join(state.select(*COMMITTEE_KEY, "p"), COMMITTEE_KEY).groupBy("file_yr", "who").agg(
            (F.sum("p") / F.first("n")).alias("mean"))
        pull = free.select(*COMMITTEE_KEY, "who").join(shared, ["file_yr", "who"]).groupBy(*COMMITTEE_KEY).agg(F.sum("mean").alias("pull"))
        moved = saved(state.join(pull, COMMITTEE_KEY).withColumn("q", F.expr("givers * p - pull")), "leaning-steps")
        size = moved.selectExpr("sum(r * r / givers) as r", "sum(p * q) as q").first()
        if not size.r or not size.q:
            break
        state = moved.withColumns({"x": F.col("x") + size.r / size.q * F.col("p"), "r": F.col("r") - size.r / size.q * F.col("q")})
        left = state.selectExpr("sum(r * r / givers) as r", "max(abs(r) / givers) as most").first()
        if left.most <= tolerance:
            break
        state = state.withColumn("p", F.col("r") / F.col("givers") + left.r / size.r * F.col("p")).drop("pull", "q")
    return state.select(*COMMITTEE_KEY, F.when(F.col("x") > DEMOCRATIC / 2, F.col("x")).alias("leaning"))
