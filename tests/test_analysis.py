"""Approximate counts, the win model and tolerant linkage, checked against exact or brute-force results."""

from __future__ import annotations

from pyspark.sql import functions as F

from moneyvote.plans import finance, linkage, model
from moneyvote.plans.pipeline import ElectionPipeline
from moneyvote.sources.tables import Tables


def test_approx_distinct_contributors_within_five_percent(spark, data_dir):
    c = Tables(spark, f"{data_dir}/sf0.01").contributions
    est = {(r[0], r[1]): r[2] for r in finance.approx_distinct_contributors(c).collect()}
    who = F.struct(F.upper(F.trim("name")), F.substring("zip_code", 1, 5))
    exact = {(r[0], r[1]): r[2] for r in c.where(F.col("name").isNotNull())
             .groupBy("cmte_id", "file_yr").agg(F.count_distinct(who)).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_money_model_beats_base_rate_on_held_out_rows(spark, data_dir):
    pipe = ElectionPipeline.from_tables(spark, f"{data_dir}/sf0.1")
    obs = model.observations(pipe.combined(), pipe.finances).cache()
    train, test = obs.randomSplit([0.7, 0.3], seed=7)
    fitted = model.fit(train)
    scored = model.predict(fitted, test)
    acc = scored.select(F.avg(((F.col("p_win") >= 0.5).cast("double") == F.col("won")).cast("double"))).first()[0]
    base = test.select(F.avg("won")).first()[0]
    assert acc > max(base, 1 - base)
    assert fitted.coefficients[0] > 0
    obs.unpersist()


def test_fuzzy_linkage_equals_brute_force(spark):
    # Made-up candidates and ballot lines in one race block.
    cands = spark.createDataFrame([
        ("H", "A1", "2016", "WA", 1, "DEMOCRAT", "O'NEIL"),
        ("H", "A2", "2016", "WA", 1, "REPUBLICAN", "SMITH"),
        ("H", "A3", "2016", "WA", 1, "DEMOCRAT", "IBANEX"),
        ("H", "A4", "2016", "WA", 2, "DEMOCRAT", "NOBODY"),
        ("H", "A5", "2016", "WA", 1, "REPUBLICAN", None),
        ("H", "A6", "2016", "WA", 1, "DEMOCRAT", "MOORE"),
    ], "cand_office string, cand_id string, cand_election_yr string, cand_office_st string, "
       "cand_district int, party string, last_name string")
    res = spark.createDataFrame([
        ("2016", "WA", "1", "H", "DEMOCRAT", "PAT ONEIL JR.", 1),
        ("2016", "WA", "1", "H", "REPUBLICAN", "JO SMITH-JONES", 0),
        ("2016", "WA", "1", "H", "DEMOCRAT", "ANA IBÁÑEX", 0),
        ("2016", "WA", "2", "H", "DEMOCRAT", "SAM SOMEBODY", 1),
        ("2016", "WA", "1", "H", "DEMOCRAT", "LEE MOORE", 0),
    ], "year string, state_po string, district string, cand_office string, party string, candidate string, "
       "is_winner int")
    res = res.withColumn("cand_last_name", F.substring_index("candidate", " ", -1))
    empty = res.limit(0)
    got = {(r["cand_id"], r["candidate"], r["method"], r["recovered"])
           for r in linkage.fuzzy_linkage(cands, res, empty, empty.select("year", "candidate", "is_winner",
                                                                          "cand_last_name")).collect()}
    assert got == {("A1", "PAT ONEIL JR.", "normalized", True), ("A2", "JO SMITH-JONES", "hyphen_part", True),
                   ("A3", "ANA IBÁÑEX", "normalized", True), ("A6", "LEE MOORE", "normalized", False)}


def test_money_model_without_matches_is_empty(spark):
    cols = "cand_office string, cand_id string, cand_election_yr string, amt bigint, votes bigint, " \
           "is_winner int, is_max int"
    combined = spark.createDataFrame([], cols)
    finances = spark.createDataFrame([], "cand_id string, cand_election_yr string, cand_office string, "
                                         "cand_office_st string, cand_office_district string, amt bigint")
    out = model.money_win_model(combined, finances)
    assert out.count() == 0 and "p_win" in out.columns
