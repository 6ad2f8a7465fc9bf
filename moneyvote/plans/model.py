"""A model of the chance to win from a candidate's share of the race's money.

Observations are the matched rows of the three reports, one per office,
candidate and election (a candidate matched to several ballot lines counts
once, as a win when any matched line won). The feature is the candidate's
share of all money raised by funded candidates of the same race (office,
state, district text, election year), computed with a grouped sum joined back,
so the race totals are partial aggregates rather than whole groups in one task.

The model is Spark ML's logistic regression on ``[money_share, office
indicators]``, fitted with distributed gradient steps; only the coefficients
reach the driver. The output holds every observation with its predicted win
probability and the coefficients.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyvote.plans.finance import CANDIDATE_KEY, MONEY_RACE

FEATURES = ["money_share", "is_house", "is_senate"]
OUTPUT_SCHEMA = ("cand_office string, cand_id string, cand_election_yr string, money_share double, "
                 "won int, p_win double, intercept double, share_coefficient double")


def money_shares(finances: DataFrame) -> DataFrame:
    """Each funded candidate's share of its race's money (races with positive money)."""
    funded = finances.where(F.col("amt").isNotNull())
    totals = (funded.where(F.col("amt") > 0).groupBy(*MONEY_RACE)
              .agg(F.sum("amt").alias("race_amt")))
    shares = funded.join(totals, on=MONEY_RACE, how="inner")
    share = F.greatest(F.lit(0.0), F.col("amt").cast("double") / F.col("race_amt"))
    return (shares.select(*CANDIDATE_KEY, "cand_office", share.alias("money_share"))
            .groupBy("cand_office", *CANDIDATE_KEY).agg(F.max("money_share").alias("money_share")))


def observations(combined_reports: DataFrame, finances: DataFrame) -> DataFrame:
    """One labelled row per matched (office, candidate, election)."""
    outcomes = (combined_reports.where(F.col("is_winner").isNotNull())
                .groupBy("cand_office", *CANDIDATE_KEY)
                .agg(F.max("is_winner").cast("double").alias("won")))
    return (outcomes.join(money_shares(finances), on=["cand_office", *CANDIDATE_KEY], how="inner")
            .withColumn("is_house", (F.col("cand_office") == "H").cast("double"))
            .withColumn("is_senate", (F.col("cand_office") == "S").cast("double")))


def fit(obs: DataFrame, reg_param: float = 0.0, max_iter: int = 100):
    """Fit the logistic regression; returns the fitted Spark ML model."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(obs)
    lr = LogisticRegression(featuresCol="features", labelCol="won", regParam=reg_param,
                            maxIter=max_iter)
    return lr.fit(assembled)


def predict(model, obs: DataFrame) -> DataFrame:
    """Observations with ``p_win``, the predicted probability of winning."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(obs)
    scored = model.transform(assembled)
    return scored.withColumn("p_win", vector_to_array("probability")[1]) \
        .drop("features", "rawPrediction", "probability", "prediction")


def money_win_model(combined_reports: DataFrame, finances: DataFrame) -> DataFrame:
    """Fit on all matched observations and score them.

    Columns: office, candidate, election, money share, won (0/1), predicted
    probability, and the fitted intercept and share coefficient.
    """
    obs = observations(combined_reports, finances)
    if obs.isEmpty():
        # Nothing matched: no model to fit, and no observation to score.
        return obs.sparkSession.createDataFrame([], OUTPUT_SCHEMA)
    model = fit(obs)
    coef = model.coefficients.toArray().tolist()
    return (predict(model, obs)
            .select("cand_office", *CANDIDATE_KEY, "money_share", F.col("won").cast("int").alias("won"),
                    "p_win", F.lit(float(model.intercept)).alias("intercept"),
                    F.lit(float(coef[0])).alias("share_coefficient")))
