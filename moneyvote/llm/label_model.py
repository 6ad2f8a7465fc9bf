"""Weak supervision: how far to trust voters that overlap, disagree and abstain.

Each voter says 1 (yes), -1 (no) or 0 (abstains) on each item. Nobody knows the
true answers, so expectation-maximisation alternates between the probable answer
of every item and the accuracy of every voter. Items with equal votes are alike:
the model is fitted on the distinct vote patterns with their counts, of which there
are at most 3 to the number of voters, however many items there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabelModel:
    """Log-odds of yes: a constant, and what each voter's yes and no add to it."""

    prior: float
    yes: np.ndarray
    no: np.ndarray

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """Probability of yes for each row of votes."""
        odds = self.prior + (votes > 0) @ self.yes + (votes < 0) @ self.no
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))

    def column(self, votes: list[Column]) -> Column:
        """The same probability as a column expression."""
        odds = F.lit(float(self.prior))
        for vote, yes, no in zip(votes, self.yes, self.no):
            odds = odds + F.when(vote > 0, float(yes)).when(vote < 0, float(no)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _overlap(votes: np.ndarray, counts: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """How many times each voter's evidence is counted, judging by correlated errors.

    Voters that err together within one class repeat each other; a voter whose
    errors are independent of all others has 1.
    """
    repeated = np.ones(votes.shape[1])
    for weight in (counts * truth, counts * (1 - truth)):
        total = max(weight.sum(), 1e-9)
        centred = votes - weight @ votes / total
        covariance = (centred * weight[:, None]).T @ centred / total
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        correlation = np.clip(covariance / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 0)
        repeated += correlation.sum(axis=1) / 2
    return repeated


def fit_label_model(votes: np.ndarray, counts: np.ndarray, *, yes_share: float = 0.5,
                    correlated: bool = False, guess: np.ndarray | None = None, rounds: int = 100) -> LabelModel:
    """Fit voter accuracies on distinct vote patterns (rows) and their counts.

    ``yes_share`` is the expected share of yes before any data; ``correlated``
    weakens voters that err together. At first every vote counts as right nine
    times in ten, so a vote for the rare answer weighs more than one for the common
    answer; ``guess`` gives each pattern's first probability of yes instead. A voter's yes never counts as evidence for no, nor the reverse. Voters
    without votes stay harmless, and an empty table gives a usable model.
    """
    votes, counts = np.asarray(votes, float), np.asarray(counts, float)
    votes = votes.reshape(len(counts), -1) if len(counts) else votes.reshape(0, votes.shape[-1])
    prior, sure = float(np.log(yes_share / (1 - yes_share))), np.log(9)
    each = np.ones(votes.shape[1])
    truth = (LabelModel(prior, each * max(0.0, sure - prior), each * min(0.0, -sure - prior)).probability(votes)
             if guess is None else np.asarray(guess, float))
    model = _maximise(votes, counts, truth, yes_share, rounds)
    if correlated:
        repeated = _overlap(votes, counts, model.probability(votes))
        model = LabelModel(model.prior, model.yes / repeated, model.no / repeated)
    return model


def _maximise(votes: np.ndarray, counts: np.ndarray, truth: np.ndarray, yes_share: float,
              rounds: int) -> LabelModel:
    said_yes, said_no = votes > 0, votes < 0
    for _ in range(rounds):
        good, bad = counts * truth, counts * (1 - truth)
        # One imagined item of each kind keeps rare votes from counting as proof.
        yes = np.log((good @ said_yes + 1) / (good.sum() + 2)) - np.log((bad @ said_yes + 1) / (bad.sum() + 2))
        no = np.log((good @ said_no + 1) / (good.sum() + 2)) - np.log((bad @ said_no + 1) / (bad.sum() + 2))
        share = (counts @ truth + 10 * yes_share) / (counts.sum() + 10)
        model = LabelModel(float(np.log(share / (1 - share))), np.maximum(yes, 0), np.minimum(no, 0))
        before, truth = truth, model.probability(votes)
        if np.abs(before - truth).max(initial=0) < 1e-6:
            break
    return model


def vote_patterns(votes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct vote patterns of a table of votes with their counts.

    At most 3 to the number of columns rows reach the driver.
    """
    rows = votes.groupBy(*votes.columns).count().collect()
    return (np.array([r[:-1] for r in rows], float).reshape(len(rows), len(votes.columns)),
            np.array([r[-1] for r in rows], float))
