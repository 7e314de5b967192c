"""Estimate the accuracy of labeling rules from their agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

BAD, ABSTAIN, GOOD = -1, 0, 1

# Rows are aggregated into counts per vote pattern, giving at most 3 ** num_rules patterns to collect.
MAX_RULES = 12

# Prior vote probabilities (bad, abstain, good) for bad and good rows, and the prior's weight as a
# pseudo-count of rows. The prior also breaks label symmetry by fixing which class is the good one.
_PRIOR = np.array([[0.5, 0.3, 0.2], [0.05, 0.3, 0.65]])
_PRIOR_STRENGTH = 10

_TOLERANCE = 1e-10
_MAX_STEPS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """Bad and good class priors (``shares``), and ``vote_rates`` indexed by rule, class and vote."""

    shares: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, num_rules: int) -> "LabelModel":
        """Fit by expectation-maximization on ``votes``, an array column with one vote per rule."""
        if not 1 <= num_rules <= MAX_RULES:
            raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
        pattern_counts = sorted(df.groupBy("votes").count().collect())
        patterns = np.array([votes for votes, _ in pattern_counts], int).reshape(
            -1, num_rules
        )
        counts = np.array([count for _, count in pattern_counts], float)
        one_hot_votes = np.eye(3)[patterns - BAD]

        model = cls(np.full(2, 0.5), np.tile(_PRIOR, (num_rules, 1, 1)))
        for _ in range(_MAX_STEPS):
            joint = model.shares * np.exp(
                np.einsum("prv,rcv->pc", one_hot_votes, np.log(model.vote_rates))
            )
            expected_counts = counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
            class_counts = expected_counts.sum(axis=0) + _PRIOR_STRENGTH
            vote_counts = (
                np.einsum("prv,pc->rcv", one_hot_votes, expected_counts)
                + _PRIOR_STRENGTH * _PRIOR
            )
            previous = model
            model = cls(
                class_counts / class_counts.sum(), vote_counts / class_counts[:, None]
            )
            if np.abs(model.vote_rates - previous.vote_rates).max() < _TOLERANCE:
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each rule is correct, given that it does not abstain."""
        joint = self.vote_rates * self.shares[:, None]
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        return correct / (correct + joint[:, 0, 2] + joint[:, 1, 0])

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its ``votes``."""
        log_likelihood_ratios = np.log(
            self.vote_rates[:, 1] / self.vote_rates[:, 0]
        ).tolist()
        log_odds = lit(float(np.log(self.shares[1] / self.shares[0])))
        for rule_index, ratios_by_vote in enumerate(log_likelihood_ratios):
            log_odds += lit(ratios_by_vote)[votes[rule_index] - BAD]
        return 1 / (1 + exp(-log_odds))
