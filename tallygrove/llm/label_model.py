"""Weak supervision: combine rules that vote or abstain into a single probability, without ground-truth labels.

Each rule is assumed to have its own accuracy when it votes, and to be conditionally independent of the others given the
true label. Expectation-maximisation (EM) estimates the accuracies and the fraction of good items from the agreement
between rules. See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm"
(1979), and Ratner et al., "Data Programming" (2016).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Items are aggregated into counts per vote pattern. This limit allows at most 3 ** 12 = 531,441 patterns.
MAX_RULES = 12

# Every estimate is smoothed with this many pseudo-observations, of which this fraction is labelled correctly or good.
PRIOR_WEIGHT, PRIOR_SHARE = 4.0, 0.75

# Correlated rules agree more often than their true accuracy implies. The cap stops any one rule from dominating.
MAX_ACCURACY = 0.99

TOLERANCE, MAX_ITERATIONS = 1e-9, 500


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that an item is good, given an array with one vote per rule."""
        evidence = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(_logit(self.good_share)))))


def fit_label_model(df: DataFrame, n_rules: int, votes: str = "votes") -> LabelModel:
    """Fit the model in a single pass over all rows. Empty input returns the prior."""
    if n_rules > MAX_RULES:
        raise ValueError(f"A label model takes at most {MAX_RULES} rules")
    pattern_counts = (
        df.groupBy(*(F.col(votes)[i].alias(f"vote_{i}") for i in range(n_rules)))
        .count()
        .collect()
    )
    return maximise_likelihood(
        {tuple(pattern): count for *pattern, count in sorted(pattern_counts)}, n_rules
    )


def maximise_likelihood(
    pattern_counts: Mapping[Sequence[int], int], n_rules: int
) -> LabelModel:
    """Run EM on the vote pattern counts. Accuracies are floored at 0.5, so no rule's votes are inverted."""
    estimates = [PRIOR_SHARE] * (1 + n_rules)
    for _ in range(MAX_ITERATIONS):
        weights = [_logit(estimate) for estimate in estimates]
        n_correct, n_votes = [PRIOR_WEIGHT * PRIOR_SHARE] * len(estimates), [
            PRIOR_WEIGHT
        ] * len(estimates)
        for pattern, count in pattern_counts.items():
            # Model the fraction of good items as the accuracy of a rule that always votes GOOD.
            votes = (GOOD, *pattern)
            p_good = 1 / (1 + math.exp(-math.sumprod(votes, weights)))
            for rule, vote in enumerate(votes):
                if vote != ABSTAIN:
                    n_correct[rule] += count * (p_good if vote == GOOD else 1 - p_good)
                    n_votes[rule] += count
        rates = [correct / total for correct, total in zip(n_correct, n_votes)]
        previous, estimates = estimates, [
            rates[0],
            *(min(max(0.5, rate), MAX_ACCURACY) for rate in rates[1:]),
        ]
        if math.dist(previous, estimates) < TOLERANCE:
            break
    return LabelModel(estimates[0], tuple(estimates[1:]))


def _logit(p: float) -> float:
    return math.log(p / (1 - p))
