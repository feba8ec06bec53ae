"""Estimate labelling function accuracies from their agreement, without ground truth (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

from baytally.llm.logistic import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1

# Smoothing pseudo-counts: a prior of 4/5 for both labelling function accuracy and the fraction of good documents.
_PRIOR_RIGHT, _PRIOR_VOTES = 4.0, 5.0


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each labelling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of ``votes``."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_logit = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_logit
            + (votes == GOOD) @ good_log_ratio
            + (votes == BAD) @ bad_log_ratio
        )


def fit_label_model(
    votes: np.ndarray, doc_counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Fit a label model by expectation-maximisation over distinct rows of ``votes``, weighted by ``doc_counts``.

    Posteriors are initialised so that each ``BAD`` vote halves a document's probability of being good.
    """

    def smooth_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return (successes + _PRIOR_RIGHT) / (trials + _PRIOR_VOTES)

    posteriors = 0.5 ** (votes == BAD).sum(axis=1)
    while True:
        good_counts = doc_counts * posteriors
        bad_counts = doc_counts * (1 - posteriors)
        model = LabelModel(
            float(smooth_rate(good_counts.sum(), doc_counts.sum())),
            smooth_rate(
                good_counts @ (votes == GOOD), good_counts @ (votes != ABSTAIN)
            ),
            smooth_rate(bad_counts @ (votes == BAD), bad_counts @ (votes != ABSTAIN)),
        )
        prev_posteriors = posteriors
        posteriors = model.posterior(votes)
        if np.abs(posteriors - prev_posteriors).max(initial=0) < tolerance:
            return model
