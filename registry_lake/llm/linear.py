"""Linear scorers on hashed words of whole texts, fitted on bounded samples.

A text's features are the distinct hashes of its words and of its runs of
marks.  Fitting keeps the features that tell the targets apart most clearly
and solves a ridge-regularised logistic regression on them, so a scorer is a
few hundred numbers however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from registry_lake.llm.texts import LETTERS, MARKS, distinct, word_hashes

FEATURES = 256
RIDGE = 1.0
# Standard deviations by which a feature must differ; with fewer, chance picks features among so many words.
CLEAR = 5


def hashed(text: str | None) -> np.ndarray:
    """Sorted distinct 31-bit hashes of the words and the runs of marks of a text."""
    both = np.concatenate([word_hashes(text, LETTERS), ~word_hashes(text, MARKS)])
    return distinct((both >> np.uint64(33)).astype(np.int32))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Scorer:
    """Weights by feature, then of the further inputs, then the constant."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, rows: Sequence[np.ndarray], more: np.ndarray | None = None) -> np.ndarray:
        """Probabilities of texts given by their hashed features, and by further inputs if it was fitted with them."""
        return logistic(self._inputs(rows, more) @ self.weights)

    def _inputs(self, rows: Sequence[np.ndarray], more: np.ndarray | None) -> np.ndarray:
        n = len(rows)
        x = np.zeros((n, len(self.features)), np.float32)
        if n and len(self.features):
            owner = np.repeat(np.arange(n), [len(r) for r in rows])
            flat = np.concatenate(rows)
            at = np.minimum(np.searchsorted(self.features, flat), len(self.features) - 1)
            hit = self.features[at] == flat
            x[owner[hit], at[hit]] = 1
        return np.hstack([x, *([] if more is None else [more]), np.ones((n, 1))]).astype(np.float32)


def fit(rows: Sequence[np.ndarray], target: np.ndarray, more: np.ndarray | None = None, features: int = FEATURES) -> Scorer:
    """Fit probabilities ``target`` (0 to 1); without rows the scorer says one half."""
    width = 0 if more is None else more.shape[1]
    if not len(rows):
        return Scorer(np.empty(0, np.int32), np.zeros(width + 1))
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    names, index, seen = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    share = min(max(target.mean(), 1e-6), 1 - 1e-6)
    excess = np.bincount(index, weights=target[owner], minlength=len(names)) - seen * share
    clear = np.abs(excess) / np.sqrt((seen + 1) * share * (1 - share)) * (seen >= min(5, len(rows)))
    best = np.argsort(-clear, kind="stable")[:features]
    scorer = Scorer(np.sort(names[best[clear[best] >= CLEAR]]), np.empty(0))
    x = scorer._inputs(rows, more)
    scorer.weights = np.zeros(x.shape[1])
    scorer.weights[-1] = np.log(share / (1 - share))
    ridge = np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-3
    for _ in range(12):  # Newton's method, with steps that cannot overshoot far
        p = logistic(x @ scorer.weights)
        slope = x.T @ (target - p) - ridge * scorer.weights
        curve = (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x
        step = np.linalg.solve(curve + np.diag(ridge), slope)
        scorer.weights = scorer.weights + step / max(1, np.abs(step).max() / 2)
    return scorer
