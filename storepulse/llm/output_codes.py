"""Multi-class classification using error-correcting output codes (ECOC) with loss-weighted decoding.

See Dietterich and Bakiri, "Solving Multiclass Learning Problems via Error-Correcting Output Codes" (1995), and
Escalera et al., "On the Decoding Process in Ternary Error-Correcting Output Codes" (2010).
"""

import math
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np

from storepulse.llm.arrays import RaggedArray

# Element dtype for a ragged array of sparse vectors.
SPARSE_ENTRY_DTYPE = np.dtype([("index", np.uint32), ("value", np.float32)])

_MAX_EXHAUSTIVE_CLASSES = 5
_BITS_PER_DOUBLING = 6
_RANDOM_CODE_TRIALS = 200
_BATCH_ROWS = 128
_MIN_STEPS = 200
_EPOCHS = 4
_LEARNING_RATE = 1.0


def generate_codewords(n_classes: int) -> np.ndarray:
    """Return a code matrix with one codeword of +1 and -1 values per class.

    Uses an exhaustive code for small class counts, and otherwise the random code with the largest minimum Hamming
    distance over a fixed number of trials.
    """
    if n_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = [(1, *signs) for signs in product((-1, 1), repeat=n_classes - 1)]
        return np.array(splits[:-1] or splits, np.float32).T
    rng = np.random.default_rng(0)
    shape = (n_classes, math.ceil(_BITS_PER_DOUBLING * math.log2(n_classes)))
    candidate_codes = (
        rng.choice(np.array([-1, 1], np.float32), shape)
        for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max(),
    )


@dataclass(frozen=True)
class OutputCodeClassifier:
    """An ensemble with one logistic classifier per bit of ``code``.

    ``reliability`` holds the decoding weight for each class and bit, derived from training accuracy.
    """

    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, vectors: RaggedArray, labels: np.ndarray, n_classes: int, n_features: int
    ) -> Self:
        """Train all binary classifiers together using Adagrad, with class-balanced mini-batch sampling."""
        code = generate_codewords(n_classes)
        weights = np.zeros((code.shape[1], n_features), np.float32)
        squared_grad_sums = np.full_like(weights, 1e-2)
        class_counts = np.bincount(labels, minlength=n_classes)
        sample_weights = 1 / class_counts[labels]
        n_steps = max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_ROWS)
        for batch_indices in np.random.default_rng(0).choice(
            len(labels), (n_steps, _BATCH_ROWS), p=sample_weights / sample_weights.sum()
        ):
            batch, targets = vectors.take(batch_indices), code[labels[batch_indices]]
            margin_grads = -targets * np.exp(
                -np.logaddexp(0, targets * _compute_margins(weights, batch))
            )
            active_features, inverse_indices = np.unique(
                batch.values["index"], return_inverse=True
            )
            gradient = np.array(
                [
                    np.bincount(
                        inverse_indices, bit_grads[batch.owners] * batch.values["value"]
                    )
                    for bit_grads in margin_grads.T
                ]
            )
            squared_grad_sums[:, active_features] += gradient**2
            weights[:, active_features] -= (
                _LEARNING_RATE
                * gradient
                / np.sqrt(squared_grad_sums[:, active_features])
            )

        correct_counts = np.ones_like(code)
        np.add.at(
            correct_counts,
            labels,
            _compute_margins(weights, vectors) * code[labels] > 0,
        )
        return cls(
            code, weights, correct_counts / correct_counts.sum(axis=1, keepdims=True)
        )

    def probabilities(self, vectors: RaggedArray) -> np.ndarray:
        """Return class probabilities per row, as a softmax over each codeword's negative weighted logistic loss."""
        margins = _compute_margins(self.weights, vectors).astype(np.float64)
        distances = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half their bits, so their log odds are twice the difference in distance.
        unnormalized_probs = np.exp(
            -2 * (distances - distances.min(axis=1, keepdims=True))
        )
        return unnormalized_probs / unnormalized_probs.sum(axis=1, keepdims=True)


def _compute_margins(weights: np.ndarray, vectors: RaggedArray) -> np.ndarray:
    indices = vectors.values["index"].astype(np.intp)
    values = vectors.values["value"]
    return np.stack(
        [
            vectors.with_values(bit_weights[indices] * values).reduce(np.add)
            for bit_weights in weights
        ],
        axis=1,
    )
