"""A linear-chain conditional random field with two tags over hashed token features."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from storepulse.llm.arrays import RaggedArray, lengths_to_offsets, run_offsets

_BATCH_TOKENS = 8192
_MIN_STEPS = 300
_EPOCHS = 4
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-3
_MAX_SCORE = 30.0


@dataclass
class LinearChainCrf:
    """A binary CRF that scores a tag sequence as the feature ``weights`` of tokens tagged 1 plus its ``transitions``.

    Inputs have one row per sequence and a fixed number of feature indices per token. The start state is tag 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, features: RaggedArray, tags: np.ndarray, n_features: int) -> Self:
        """Maximise the likelihood of the tags with Adagrad, starting from the prior log-odds of tag 1."""
        prior = np.log((tags.sum() + 1e-3) / (len(tags) - tags.sum() + 1))
        model = cls(
            np.zeros(n_features, np.float32), np.array([[0, prior], [0, prior]])
        )
        weight_sq_grads = np.ones(n_features, np.float32)
        transition_sq_grads = np.ones((2, 2))
        for rows in _make_training_batches(features.lengths):
            batch = features.take(rows)
            batch_tags = features.with_values(tags).take(rows)
            pair_marginals = model._pair_marginals(batch)
            active_features, inverse = np.unique(
                batch.values.ravel(), return_inverse=True
            )
            errors = np.repeat(
                pair_marginals[:, 1].sum(axis=0) - batch_tags.values,
                batch.values.shape[1],
            )
            gradient = (
                np.bincount(inverse, errors)
                + _WEIGHT_DECAY * model.weights[active_features]
            )
            weight_sq_grads[active_features] += gradient**2
            model.weights[active_features] -= (
                _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active_features])
            )
            gradient = pair_marginals.sum(axis=2) - _count_transitions(batch_tags)
            transition_sq_grads += gradient**2
            model.transitions -= (
                _LEARNING_RATE * gradient / np.sqrt(transition_sq_grads)
            )
        return model

    def marginals(self, features: RaggedArray) -> RaggedArray:
        """Return the probability that each token has tag 1, given its whole sequence."""
        return features.with_values(
            np.minimum(self._pair_marginals(features)[:, 1].sum(axis=0), 1)
        )

    def _pair_marginals(self, features: RaggedArray) -> np.ndarray:
        """Run forward-backward: ``[i, j, t]`` is the probability that token ``t`` has tag ``j`` after tag ``i``.

        Sequences are concatenated into one chain, in which the transition to a first token ignores the previous tag.
        """
        scores = self.weights[features.values].sum(axis=1, dtype=np.float64)
        potentials = np.repeat(
            np.exp(self.transitions)[:, :, None], len(scores), axis=2
        )
        potentials[:, 1] *= np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        starts = features.offsets[:-1][features.lengths > 0]
        potentials[1][:, starts] = potentials[0][:, starts]
        forward = np.ones((2, len(scores)))
        backward = np.ones((2, len(scores)))
        forward[:, 1:] = _compute_forward_messages(potentials[:, :, :-1])
        backward[:, :-1] = _compute_forward_messages(
            potentials.transpose(1, 0, 2)[:, :, :0:-1]
        )[:, ::-1]
        joint = forward[:, None] * potentials * backward
        return joint / joint.sum(axis=(0, 1))


def _compute_forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the normalised product of a ones vector with every prefix of the 2 x 2 matrices ``potentials[:, :, t]``.

    Uses a prefix scan: multiplying adjacent matrices halves the chain at each level, avoiding a loop over tokens.
    """
    count = potentials.shape[2]
    messages = np.empty((2, count))
    messages[:, :1] = potentials[:, :, :1].sum(axis=0)
    if count > 1:
        even = potentials[:, :, 0 : count - 1 : 2]
        odd = potentials[:, :, 1::2]
        merged = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
        messages[:, 1::2] = _compute_forward_messages(merged / merged.sum(axis=(0, 1)))
        odd_messages = messages[:, 1 : count - 1 : 2]
        messages[:, 2::2] = (
            odd_messages[0] * potentials[0, :, 2::2]
            + odd_messages[1] * potentials[1, :, 2::2]
        )
    return messages / messages.sum(axis=0)


def _count_transitions(tags: RaggedArray) -> np.ndarray:
    previous = np.roll(tags.values, 1)
    previous[tags.offsets[:-1][tags.lengths > 0]] = False
    return np.bincount(2 * previous + tags.values, minlength=4).reshape(2, 2)


def _make_training_batches(lengths: np.ndarray) -> list[np.ndarray]:
    """Return shuffled batches of whole sequences for ``_EPOCHS`` epochs, or more if needed to reach ``_MIN_STEPS``."""
    rng = np.random.default_rng(0)
    non_empty_rows = np.flatnonzero(lengths)
    batches = []
    epochs = 0
    while len(non_empty_rows) and (epochs < _EPOCHS or len(batches) < _MIN_STEPS):
        rows = rng.permutation(non_empty_rows)
        batches += np.split(
            rows,
            run_offsets(lengths_to_offsets(lengths[rows])[:-1] // _BATCH_TOKENS)[1:-1],
        )
        epochs += 1
    return batches
