"""A hashed maximum-entropy model that predicts a token's *outcome* from the previous two words.

Features are the previous word, the previous bigram, and the word two positions back (a skip-gram).
They are hashed into a fixed-size weight table (Mikolov et al., "Strategies for Training Large
Scale Neural Network Language Models", 2011). A hierarchical softmax over class, subclass and member
(Goodman, "Classes for Fast Maximum Entropy Training", 2001) means that each token accesses nine
rows of sixteen weights instead of a weight for every outcome.
"""

from dataclasses import dataclass

import numpy as np

from ridetide.llm.ragged import mix64

FAN_OUT = 16
LEVELS = 3
OUTCOMES = FAN_OUT**LEVELS

# The per-row learning rate is STEP / (CAUTION + update count), so rare features change little.
STEP, CAUTION = 6.0, 40.0

_BATCH_TOKENS = 2048
_LEAVES_PER_BRANCH = FAN_OUT ** np.arange(LEVELS - 1, -1, -1)[:, None]
_LEVEL_OFFSETS = (FAN_OUT ** np.arange(LEVELS)[:, None] - 1) // (FAN_OUT - 1)
# Each outcome's path through the softmax tree: its node and branch index at each level.
_NODES = _LEVEL_OFFSETS + np.arange(OUTCOMES) // _LEAVES_PER_BRANCH // FAN_OUT
_BRANCHES = np.arange(OUTCOMES) // _LEAVES_PER_BRANCH % FAN_OUT


def hash_context_features(token_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return context hashes, shaped (features, tokens). Every text must have at least one token."""
    previous = np.roll(token_hashes, 1)
    previous[offsets[:-1]] = 0
    skip_gram = np.roll(previous, 1)
    skip_gram[offsets[:-1]] = 0
    skip_gram = mix64(skip_gram)
    features = (previous, mix64(previous + skip_gram), skip_gram)
    return np.stack(
        [(feature >> np.uint64(34)).astype(np.int32) for feature in features]
    )


@dataclass
class MaxEntModel:
    """A model that adds feature ``weights`` to ``prior`` logits encoding outcome frequencies."""

    prior: np.ndarray
    weights: np.ndarray
    updates: np.ndarray

    @classmethod
    def untrained(cls, outcome_mass: np.ndarray, table_bits: int) -> "MaxEntModel":
        """Create a model with ``2 ** table_bits`` zeroed rows and a prior from ``outcome_mass``."""
        by_level = [
            outcome_mass.reshape(-1, FAN_OUT, n_leaves).sum(axis=2)
            for (n_leaves,) in _LEAVES_PER_BRANCH
        ]
        masses = np.vstack(by_level)
        prior = np.log(masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        n_rows = 2**table_bits
        return cls(
            prior, np.zeros((n_rows, FAN_OUT), np.float32), np.zeros(n_rows, np.float32)
        )

    def copy(self) -> "MaxEntModel":
        """Return a copy that can be trained without modifying this model."""
        return MaxEntModel(self.prior, self.weights.copy(), self.updates.copy())

    def log10_probabilities(
        self, features: np.ndarray, outcomes: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's outcome given its features."""
        result = np.empty(len(outcomes))
        for batch in _batch_slices(len(outcomes)):
            _, target_idx, exp_logits, totals = self._softmaxes(
                features[:, batch], outcomes[batch]
            )
            result[batch] = (
                np.log10(exp_logits.take(target_idx) / totals)
                .reshape(LEVELS, -1)
                .sum(axis=0)
            )
        return result

    def learn(self, features: np.ndarray, outcomes: np.ndarray) -> None:
        """Update the weights in place by mini-batch gradient ascent on the log-likelihood."""
        # np.add.at scatters one element at a time, so a complex view updates two weights at once.
        weight_pairs = self.weights.view(np.complex64).ravel()
        pairs_per_row = FAN_OUT // 2
        pair_offsets = np.tile(np.arange(pairs_per_row), LEVELS * _BATCH_TOKENS)
        for batch in _batch_slices(len(outcomes)):
            rows, target_idx, gradient, totals = self._softmaxes(
                features[:, batch], outcomes[batch]
            )
            gradient *= (-1 / totals)[:, None]
            gradient.ravel()[target_idx] += 1
            np.add.at(self.updates, rows.ravel(), np.float32(1))
            for feature_rows in rows:
                learning_rates = STEP / (CAUTION + self.updates.take(feature_rows))
                # Use flat arrays, since NumPy is slow to broadcast along such short rows.
                deltas = np.repeat(learning_rates, FAN_OUT)
                deltas *= gradient.ravel()
                pair_idx = np.repeat(feature_rows * pairs_per_row, pairs_per_row)
                pair_idx += pair_offsets[: len(pair_idx)]
                np.add.at(weight_pairs, pair_idx, deltas.view(np.complex64))

    def _softmaxes(
        self, features: np.ndarray, outcomes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return weight rows, flat target index, exp(logits) and their sum, per level and token."""
        nodes = _NODES.take(outcomes, axis=1)
        rows = (features[:, None] + nodes).reshape(len(features), -1) & (
            len(self.weights) - 1
        )
        logits = self.prior.take(nodes.ravel(), axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        exp_logits = np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
        target_idx = (
            np.arange(len(exp_logits)) * FAN_OUT
            + _BRANCHES.take(outcomes, axis=1).ravel()
        )
        return rows, target_idx, exp_logits, exp_logits @ np.ones(FAN_OUT, np.float32)


def _batch_slices(n_tokens: int) -> list[slice]:
    return [
        slice(start, start + _BATCH_TOKENS)
        for start in range(0, n_tokens, _BATCH_TOKENS)
    ]
