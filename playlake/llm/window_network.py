"""A small neural network that predicts a masked token from its left and right context.

Each position in the context window has its own embedding table. The hidden layer is the tanh of the summed
embeddings. The output is a two-level hierarchical softmax (Goodman, 2001): first the class, then the token within it.
Tokens are binned into classes by frequency, so an exactly normalised prediction takes only a few dozen exponentials.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from playlake.llm.arrays import parent_indices

# For logits up to this magnitude, the exponentials, their sums and their reciprocals all fit in float32.
_MAX_SAFE_LOGIT = 70

_ROWS_IN_CACHE = 1024


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are stored separately in one flat array so they can be averaged."""

    class_bounds: np.ndarray
    """First token ID of each class, followed by the vocabulary size, which doubles as the padding token ID."""
    reach: int
    """Number of context tokens on each side."""
    width: int
    """Hidden layer size. The last unit is constant, so its weights act as the output biases."""

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, classes: int, reach: int, width: int
    ) -> WindowNetwork:
        """Build a network from positive token counts. Token 0 gets its own class."""
        mass = np.cumsum(np.sqrt(counts[1:]))
        splits = 1 + np.searchsorted(
            mass, np.linspace(0, mass.max(initial=0), classes - 1, endpoint=False)
        )
        return cls(np.unique([0, *splits, len(counts)]), reach, width)

    def initial_weights(
        self, counts: np.ndarray, seed: int, scale: float = 0.05
    ) -> np.ndarray:
        """Return small random weights, with output biases initialised to the unigram log-probabilities."""
        vocab_size = self.class_bounds[-1]
        num_classes = len(self.class_bounds) - 1
        size = (
            2 * self.reach * (vocab_size + 1) + num_classes + vocab_size
        ) * self.width
        weights = (
            np.random.default_rng(seed)
            .normal(scale=scale, size=size)
            .astype(np.float32)
        )
        _, class_weights, token_weights = self._layers(weights)
        class_weights[:, -1] = np.log(
            np.add.reduceat(counts, self.class_bounds[:-1]) / counts.sum()
        )
        token_weights[:, -1] = np.log(counts / counts.sum())
        return weights

    def contexts(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Build the context matrix for concatenated texts: one row per window position, one column per token."""
        positions = np.arange(len(tokens)) + self.reach * (parent_indices(bounds) + 1)
        pad_id = self.class_bounds[-1]
        padded = np.full(
            len(tokens) + self.reach * len(bounds), pad_id, np.min_scalar_type(pad_id)
        )
        padded[positions] = tokens
        return np.array(
            [
                padded[positions + shift]
                for shift in range(-self.reach, self.reach + 1)
                if shift
            ]
        )

    def log_probabilities(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        contexts: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each token's log-probability in context. Add the gradient of their sum to `gradient`, if given."""
        embeddings, class_weights, token_weights = self._layers(weights)
        classes = parent_indices(self.class_bounds).astype(np.uint16).take(tokens)
        order = np.argsort(classes, kind="stable")
        tokens = tokens.take(order)
        classes = classes.take(order)
        contexts = contexts.take(order, axis=1)
        contexts = contexts.astype(np.intp)
        hidden = _hidden_layer(embeddings, contexts)
        # Activations lie in [-1, 1], so the L1 norms of the output weights bound the logits.
        ones = np.ones(self.width, weights.dtype)
        may_overflow = (
            max((np.abs(w) @ ones).max() for w in (class_weights, token_weights))
            > _MAX_SAFE_LOGIT
        )

        log_probs = np.zeros(len(tokens))
        layer_gradients = None if gradient is None else self._layers(gradient)
        hidden_gradient = None if gradient is None else np.zeros_like(hidden)

        def accumulate_log_softmax(
            layer: int, candidates: slice, rows: slice, targets: np.ndarray
        ) -> None:
            out_weights = (class_weights, token_weights)[layer - 1][candidates]
            logits = out_weights @ hidden[rows].T
            target_idx = targets * np.intp(len(targets)) + np.arange(len(targets))
            if may_overflow:
                logits -= logits.max(axis=0)
            target_logits = logits.take(target_idx)
            sum_exp = np.ones(len(logits), logits.dtype) @ np.exp(logits, out=logits)
            log_probs[rows] += target_logits - np.log(sum_exp)
            if layer_gradients:
                logits *= -1 / sum_exp
                logits.ravel()[target_idx] += 1
                layer_gradients[layer][candidates] += logits @ hidden[rows]
                hidden_gradient[rows] += logits.T @ out_weights

        for start_row in range(0, len(tokens), _ROWS_IN_CACHE):
            rows = slice(start_row, start_row + _ROWS_IN_CACHE)
            accumulate_log_softmax(1, slice(None), rows, classes[rows])
        row_bounds = np.searchsorted(
            classes, np.arange(len(self.class_bounds), dtype=classes.dtype)
        ).tolist()
        for (start, end), (start_row, end_row) in zip(
            pairwise(self.class_bounds.tolist()), pairwise(row_bounds)
        ):
            if end - start > 1 and end_row > start_row:
                accumulate_log_softmax(
                    2,
                    slice(start, end),
                    slice(start_row, end_row),
                    tokens[start_row:end_row] - start,
                )

        if layer_gradients:
            hidden_gradient *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
            _scatter_add(layer_gradients[0], contexts, hidden_gradient)
        in_input_order = np.empty_like(log_probs)
        in_input_order[order] = log_probs
        return in_input_order

    def _layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the per-position embeddings, the class output weights and the token output weights."""
        vocab_size = self.class_bounds[-1]
        rows = weights.reshape(-1, self.width)
        split = 2 * self.reach * (vocab_size + 1)
        return (
            rows[:split].reshape(2 * self.reach, vocab_size + 1, self.width),
            rows[split:-vocab_size],
            rows[-vocab_size:],
        )


def _hidden_layer(embeddings: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    hidden = embeddings[0].take(contexts[0], axis=0)
    for table, token_ids in zip(embeddings[1:], contexts[1:]):
        hidden += table.take(token_ids, axis=0)
    np.tanh(hidden, out=hidden)
    hidden[:, -1] = 1
    return hidden


def _scatter_add(tables: np.ndarray, contexts: np.ndarray, updates: np.ndarray) -> None:
    """Add each token's row of `updates` to its context token's row in each embedding table, in place."""
    if updates.shape[1] % 2 == 0:
        # View float pairs as complex numbers to update two hidden units per operation.
        complex_dtype = np.result_type(updates, np.complex64)
        tables = tables.view(complex_dtype)
        updates = updates.view(complex_dtype)
    updates_by_unit = np.ascontiguousarray(updates.T)
    for table, token_ids in zip(tables, contexts):
        for column, unit_updates in zip(table.T, updates_by_unit):
            np.add.at(column, token_ids, unit_updates)
