"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

A `WindowNetwork` predicts each token from its left and right context, and a document's score is the sum of the token
log-probabilities. The network is trained on the whole corpus with parameter averaging: each task takes gradient
steps on its own partition, and the tasks' weights are averaged after each round.

Tokens come from a `SubwordVocabulary`, so no word is out of vocabulary, either as a prediction target or as context.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from playlake.llm.arrays import parent_indices
from playlake.llm.documents import chunk_batches, sanitize_text, apply_text_udf
from playlake.llm.subwords import SubwordVocabulary, learn_subwords
from playlake.llm.sums import sum_over_partitions
from playlake.llm.window_network import WindowNetwork
from playlake.llm.words import split_words

_CACHE_BLOCK_WEIGHTS = 2**15


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training schedule. The model size bounds the data collected to the driver and sent to tasks."""

    vocabulary: int = 4096
    """Number of whole-word tokens. Other words are encoded using `pieces` subword tokens, with byte fallback."""
    pieces: int = 2048
    classes: int = 32
    reach: int = 2
    width: int = 16
    epochs: int = 1
    averagings: int = 3
    """Number of shards the documents are split into per epoch. Weights are averaged after each shard."""
    batch_tokens: int = 8192
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model trained by `train_masked_model`."""

    subwords: SubwordVocabulary
    network: WindowNetwork
    weights: np.ndarray
    training: TrainingConfig

    def score(self, text: Column | str) -> Column:
        """Return a struct of `n_tokens` (word count), `log_likelihood`, `perplexity` and `n_pieces` (subword count).

        Perplexity is per subword token, so it stays finite for words of any length; lower means more typical text.
        Every word is scored regardless of length, and rows are scored independently. A null text, or one with no
        words, gets zero counts, a log-likelihood of 0 and a null perplexity.
        """
        schema = (
            "n_tokens bigint, log_likelihood double, perplexity double, n_pieces bigint"
        )
        return apply_text_udf(self._scores, schema, text)

    def _scores(self, texts: pa.Array) -> dict:
        words = split_words(pc.ascii_lower(texts))
        tokens, offsets = self.subwords.spell_words(words)
        contexts = self.network.contexts(tokens, offsets)
        batch_size = self.training.batch_tokens
        log_probs = np.zeros(len(tokens))
        for start in range(0, len(tokens), batch_size):
            batch = slice(start, start + batch_size)
            log_probs[batch] = self.network.log_probabilities(
                self.weights, tokens[batch], contexts[:, batch]
            )
        counts = np.diff(offsets)
        log_likelihoods = np.bincount(
            parent_indices(offsets), log_probs, len(texts)
        ).astype(np.float64)
        perplexities = pa.array(
            np.exp(-log_likelihoods / np.maximum(counts, 1)), mask=counts == 0
        )
        return {
            "n_tokens": words.counts(),
            "log_likelihood": log_likelihoods,
            "perplexity": perplexities,
            "n_pieces": counts,
        }

    def trained_on(self, texts: DataFrame) -> MaskedModel:
        """Return the model after one pass over each partition, averaging the updates weighted by token count."""
        total = sum_over_partitions(texts, self._weighted_change, len(self.weights) + 1)
        return replace(
            self,
            weights=(self.weights + total[:-1] / max(total[-1], 1)).astype(np.float32),
        )

    def _weighted_change(self, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        """Run AdaGrad and return the weight delta scaled by the token count, with that count appended."""
        weights = self.weights.copy()
        sum_sq_grads = np.ones_like(self.weights)
        n_tokens = 0
        gradient = np.zeros_like(weights)
        rng = np.random.default_rng(self.training.seed)
        batch_size = self.training.batch_tokens
        for chunk in chunk_batches(batches):
            tokens, offsets = self.subwords.spell(chunk["text"])
            contexts = self.network.contexts(tokens, offsets)
            shuffled_indices = rng.permutation(len(tokens))
            for start in range(0, len(tokens), batch_size):
                batch = shuffled_indices[start : start + batch_size]
                self.network.log_probabilities(
                    weights, tokens[batch], contexts.take(batch, axis=1), gradient
                )
                _apply_adagrad_step(
                    weights, sum_sq_grads, gradient, self.training.learning_rate
                )
            n_tokens += len(tokens)
        return np.append((weights - self.weights) * n_tokens, n_tokens)


def _apply_adagrad_step(
    weights: np.ndarray,
    sum_sq_grads: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one AdaGrad step in place and zero the gradient, working in blocks for CPU cache locality."""
    for start in range(0, len(weights), _CACHE_BLOCK_WEIGHTS):
        weight_block, sum_sq_block, grad_block = (
            values[start : start + _CACHE_BLOCK_WEIGHTS]
            for values in (weights, sum_sq_grads, gradient)
        )
        sum_sq_block += (buffer := np.square(grad_block))
        grad_block *= learning_rate
        weight_block += np.divide(
            grad_block, np.sqrt(sum_sq_block, out=buffer), out=buffer
        )
        grad_block.fill(0)


def train_masked_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Learn a subword vocabulary from the `text` column and train a network on the whole corpus.

    Null texts are ignored, and duplicate rows count once per occurrence. Empty input yields a model that assigns
    equal probability to all bytes. The weights depend slightly on how the rows are partitioned.
    """
    texts = documents.select(sanitize_text("text").alias("text"))
    subwords, token_counts = learn_subwords(texts, config.vocabulary, config.pieces)
    smoothed_counts = token_counts + 1
    network = WindowNetwork.for_counts(
        smoothed_counts, config.classes, config.reach, config.width
    )
    if not token_counts.any():
        return MaskedModel(
            subwords,
            network,
            network.initial_weights(smoothed_counts, config.seed, scale=0),
            config,
        )
    model = MaskedModel(
        subwords, network, network.initial_weights(smoothed_counts, config.seed), config
    )

    shard = pmod(xxhash64("text"), lit(config.averagings))
    for step in range(config.epochs * config.averagings):
        model = model.trained_on(texts.filter(shard == step % config.averagings))
    return model
