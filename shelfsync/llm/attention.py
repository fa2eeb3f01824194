"""A small causal self-attention language model in NumPy.

One attention head with a learned relative position bias feeds one feed-forward layer, both with
residual connections. The output is a two-level softmax over frequency classes (Goodman, ICASSP
2001), so each token needs a few dozen exponentials instead of one per vocabulary entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import log

import numpy as np

from shelfsync.llm.batches import lengths_to_offsets, concat_ranges, row_sums

# Padding value for window positions before the start or after the end of a text.
_EMPTY = -1
_SCORE_LIMIT = 30
_BITS_PER_NAT = 1 / log(2)
_WINDOWS_AT_ONCE = 4096
# Scoring and Adam make many passes over their working arrays, so size them to fit the CPU cache.
_CELLS_AT_ONCE = 2**16


@dataclass(frozen=True)
class ModelConfig:
    """Model size hyperparameters.

    A window holds ``2 * stride`` tokens and scores its second half, so each token is scored once
    with at least ``stride`` tokens of context. The ``symbols - 1`` most frequent subwords have
    their own embeddings; the rest share the last symbol and split its probability by frequency.
    """

    width: int = 16
    hidden: int = 32
    stride: int = 16
    symbols: int = 4096
    classes: int = 32


class AttentionModel:
    """A language model initialized to the unigram distribution of ``counts``, one per subword id.

    The last id is both the end-of-sequence and beginning-of-sequence token. All weights are views
    into the flat ``parameters`` array, which is exchanged between tasks.
    """

    def __init__(
        self, counts: np.ndarray, config: ModelConfig = ModelConfig(), seed: int = 0
    ):
        self.shape, self._end = config, len(counts) - 1
        smoothed_counts = counts + 1 / len(counts)
        rank = np.argsort(np.argsort(-smoothed_counts, kind="stable"))
        self._symbol = np.minimum(rank, config.symbols - 1).astype(np.int32)
        symbol_counts = np.bincount(self._symbol, smoothed_counts)
        self._log_share = np.log(smoothed_counts / symbol_counts[self._symbol])
        # Balance classes by total sqrt frequency to keep the expected size of both softmaxes small.
        sqrt_counts = np.sqrt(symbol_counts) + 1e-3 * np.sqrt(symbol_counts).mean()
        buckets = (
            (sqrt_counts.cumsum() - sqrt_counts) / sqrt_counts.sum() * config.classes
        ).astype(int)
        buckets[np.count_nonzero(counts) :] = config.classes
        _, class_starts, classes = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        self._class = classes.astype(np.int16)
        self._class_bounds = np.append(class_starts, len(buckets))
        class_counts = np.bincount(classes, symbol_counts)

        width = config.width
        num_symbols = len(symbol_counts)
        self._layout = {
            "embedding": (num_symbols, width),
            **dict.fromkeys(("query", "key", "value"), (width, width)),
            "distance": (2 * config.stride,),
            "expand": (width, config.hidden),
            "contract": (config.hidden, width),
            "class": (len(class_starts), width),
            "class_bias": (len(class_starts),),
            "symbol": (num_symbols, width),
            "symbol_bias": (num_symbols,),
        }
        num_parameters = sum(
            int(np.prod(dimensions)) for dimensions in self._layout.values()
        )
        self.parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.2, num_parameters)
            .astype(np.float32)
        )
        weights = self._named(self.parameters)
        weights["class"][:] = weights["symbol"][:] = 0
        weights["distance"][:] = -np.abs(np.arange(2 * config.stride) - 1) / 2
        weights["class_bias"][:] = np.log(class_counts / class_counts.sum())
        weights["symbol_bias"][:] = np.log(symbol_counts / class_counts[classes])

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-sequence token."""
        inputs, targets, window_offsets = self.windows(ids, offsets)
        tables = self._folded()
        window_log_probs = np.zeros(len(inputs))
        for batch in _pieces(len(inputs), _WINDOWS_AT_ONCE):
            log_probs = self._log2_likelihoods(
                tables, inputs[batch], targets[batch].ravel()
            )
            window_log_probs[batch] = log_probs.reshape(-1, self.shape.stride).sum(
                axis=1
            )
        log_shares = (
            row_sums(self._log_share[ids], offsets) + self._log_share[self._end]
        )
        return (
            row_sums(window_log_probs, window_offsets) / _BITS_PER_NAT + log_shares
        ) / log(10)

    def trained(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        learning_rate: float,
        seed: int,
        batch_windows: int = 64,
    ) -> np.ndarray:
        """Return the parameters after one epoch of Adam, without modifying the model."""
        inputs, targets, _ = self.windows(ids, offsets)
        order = np.random.default_rng(seed).permutation(len(inputs))
        inputs = inputs[order]
        targets = targets[order]
        parameters = self.parameters.copy()
        grad, exp_avg, exp_avg_sq = np.zeros((3, len(parameters)), parameters.dtype)
        weights = self._named(parameters)
        grads = self._named(grad)
        for step, batch in enumerate(_pieces(len(order), batch_windows), 1):
            self._backward(weights, grads, inputs[batch], targets[batch])
            step_size = learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for chunk in _pieces(len(parameters), _CELLS_AT_ONCE // 2):
                _adam_step(
                    parameters[chunk],
                    exp_avg[chunk],
                    exp_avg_sq[chunk],
                    grad[chunk],
                    step_size,
                )
        return parameters

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return sliding windows of symbols, their second-half targets, and per-text offsets."""
        stride = self.shape.stride
        lengths = np.diff(offsets)
        eos_symbol = self._symbol[self._end]
        window_offsets = lengths_to_offsets(lengths // stride + 1)
        starts = window_offsets[:-1] * stride
        targets = np.full(window_offsets[-1] * stride, _EMPTY, np.int32)
        targets[concat_ranges(starts, lengths)], targets[starts + lengths] = (
            self._symbol[ids],
            eos_symbol,
        )
        current = np.roll(targets, 1)
        current[starts] = eos_symbol
        current = current.reshape(-1, stride)
        previous = np.roll(current, 1, axis=0)
        previous[window_offsets[:-1]] = _EMPTY
        return (
            np.hstack([previous, current]),
            targets.reshape(-1, stride),
            window_offsets,
        )

    def gradient(
        self, parameters: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log likelihood of the target symbols."""
        grad = np.zeros_like(parameters)
        self._backward(self._named(parameters), self._named(grad), inputs, targets)
        return grad

    def _backward(
        self,
        weights: dict[str, np.ndarray],
        grads: dict[str, np.ndarray],
        inputs: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        """Backpropagate into ``grads``, which must be zero-initialized."""
        (
            embeddings,
            query_inputs,
            queries,
            scores,
            score_sums,
            context,
            ffn_inputs,
            activations,
            states,
        ) = self._forward(weights, inputs)
        loss_mask = targets.ravel() != _EMPTY
        labels = np.maximum(targets.ravel(), 0)
        loss_weights = (loss_mask / np.count_nonzero(loss_mask)).astype(states.dtype)
        d_states = self._class_slopes(weights, grads, states, labels, loss_weights)
        d_states += self._symbol_slopes(weights, grads, states, labels, loss_weights)

        d_activations = d_states @ weights["contract"].T
        d_activations *= activations > 0
        d_ffn_inputs = d_activations @ weights["expand"].T
        d_ffn_inputs += d_states
        grads["contract"][:], grads["expand"][:] = (
            activations.T @ d_states,
            ffn_inputs.T @ d_activations,
        )
        grads["value"][:] = context.T @ d_ffn_inputs

        stride = self.shape.stride
        width = self.shape.width
        d_context = d_ffn_inputs @ weights["value"].T
        expected_grad = (d_context * context).sum(axis=1).reshape(-1, stride, 1)
        d_context = d_context.reshape(-1, stride, width)
        attention = np.divide(scores, score_sums.reshape(-1, stride, 1), out=scores)
        d_scores = d_context @ embeddings.mT
        d_scores -= expected_grad
        d_scores *= attention
        distances, causal_mask = self._distances
        grads["distance"][:] = np.bincount(
            distances[causal_mask], d_scores.sum(axis=0)[causal_mask]
        )
        d_queries = (d_scores @ embeddings).reshape(-1, width)
        d_query_key = query_inputs.T @ d_queries / width**0.5
        grads["query"][:] = d_query_key @ weights["key"]
        grads["key"][:] = d_query_key.T @ weights["query"]
        d_embeddings = attention.mT @ d_context
        d_embeddings += d_scores.mT @ queries
        d_ffn_inputs += d_queries @ self._pairing(weights).T
        d_embeddings[:, stride:] += d_ffn_inputs.reshape(d_context.shape)
        flat_indices = self._embedding_cells.take(inputs, axis=0, mode="clip")
        np.add.at(
            grads["embedding"].ravel(), flat_indices.ravel(), d_embeddings.ravel()
        )

    def _class_slopes(
        self,
        weights: dict[str, np.ndarray],
        grads: dict[str, np.ndarray],
        states: np.ndarray,
        labels: np.ndarray,
        loss_weights: np.ndarray,
    ) -> np.ndarray:
        """Write the class softmax gradients and return the hidden state gradients."""
        d_logits = weights["class"] @ states.T
        d_logits += weights["class_bias"][:, None]
        d_logits -= d_logits.max(axis=0)
        np.exp(d_logits, out=d_logits)
        d_logits /= d_logits.sum(axis=0)
        d_logits[self._class.take(labels), np.arange(len(labels))] -= 1
        d_logits *= loss_weights
        grads["class"][:], grads["class_bias"][:] = d_logits @ states, d_logits.sum(
            axis=1
        )
        return d_logits.T @ weights["class"]

    def _symbol_slopes(
        self,
        weights: dict[str, np.ndarray],
        grads: dict[str, np.ndarray],
        states: np.ndarray,
        labels: np.ndarray,
        loss_weights: np.ndarray,
    ) -> np.ndarray:
        """Write the within-class softmax gradients and return the hidden state gradients.

        Each class has so few tokens per batch that NumPy call overhead dominates. The per-class
        ``[symbol, token]`` blocks are therefore packed into one array, so most calls run only once.
        """
        classes = self._class.take(labels)
        order = np.argsort(classes, kind="stable")
        tokens_per_class = np.bincount(classes, minlength=len(self._class_bounds) - 1)
        token_offsets = lengths_to_offsets(tokens_per_class)
        row_lengths = tokens_per_class.take(self._class)
        row_offsets = lengths_to_offsets(row_lengths)
        token_indices = concat_ranges(token_offsets.take(self._class), row_lengths)
        sorted_states, d_logits = states.take(order, axis=0), np.empty(
            len(token_indices), states.dtype
        )
        block_bounds = np.column_stack(
            [self._class_bounds, token_offsets, row_offsets[self._class_bounds]]
        ).tolist()
        blocks = [
            (
                slice(symbol_start, symbol_stop),
                slice(low, high),
                d_logits[start:stop].reshape(-1, high - low),
            )
            for (symbol_start, low, start), (symbol_stop, high, stop) in pairwise(
                block_bounds
            )
            if low < high
        ]

        for symbol_slice, token_slice, block in blocks:
            weights["symbol"][symbol_slice].dot(sorted_states[token_slice].T, block)
        d_logits += weights["symbol_bias"].repeat(row_lengths)
        max_logits, exp_sums = np.full((2, len(labels)), -np.inf, states.dtype)
        np.maximum.at(max_logits, token_indices, d_logits)
        d_logits -= max_logits.take(token_indices)
        np.exp(d_logits, out=d_logits)
        for _, token_slice, block in blocks:
            np.add.reduce(block, axis=0, out=exp_sums[token_slice])
        d_logits /= exp_sums.take(token_indices)
        d_logits[
            row_offsets.take(labels.take(order)) + concat_ranges(0, tokens_per_class)
        ] -= 1
        d_logits *= loss_weights.take(order).take(token_indices)

        d_sorted_states = np.empty_like(sorted_states)
        inverse_order = np.empty_like(order)
        for symbol_slice, token_slice, block in blocks:
            block.dot(sorted_states[token_slice], grads["symbol"][symbol_slice])
            np.add.reduce(block, axis=1, out=grads["symbol_bias"][symbol_slice])
            block.T.dot(weights["symbol"][symbol_slice], d_sorted_states[token_slice])
        inverse_order[order] = np.arange(len(order))
        return d_sorted_states.take(inverse_order, axis=0)

    def _folded(self) -> dict[str, np.ndarray]:
        """Return the weights with all input-independent terms precomputed for inference.

        Queries and values become per-symbol lookup tables, biases are appended as a last column,
        and logits are scaled to base 2.
        """
        weights, (distances, causal_mask) = (
            self._named(self.parameters),
            self._distances,
        )
        output_tables = {
            name: np.column_stack([weights[name], weights[f"{name}_bias"]])
            * _BITS_PER_NAT
            for name in ("class", "symbol")
        }
        attention_tables = {
            "query": weights["embedding"] @ self._pairing(weights) * _BITS_PER_NAT,
            "value": weights["embedding"] @ weights["value"],
            "distance": np.exp(weights["distance"][distances]) * causal_mask,
        }
        return weights | attention_tables | output_tables

    def _log2_likelihoods(
        self, tables: dict[str, np.ndarray], inputs: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the log2 probability of each target symbol, or 0 at padded positions."""
        stride = self.shape.stride
        width = self.shape.width
        states = np.ones((len(labels), width + 1), self.parameters.dtype)
        for chunk in _pieces(len(inputs), _CELLS_AT_ONCE // (2 * stride**2)):
            states[chunk.start * stride : chunk.stop * stride, :-1] = self._states(
                tables, inputs[chunk]
            )
        log_probs = np.zeros(len(labels), states.dtype)
        for name, weight_slice, token_indices, target_indices in self._softmaxes(
            labels
        ):
            output_weights = tables[name][weight_slice]
            for chunk in _pieces(
                len(token_indices), _CELLS_AT_ONCE // len(output_weights)
            ):
                logits = output_weights @ states.take(token_indices[chunk], axis=0).T
                logits -= logits.max(axis=0)
                columns = np.arange(logits.shape[1])
                target_logits = logits.take(
                    target_indices[chunk].astype(np.intp) * len(columns) + columns
                )
                log_probs[token_indices[chunk]] += target_logits - np.log2(
                    np.exp2(logits, out=logits).sum(axis=0)
                )
        log_probs[labels == _EMPTY] = 0
        return log_probs

    def _states(self, tables: dict[str, np.ndarray], inputs: np.ndarray) -> np.ndarray:
        """Compute the final hidden states of ``_forward`` without saving activations."""
        stride = self.shape.stride
        limit = _SCORE_LIMIT * _BITS_PER_NAT

        def gather(name: str, symbols: np.ndarray) -> np.ndarray:
            return tables[name].take(symbols, axis=0, mode="clip")

        scores = (
            gather("query", inputs[:, stride:]) @ gather("embedding", inputs).mT.copy()
        )
        np.exp2(scores.clip(-limit, limit, out=scores), out=scores)
        scores *= tables["distance"]
        scores[inputs[:, 0] == _EMPTY, :, :stride] = 0
        states = (scores @ gather("value", inputs)).reshape(-1, self.shape.width)
        states /= scores.reshape(-1, 2 * stride) @ np.ones(
            (2 * stride, 1), scores.dtype
        )
        states += gather("embedding", inputs[:, stride:].ravel())
        activations = states @ tables["expand"]
        states += activations.clip(0, np.inf, out=activations) @ tables["contract"]
        return states

    def _named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        offsets = lengths_to_offsets(
            [np.prod(dimensions) for dimensions in self._layout.values()]
        )
        parts = zip(self._layout.items(), np.split(flat, offsets[1:-1]))
        return {name: part.reshape(dimensions) for (name, dimensions), part in parts}

    @cached_property
    def _distances(self) -> tuple[np.ndarray, np.ndarray]:
        """Relative distances between a window's query and key positions, and the causal mask."""
        positions = np.arange(2 * self.shape.stride)
        distances = positions[self.shape.stride :, None] - positions
        return distances, distances >= 0

    @cached_property
    def _embedding_cells(self) -> np.ndarray:
        """Indices of each symbol's weights in the flattened embedding matrix."""
        num_symbols, width = self._layout["embedding"]
        return np.arange(num_symbols * width).reshape(num_symbols, width)

    def _pairing(self, weights: dict[str, np.ndarray]) -> np.ndarray:
        """Fuse the query and key projections into one matrix to avoid projecting the keys."""
        return weights["query"] @ weights["key"].T / self.shape.width**0.5

    def _forward(self, weights: dict[str, np.ndarray], inputs: np.ndarray) -> tuple:
        """Return a batch's activations, ending with the hidden states of the scored positions."""
        stride = self.shape.stride
        width = self.shape.width
        embeddings = weights["embedding"].take(inputs, axis=0, mode="clip")
        query_inputs = embeddings[:, stride:].reshape(-1, width)
        queries = (query_inputs @ self._pairing(weights)).reshape(-1, stride, width)
        scores = queries @ embeddings.mT.copy()
        np.exp(scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores), out=scores)
        distances, causal_mask = self._distances
        scores *= np.exp(weights["distance"][distances]) * causal_mask
        scores[inputs[:, 0] == _EMPTY, :, :stride] = 0
        score_sums = scores.reshape(-1, 2 * stride) @ np.ones(
            (2 * stride, 1), scores.dtype
        )
        context = (scores @ embeddings).reshape(-1, width)
        context /= score_sums
        ffn_inputs = context @ weights["value"]
        ffn_inputs += query_inputs
        activations = ffn_inputs @ weights["expand"]
        states = activations.clip(0, np.inf, out=activations) @ weights["contract"]
        states += ffn_inputs
        return (
            embeddings,
            query_inputs,
            queries,
            scores,
            score_sums,
            context,
            ffn_inputs,
            activations,
            states,
        )

    def _softmaxes(self, labels: np.ndarray) -> Iterator[tuple]:
        """Yield (weight name, row slice, token indices, target indices) per required softmax."""
        labels = np.maximum(labels, 0)
        classes = self._class[labels]
        yield "class", slice(None), np.arange(len(labels)), classes
        order = np.argsort(classes, kind="stable")
        token_offsets = lengths_to_offsets(np.bincount(classes))
        for class_id in np.flatnonzero(np.diff(token_offsets)):
            symbol_start, symbol_stop = self._class_bounds[class_id : class_id + 2]
            token_indices = order[token_offsets[class_id] : token_offsets[class_id + 1]]
            yield "symbol", slice(symbol_start, symbol_stop), token_indices, labels[
                token_indices
            ] - symbol_start


def _pieces(length: int, chunk_size: int) -> Iterator[slice]:
    chunk_size = max(chunk_size, 1)
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def _adam_step(
    parameters: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    grad: np.ndarray,
    step_size: float,
) -> None:
    """Update the moment estimates and parameters in place, and zero ``grad`` for the next step."""
    # The small epsilons keep unused weights' moments from decaying into slow subnormal floats.
    delta = grad + 1e-20
    delta -= exp_avg
    delta *= 0.1
    exp_avg += delta
    np.square(grad, out=delta)
    delta += 1e-12
    delta -= exp_avg_sq
    delta *= 0.01
    exp_avg_sq += delta
    np.multiply(exp_avg, step_size, out=delta)
    delta /= np.sqrt(exp_avg_sq, out=grad)
    parameters -= delta
    grad.fill(0)
