"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) that finds typed spans in text.

A labelling divides the tokens into entities and single non-entity tokens. Its score is the sum of the entity scores,
computed from span-level features, plus a transition score for each pair of adjacent entities. Training maximises
the conditional likelihood of the gold labellings. Decoding finds the highest-scoring labelling, so boundaries and
types are predicted jointly: a phone number followed by a card number is split in the right place.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelftide.llm.arrays import search_sorted, group_offsets, split_by_weight
from shelftide.llm.span_features import (
    CANDIDATE_BATCH_SIZE,
    FEATURE_BITS,
    JOINT_FEATURES,
    MAX_TOKENS,
    PATTERN_FEATURES,
    Lattice,
    split_with_overlap,
)

log = logging.getLogger(__name__)

MAX_EXAMPLES = 6_000
PART_BYTES = 2 << 20

_BATCH_BYTES = 5_000
_LEARNING_RATE = 0.4
_LOG_ZERO = -1e30
_TOKENS_AT_ONCE = 1 << 17
# Tolerance that exceeds the floating-point rounding error between two sums of the same weights.
_ROUNDING = 1e-2

# (kind, start, end), with offsets in code points.
Entity = tuple[str, int, int]


@dataclass(frozen=True)
class SpanModel:
    """A trained CRF: weights per feature slot and entity kind, transition scores, and the maximum entity length."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    max_tokens: int = MAX_TOKENS

    def decode(
        self, texts: Sequence[bytes], part_bytes: int = PART_BYTES
    ) -> Iterator[tuple[int, str, int, int]]:
        """Yield (text index, kind, start byte, end byte) for every entity in each text's best labelling.

        Segments are scored in chunks of `part_bytes`, which bounds memory use without affecting the result.
        """
        splits = (
            split_with_overlap(text, part_bytes, self.max_tokens) for text in texts
        )
        parts = np.array(
            [(row, *part) for row, split in enumerate(splits) for part in split],
            np.int64,
        ).reshape(-1, 5)
        # Prune entities whose score is too low for two transitions to offset: they can't be in the best labelling.
        min_score = -2 * self.transitions.max(initial=0)
        entities_by_text = {}
        byte_ranges = {}
        tokens_seen = 0
        for batch in split_by_weight(parts[:, 2] - parts[:, 1], part_bytes):
            rows, lows, highs, left_overlaps, right_overlaps = parts[batch].T
            lattice = Lattice(
                [texts[row][low:high] for row, low, high in zip(rows, lows, highs)],
                self.max_tokens,
            )
            core_first = lattice.first_of_row[:-1] + left_overlaps
            core_end = lattice.first_of_row[1:] - right_overlaps
            token_offsets = tokens_seen + group_offsets(core_end - core_first)
            token_shift = token_offsets[:-1] - core_first
            byte_shift = lows - lattice.offsets[:-1]
            tokens_seen = token_offsets[-1]
            for first, end in self._promising(lattice, min_score):
                scores, part = (
                    _compute_scores(self.weights, lattice.features(first, end)),
                    lattice.row[first],
                )
                scores[(first < core_first[part]) | (first >= core_end[part])] = -np.inf
                segment, kind = np.nonzero(scores > min_score)
                first, end, part = first[segment], end[segment], part[segment]
                byte_offsets = (
                    lattice.starts[first] + byte_shift[part],
                    lattice.ends[end - 1] + byte_shift[part],
                )
                columns = (
                    rows[part],
                    *byte_offsets,
                    end + token_shift[part],
                    first + token_shift[part],
                    kind,
                    scores[segment, kind],
                )
                for row, low, high, *entity in zip(
                    *(column.tolist() for column in columns)
                ):
                    entities_by_text.setdefault(row, []).append(entity)
                    byte_ranges[entity[1], entity[0]] = low, high
        for row, entities in sorted(entities_by_text.items()):
            for first, end, kind in viterbi_decode(entities, self.transitions):
                yield row, self.kinds[kind], *byte_ranges[first, end]

    def _promising(
        self, lattice: Lattice, min_score: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate segments, pruning start tokens where no candidate of any kind can exceed `min_score`.

        The upper bound sums a segment's exact start and end scores, a bound for its shape (shared by many segments),
        and the maximum weight for each remaining feature, so pruning never changes the best labelling.
        """
        threshold = min_score - JOINT_FEATURES * self.weights.max(axis=0) - _ROUNDING
        n_tokens = len(lattice.starts) if self.kinds else 0
        max_weights = reduce(np.maximum, self.weights.T, np.float32(-np.inf))
        for start in range(0, n_tokens, _TOKENS_AT_ONCE):
            stop = min(start + _TOKENS_AT_ONCE, n_tokens)
            first, end, groups = lattice.alike(start, stop)
            shape_bounds = np.full(
                (len(first) + 1, len(self.kinds)), -np.inf, np.float32
            )
            for batch in split_by_weight(np.ones_like(first), CANDIDATE_BATCH_SIZE):
                shape_bounds[batch] = self._shape_bounds(
                    lattice, first[batch], end[batch], max_weights
                )
            start_scores = _compute_scores(
                self.weights, lattice.start_features(np.arange(start, stop))
            )
            ends = np.minimum(np.arange(start + 1, stop + self.max_tokens), n_tokens)
            end_scores, required = _compute_scores(
                self.weights, lattice.end_features(ends)
            ), (threshold - start_scores).astype(np.float32)
            is_viable = np.zeros(stop - start, bool)
            # Prefilter on each component's maximum over kinds, which prunes most segments before the per-kind check.
            max_shape, max_end, max_start = (
                reduce(np.maximum, component.T)
                for component in (shape_bounds, end_scores, -required)
            )
            for step, group in enumerate(groups):
                remaining = np.flatnonzero(
                    max_shape[group] + max_end[step : step + stop - start] > -max_start
                )
                upper_bounds = shape_bounds.take(
                    group[remaining], axis=0
                ) + end_scores.take(remaining + step, axis=0)
                is_viable[
                    remaining[
                        np.flatnonzero(upper_bounds > required.take(remaining, axis=0))
                        // len(self.kinds)
                    ]
                ] = True
            yield from lattice.candidates(start + np.flatnonzero(is_viable))

    def _shape_bounds(
        self,
        lattice: Lattice,
        first: np.ndarray,
        end: np.ndarray,
        max_weights: np.ndarray,
    ) -> np.ndarray:
        """Return per-kind upper bounds on the segments' shape scores, using `max_weights` for pattern features."""
        pattern_slots, unique_idx, inverse = lattice.patterns(first, end)
        other_slots = np.delete(
            lattice.shape_features(first[unique_idx], end[unique_idx]),
            PATTERN_FEATURES,
            axis=1,
        )
        return (
            _compute_scores(self.weights, other_slots).take(inverse, axis=0)
            + sum(map(max_weights.take, pattern_slots))[:, None]
        )


def viterbi_decode(
    entities: Sequence[Sequence], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the best path through scored entities (`end`, `first`, `kind`, `score`) as (`first`, `end`, `kind`)."""
    entities_by_start = {}
    transition_scores = transitions.tolist()
    for end, first, kind, score in entities:
        entities_by_start.setdefault(first, []).append((end, kind, score))
    # Paths are stored as (score, linked list of entities). `best_outside` is the best one ending in a non-entity token.
    best_outside, paths_by_end = (0.0, None), {}
    for boundary in sorted({*entities_by_start, *(entity[0] for entity in entities)}):
        incoming = paths_by_end.pop(boundary, {})
        for end, kind, score in entities_by_start.get(boundary, ()):
            candidates = [
                best_outside,
                *(
                    (total + transition_scores[prev_kind][kind], path)
                    for prev_kind, (total, path) in incoming.items()
                ),
            ]
            total, path = max(candidates, key=lambda candidate: candidate[0])
            if (
                total + score
                > paths_by_end.setdefault(end, {}).get(kind, (-np.inf,))[0]
            ):
                paths_by_end[end][kind] = total + score, ((boundary, end, kind), path)
        best_outside = max(
            [best_outside, *incoming.values()], key=lambda candidate: candidate[0]
        )

    decoded, path = [], best_outside[1]
    while path:
        entity, path = path
        decoded.append(entity)
    return decoded[::-1]


def train_span_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 4,
    max_tokens: int = MAX_TOKENS,
) -> SpanModel:
    """Fit a model to at most `max_examples` rows of `text` and `spans` (`kind`, `start`, `end` in code points).

    Rows should be sentences or short passages. They are sampled and ordered by hash, so the model doesn't depend
    on partitioning. Null texts and spans are skipped. Spans that exceed `max_tokens` tokens, split a token or overlap
    an earlier span are also skipped, and counted in a warning. A model trained without spans predicts no entities.
    """
    spans_expr = "transform(spans, span -> (span.kind, span.start, span.end)) AS spans"
    valid_df = examples.dropna(subset="text").selectExpr("text", spans_expr)
    sample = valid_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    rows = [
        (text, [span for span in map(tuple, spans or ()) if None not in span])
        for text, spans in sample
    ]
    return fit(rows, epochs, max_tokens)


def fit(
    examples: Sequence[tuple[str, Sequence[Entity]]],
    epochs: int,
    max_tokens: int = MAX_TOKENS,
) -> SpanModel:
    """Fit a model by maximising the log-likelihood of the examples with mini-batch AdaGrad."""
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    weights = np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32)
    transitions = np.zeros((len(kinds), len(kinds)))
    text_lengths = np.array([len(text) for text, _ in examples])
    batches = (
        [
            _Batch(examples[batch_slice], kinds, max_tokens)
            for batch_slice in split_by_weight(text_lengths, _BATCH_BYTES)
        ]
        if kinds
        else []
    )
    if n_skipped := sum(len(spans) for _, spans in examples) - sum(
        int(batch.truth.sum()) for batch in batches
    ):
        log.warning(
            "%d spans aren't learnt: over %d tokens, inside a token or overlapping",
            n_skipped,
            max_tokens,
        )
    weight_grad_sq_sum = np.full_like(weights, 0.01)
    transition_grad_sq_sum = np.ones_like(transitions)
    for batch in [batch for batch in batches if len(batch.slots)] * epochs:
        slots, weight_grad, transition_grad = batch.gradient(weights, transitions)
        weight_grad_sq_sum[slots] += weight_grad**2
        weights[slots] += (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq_sum[slots])
        )
        transition_grad_sq_sum += transition_grad**2
        transitions += (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return SpanModel(kinds, weights, transitions, max_tokens)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute entity marginal probabilities and expected transition counts with the forward-backward algorithm.

    `scores[first, size - 1, kind, text]` is an entity's score. Sums are stored in log space per token boundary.
    """
    n_tokens, max_tokens, n_kinds, n_texts = scores.shape
    # The last state represents a non-entity token. Transitions into and out of it score zero.
    padded_transitions = np.pad(transitions, (0, 1))[:, :, None].astype(scores.dtype)
    alpha = np.full((n_tokens + 1, n_kinds + 1, n_texts), _LOG_ZERO, scores.dtype)
    alpha_start = alpha.copy()
    alpha[0, n_kinds] = 0
    for pos in range(n_tokens):
        alpha_start[pos] = _logsumexp(alpha[pos][:, None] + padded_transitions)
        lookback = np.arange(min(max_tokens, pos + 1))
        alpha[pos + 1, :n_kinds] = _logsumexp(
            alpha_start[pos - lookback, :n_kinds] + scores[pos - lookback, lookback]
        )
        alpha[pos + 1, n_kinds] = alpha_start[pos, n_kinds]
    log_z = _logsumexp(alpha[n_tokens])

    beta = np.zeros((n_tokens + max_tokens + 1, n_kinds + 1, n_texts), scores.dtype)
    marginals = np.empty_like(scores)
    expected_transitions = np.zeros_like(transitions)
    for pos in reversed(range(n_tokens)):
        segment_beta = scores[pos] + beta[pos + 1 : pos + 1 + max_tokens, :n_kinds]
        transition_beta = padded_transitions + np.concatenate(
            [_logsumexp(segment_beta), beta[pos + 1, n_kinds:]]
        )
        beta[pos] = _logsumexp(transition_beta.swapaxes(0, 1))
        marginals[pos] = _clipped_exp(alpha_start[pos, :n_kinds] + segment_beta - log_z)
        expected_transitions += _clipped_exp(
            alpha[pos][:, None] + transition_beta - log_z
        )[:n_kinds, :n_kinds].sum(axis=2)
    return marginals, expected_transitions


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    """Compute the exponential, clipping the input to avoid underflow, which is slow."""
    return np.exp(np.maximum(values, -80))


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_values = values.max(axis=0)
    return max_values + np.log(_clipped_exp(values - max_values).sum(axis=0))


def _compute_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(features), weights.shape[1]), weights.dtype)
    for slots in features.T:
        scores += weights.take(slots, axis=0)
    return scores


class _Batch:
    """A training mini-batch of candidate segments with their features and gold labels."""

    def __init__(
        self,
        examples: Sequence[tuple[str, Sequence[Entity]]],
        kinds: Sequence[str],
        max_tokens: int,
    ):
        lattice = Lattice([text.encode() for text, _ in examples], max_tokens)
        empty = np.zeros((2, 0), np.int64)
        first, end = np.concatenate([empty, *lattice.candidates()], axis=1)
        features = lattice.features(first, end)
        self.slots, inverse = np.unique(features, return_inverse=True)
        self.features = np.asfortranarray(inverse.reshape(features.shape), np.int32)
        row = lattice.row[first]
        self.cell = (
            first - lattice.first_of_row[row],
            end - first - 1,
            slice(None),
            row,
        )
        self.shape = (
            np.diff(lattice.first_of_row).max(),
            max_tokens,
            len(kinds),
            len(examples),
        )

        self.truth = np.zeros((len(first), len(kinds)), bool)
        self.true_pairs = np.zeros((len(kinds), len(kinds)))
        packed_ranges = (lattice.starts[first] << 32) | lattice.ends[end - 1]
        for offset, (text, spans) in zip(lattice.offsets.tolist(), examples):
            prev_end, prev_kind = -1, None
            for kind, *bounds in sorted(spans, key=lambda span: span[1:]):
                low, high = (offset + len(text[:bound].encode()) for bound in bounds)
                (segment,), (found,) = search_sorted(
                    packed_ranges, np.array([(low << 32) | high])
                )
                if found and first[segment] >= prev_end:
                    self.truth[segment, kinds.index(kind)] = True
                    if first[segment] == prev_end:
                        self.true_pairs[prev_kind, kinds.index(kind)] += 1
                    prev_end = end[segment]
                    prev_kind = kinds.index(kind)

    def gradient(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature slots and the log-likelihood gradients for their weights and the transitions."""
        scores = np.full(self.shape, _LOG_ZERO, np.float32)
        scores[self.cell] = _compute_scores(
            weights.take(self.slots, axis=0), self.features
        )
        marginals, expected_transitions = forward_backward(scores, transitions)
        residuals = self.truth - marginals[self.cell]
        has_residual = np.abs(residuals).sum(axis=1) > 1e-6
        slot_idx = self.features[has_residual].ravel()
        n_features = self.features.shape[1]
        active_idx = np.flatnonzero(np.bincount(slot_idx))
        grads_by_kind = [
            np.bincount(slot_idx, np.repeat(column, n_features))[active_idx]
            for column in residuals[has_residual].T
        ]
        return (
            self.slots[active_idx],
            np.stack(grads_by_kind, axis=1),
            self.true_pairs - expected_transitions,
        )
