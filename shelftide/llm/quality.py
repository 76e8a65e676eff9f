"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are lowercased unigrams and bigrams, plus word shapes (`Aaaa,` or `AAA!!`), which generalize
to words and languages unseen in training. For the same reason, all bigrams of a repeated word share one hash
bucket. Each feature's value is the square root of its relative frequency, which normalizes for text length.

Shards of the training set run follow-the-regularized-leader updates (McMahan et al., 2013) in parallel, and
Spark averages their states after each sweep. Scoring is a sparse dot product and needs no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, lit, pmod, size, xxhash64

from shelftide.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix64,
    group_indices,
    runs,
    window_hashes,
)
from shelftide.llm.chunks import Columns, map_chunks, map_groups, to_numpy_columns
from shelftide.llm.corpus import select_text_bytes
from shelftide.llm.scratch import scratch
from shelftide.llm.words import WORD_SHAPE_TABLE, split_words

FEATURE_BITS = 18
MAX_EXAMPLES = 20_000
THRESHOLD = 0.3

_SHARD_FEATURES = 2_000_000


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate (`alpha`, `beta`), regularization, `sweeps`, and shard `passes` per sweep.

    Small shards get extra passes to reach `min_updates`; with fewer updates, scores stay near the base rate.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.01
    passes: int = 2
    sweeps: int = 2
    min_updates: int = 2_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimize the regularized loss so far. They are exactly zero where |z| <= `l1`."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update `z` and `n` in place from one example. The feature indices in `slots` must be distinct."""
        active_z, active_n = z[slots], n[slots]
        weights = self.weights(active_z, active_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[slots] = updated_n = active_n + gradient**2
        z[slots] = (
            active_z
            + gradient
            - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights: one per hash bucket, followed by the intercept."""

    weights: np.ndarray

    @property
    def feature_bits(self) -> int:
        return len(self.weights).bit_length() - 1


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether a document belongs to the held-out evaluation fold."""
    return crc32(doc_id.cast("string")) % folds == 0


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    feature_bits: int = FEATURE_BITS,
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train a text classifier for `labels.quality` (0 or 1) on up to `max_examples` documents, sampled by id hash.

    The model is independent of row order and partitioning. Null, non-binary, conflicting and unmatched
    labels are skipped; if none remain, every score is 0.5. Null text is treated as empty. Other columns
    are ignored, and null and duplicate ids are handled as in `corpus.documents`.
    """
    spark = docs.sparkSession
    texts = select_text_bytes(docs)
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = (
        mean_labels.filter("label IN (0, 1)")
        .join(texts, "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    state = np.zeros((2, (1 << feature_bits) + 1))
    with scratch(spark) as stage:
        sample = texts.join(
            broadcast(valid_labels.orderBy("draw", "doc_id").limit(max_examples)),
            "doc_id",
        )
        schema = "draw long, label double, slots array<int>, values array<float>"
        examples = stage(
            map_chunks(
                sample, partial(_featurize_examples, feature_bits=feature_bits), schema
            )
        )
        num_shards = math.ceil(
            (examples.agg(F.sum(size("slots"))).first()[0] or 0) / _SHARD_FEATURES
        )
        for _ in range(ftrl.sweeps if num_shards else 0):
            broadcast_state = spark.sparkContext.broadcast(state)
            sharded = examples.withColumn("shard", pmod("draw", lit(num_shards)))
            run_sweep = partial(_train_shards, start=broadcast_state, ftrl=ftrl)
            deltas = map_groups(
                sharded, "shard", run_sweep, "slot int, z double, n double"
            )
            delta_sums = (
                deltas.groupBy("slot")
                .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
                .toArrow()
            )
            broadcast_state.destroy()
            state[:, delta_sums["slot"].to_numpy()] += (
                np.stack([delta_sums["z"].to_numpy(), delta_sums["n"].to_numpy()])
                / num_shards
            )
    return QualityModel(ftrl.weights(*state))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each `doc_id` with a `score` in [0, 1] and `predicted`, which is 1 if `score >= threshold`, else 0.

    Scores use the full text without truncation. Null and blank texts get the intercept-only score. Other columns
    are ignored, null and duplicate ids are handled as in `corpus.documents`, and empty input gives empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    feature_bits = model.feature_bits

    def score_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        row_offsets, slots, values = hashed_ngrams(
            chunk["text"].to_pylist(), feature_bits
        )
        yield {
            "doc_id": chunk["doc_id"],
            "score": _sigmoid(
                np.add.reduceat(
                    broadcast_weights.value[slots] * values, row_offsets[:-1]
                )
            ),
        }

    scores = map_chunks(
        select_text_bytes(docs), score_chunk, "doc_id long, score double"
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def hashed_ngrams(
    texts: Sequence[bytes], feature_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorize texts as CSR row offsets, feature indices and values. Each row ends in an intercept feature of 1."""
    words = split_words(texts)
    row = group_indices(words.counts)
    unigrams = words.hashes(words.data.lower())
    is_same_row = row[1:] == row[:-1]
    bigrams = np.where(
        unigrams[1:] == unigrams[:-1], GOLDEN_RATIO_64, window_hashes(unigrams, 2)
    )[is_same_row]
    shapes = mix64(words.hashes(words.data.translate(WORD_SHAPE_TABLE)))

    slots = (np.concatenate([unigrams, shapes, bigrams]) >> (64 - feature_bits)).view(
        np.int64
    )
    intercepts = (np.arange(len(texts)) << 32) | (1 << feature_bits)
    packed_keys = np.sort(
        np.concatenate(
            [
                (np.concatenate([row, row, row[1:][is_same_row]]) << 32) | slots,
                intercepts,
            ]
        )
    )
    run_starts = np.flatnonzero(changes(packed_keys))
    row = packed_keys[run_starts] >> 32
    slots = packed_keys[run_starts] & 0xFFFFFFFF
    row_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    values = np.sqrt(
        np.diff(run_starts, append=len(packed_keys))
        / np.maximum(3 * words.counts - 1, 1)[row]
    )
    values[row_offsets[1:] - 1] = 1
    return row_offsets, slots, values


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _featurize_examples(chunk: pa.RecordBatch, feature_bits: int) -> Iterator[Columns]:
    row_offsets, slots, values = hashed_ngrams(chunk["text"].to_pylist(), feature_bits)
    to_list_array = partial(pa.ListArray.from_arrays, row_offsets.astype(np.int32))
    yield {
        "draw": chunk["draw"],
        "label": chunk["label"],
        "slots": to_list_array(slots.astype(np.int32)),
        "values": to_list_array(values.astype(np.float32)),
    }


def _train_shards(
    chunk: pa.RecordBatch, start: Broadcast, ftrl: FtrlConfig
) -> Iterator[Columns]:
    """Train each shard from the broadcast state and yield the `z` and `n` deltas of each updated feature."""
    shard, sample_key, label = to_numpy_columns(chunk, "shard", "draw", "label")
    slots, values = (
        column.to_numpy(zero_copy_only=False)
        for column in (chunk["slots"], chunk["values"])
    )
    for rows in runs(shard):
        state = start.value.copy()
        order = rows.start + np.argsort(sample_key[rows])
        for row in np.tile(
            order, max(ftrl.passes, math.ceil(ftrl.min_updates / len(order)))
        ):
            ftrl.learn(
                *state,
                slots[row].astype(np.intp),
                values[row].astype(float),
                label[row],
            )
        delta_z, delta_n = state - start.value
        updated_slots = np.flatnonzero(delta_n)
        yield {
            "slot": updated_slots,
            "z": delta_z[updated_slots],
            "n": delta_n[updated_slots],
        }
