import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from shelftide.llm import quality, queries
from shelftide.llm.corpus import read_table
from shelftide.llm.quality import (
    FtrlConfig,
    hashed_ngrams,
    held_out,
    score_quality,
    train_quality_model,
)
from tests.compare import collect_rows
from tests.llm.corpora import (
    run_checks_concurrently,
    collect_by_doc_id,
    corpus,
    generate_words,
    table,
)


def test_ftrl_update_matches_published_formulas():
    ftrl, (z, n) = FtrlConfig(alpha=0.5, beta=1.0, l1=0.1, l2=0.2), np.zeros((2, 3))
    ftrl.learn(z, n, np.array([0, 2]), np.array([1.0, 0.1]), 1)
    assert (z.tolist(), n.tolist()) == (
        [-0.5, 0, -0.05],
        pytest.approx([0.25, 0, 0.0025]),
    )
    assert ftrl.weights(z, n).tolist() == pytest.approx([0.4 / 3.2, 0, 0])
    ftrl.learn(z, n, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.125))
    assert z[0] == pytest.approx(
        -0.5 + gradient - (math.sqrt(0.25 + gradient**2) - 0.5) / 0.5 * 0.125
    )


def test_scores_match_scalar_ftrl_reference(spark):
    rng, ftrl = random.Random(1), FtrlConfig()
    texts = {
        n: " ".join(generate_words(rng, rng.randint(0, 8), 12 + 30 * (n % 2))) or None
        for n in range(60)
    }
    labels = table(spark, [(n, n % 2) for n in texts], "doc_id long, quality int")
    train_ids = [
        row.doc_id
        for row in labels.orderBy(xxhash64("doc_id")).collect()
        if zlib.crc32(b"%d" % row.doc_id) % 5
    ]
    features = {
        n: dict(zip(*hashed_ngrams([(text or "").encode()], 18)[1:]))
        for n, text in texts.items()
    }
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)

    def weight(idx):
        thresholded_z = math.copysign(max(abs(z[idx]) - ftrl.l1, 0), z[idx])
        return -thresholded_z / (
            (ftrl.beta + math.sqrt(grad_sq_sums[idx])) / ftrl.alpha + ftrl.l2
        )

    def score(doc_id):
        return 1 / (
            1
            + math.exp(
                -sum(weight(idx) * value for idx, value in features[doc_id].items())
            )
        )

    for doc_id in (
        train_ids * math.ceil(ftrl.min_updates / len(train_ids)) * ftrl.sweeps
    ):
        error = score(doc_id) - doc_id % 2
        for idx, value in features[doc_id].items():
            new_sq_sum = grad_sq_sums[idx] + (error * value) ** 2
            z[idx] += error * value - (
                math.sqrt(new_sq_sum) - math.sqrt(grad_sq_sums[idx])
            ) / ftrl.alpha * weight(idx)
            grad_sq_sums[idx] = new_sq_sum
    actual = collect_by_doc_id(
        queries.train_and_score(corpus(spark, texts), labels), "score"
    )
    assert actual == pytest.approx(
        {doc_id: score(doc_id) for doc_id in texts}, abs=1e-5
    )


def test_features_have_unit_norm_and_do_not_span_documents():
    texts = [b"", b"one", b"Two words, two WORDS", b"end"]
    offsets, indices, values = hashed_ngrams(texts, 18)
    for row, text in enumerate(texts):
        row_slice = slice(offsets[row], offsets[row + 1])
        assert indices[row_slice].tolist() == hashed_ngrams([text], 18)[1].tolist()
        assert np.sum(values[row_slice] ** 2) == pytest.approx(1 + bool(text))


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    rows = collect_rows(
        queries.quality_scores(spark, data_dir).join(labels, "doc_id", "left")
    )
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label, min_accuracy in ((0, 0.98), (1, 0.98)):
        held_out_rows = [
            row for row in rows if row["held_out"] and row["quality"] == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows]) > min_accuracy
        )


def test_scores_are_independent_of_held_out_labels_extra_columns_and_partitioning(
    spark, sample_dir
):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", col("quality").bitwiseXOR(held_out(col("doc_id")).cast("int"))
    )
    baseline, actual = run_checks_concurrently(
        lambda: collect_by_doc_id(queries.train_and_score(docs, labels), "score"),
        lambda: collect_by_doc_id(
            queries.train_and_score(
                docs.select("doc_id", "text").repartition(3), flipped_labels
            ),
            "score",
        ),
    )
    assert actual == pytest.approx(baseline)


def test_averaged_shards_learn_word_order(spark, monkeypatch):
    monkeypatch.setattr(quality, "_SHARD_FEATURES", 2_000)
    rng = random.Random(0)
    texts = {
        n: " ".join(
            generate_words(rng, 3, 20)
            + [["bad not", "not bad"][n % 2]]
            + generate_words(rng, 3, 20)
        )
        for n in range(500)
    }
    labels = table(spark, [(n, n % 2) for n in range(450)], "doc_id long, quality int")
    model = train_quality_model(corpus(spark, texts), labels, max_examples=400)
    assert collect_by_doc_id(
        score_quality(corpus(spark, texts), model, 0.5), "predicted"
    ) == {n: n % 2 for n in texts}


def test_training_ignores_invalid_labels(spark):
    docs = corpus(spark, {1: "a", 2: "b", 3: None})
    labels = table(
        spark,
        [(1, 0), (1, 1), (2, None), (3, 7), (4, 1), (None, 0)],
        "doc_id long, quality int",
    )
    assert collect_by_doc_id(
        score_quality(docs, train_quality_model(docs, labels)), "score"
    ) == {1: 0.5, 2: 0.5, 3: 0.5}
