import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from shelftide.llm import queries
from shelftide.llm.mixing import mix_sources
from tests.compare import assert_same_frames, collect_rows
from tests.llm.corpora import run_checks_concurrently, table


def reference_mixture_targets(sizes, weights, word_budget, max_epochs):
    """Allocate the word budget by weight, capping each source at max_epochs and redistributing the excess."""
    targets, remaining = {}, dict(weights)
    while capped_sources := [
        s
        for s in remaining
        if word_budget * remaining[s] / sum(remaining.values()) > max_epochs * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            word_budget -= targets[source]
            del remaining[source]
    return targets | {
        source: word_budget * weight / sum(remaining.values())
        for source, weight in remaining.items()
    }


def check_standard_report(rows):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    targets = reference_mixture_targets(sizes, weights, 1.5 * sizes.total(), 2)
    max_doc_size = max(row["size"] for row in rows)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size for source in sizes
    )
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < max_doc_size


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["B", "a", "b", "", "Ａ", "😀", None], [1, 12, 3, 2, 3, 3, 3], k=900
    )
    rows = [
        (doc_id, source, "w " * rng.randint(0, 20))
        for doc_id, source in enumerate(sources)
    ]
    return table(
        spark,
        [*rows, (-1, "a", None), (-2, "wordless", " ")],
        "doc_id long, source string, text string",
    )


def test_sources_reach_redistributed_targets_regardless_of_partitioning(docs):
    mix, repartitioned_mix = run_checks_concurrently(
        lambda: queries.standard_mix(docs),
        lambda: queries.standard_mix(docs.repartition(5)),
    )
    check_standard_report(collect_rows(mix.per_document()))
    assert_same_frames(mix.order, repartitioned_mix.order)


def test_every_prefix_of_order_respects_source_weights(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(900).selectExpr(
        "id AS doc_id",
        "nullif(string(id % 3), '0') AS source",
        "repeat('w ', int(id % 7)) AS text",
    )
    weight_rows = [("1", 3.0), ("1", 2.0), (None, 1.0), ("2", None), ("absent", 9.0)]
    weights_df = table(session, weight_rows, "source string, weight double")
    order = sorted(
        collect_rows(mix_sources(docs_df, weights_df, budget=0.8, max_epochs=2).order),
        key=lambda row: row["position"],
    )
    assert [row["position"] for row in order] == list(range(1, len(order) + 1))
    sampled_words = Counter()
    for row in order:
        sampled_words[row["doc_id"] % 3] += row["size"]
        assert (
            row["finish"]
            == sampled_words[row["doc_id"] % 3] / [1, 3][row["doc_id"] % 3]
        )
        assert abs(sampled_words[1] / 3 - sampled_words[0]) <= 6
    epochs = [row["epoch"] for row in order if row["doc_id"] % 3 == 1]
    assert epochs == sorted(epochs) and epochs.count(1) == 300


def test_report_meets_targets_on_sample_data(spark, sample_dir):
    check_standard_report(collect_rows(queries.source_mix(spark, sample_dir)))


def test_order_matches_reference_weighted_fair_queue(docs):
    doc_epochs = docs.selectExpr("*", "explode(array(1, 2)) AS epoch").selectExpr(
        "*", "xxhash64(doc_id, epoch, 0) AS draw"
    )
    doc_epochs, queued_words, schedule = (
        sorted(doc_epochs.collect(), key=lambda row: (row.epoch, row.draw)),
        Counter(),
        [],
    )
    sources = sorted(
        {row.source for row in doc_epochs},
        key=lambda source: (source is None, source or ""),
    )
    weights = dict(zip(sources, cycle([5, 2, 1])))
    for arrival_index, row in enumerate(doc_epochs):
        queued_words[row.source] += (size := len((row.text or "").split()))
        schedule.append(
            (
                queued_words[row.source] / weights[row.source],
                arrival_index,
                row.doc_id,
                row.epoch,
                size,
            )
        )
    schedule.sort()
    cumulative_words = accumulate(size for *_, size in schedule)
    expected = [
        entry[2:]
        for entry, total in zip(schedule, cumulative_words)
        if total <= 1.5 * queued_words.total() / 2
    ]
    assert (
        queries.standard_mix(docs)
        .order.orderBy("position")
        .select("doc_id", "epoch", "size")
        .collect()
        == expected
    )
