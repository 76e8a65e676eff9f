import random
from functools import partial

from pyspark.sql.functions import col, lit

from shelftide.llm import queries, substring_dedup
from shelftide.llm.corpus import select_text_bytes
from shelftide.llm.statements import REPEATED_PASSAGES_SQL
from shelftide.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_checks_concurrently,
    collect_by_doc_id,
    corpus,
    assign_random_ids,
    generate_overlapping_docs,
    generate_words,
)


def brute_force(texts, length):
    """Return the removed word positions and the remaining words for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = tuple((text or "").encode().split())
        windows = [words[pos : pos + length] for pos in range(len(words) - length + 1)]
        removed = {
            pos + offset
            for pos, window in enumerate(windows)
            if window in seen
            for offset in range(length)
        }
        results[doc_id] = removed, [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        seen.update(windows)
    return results


def check(spark, texts, length, **options):
    actual = collect_by_doc_id(
        remove_repeated_passages(corpus(spark, texts), length, **options),
        "removed",
        "text",
    )
    assert {
        doc_id: (
            {pos for span in spans for pos in range(*span.values())},
            text.encode().split(),
        )
        for doc_id, (spans, text) in actual.items()
    } == brute_force(texts, length)


def generate_overlapping_texts(seed, max_length, vocab_size):
    rng = random.Random(seed)
    texts = [
        rng.choice([" ", "\n", " \t\v"]).join(words)
        for words in generate_overlapping_docs(seed, 60, max_length, vocab_size)
    ]
    return assign_random_ids(texts + EDGE_CASE_TEXTS * 2, seed)


def test_matches_brute_force_including_when_block_hits_exceed_task_limit(spark):
    run_checks_concurrently(
        partial(check, spark, generate_overlapping_texts(1, 160, 5_000), 50),
        partial(
            check,
            spark,
            generate_overlapping_texts(2, 160, 5_000),
            50,
            task_bytes=3_000,
        ),
        partial(
            check, spark, generate_overlapping_texts(3, 30, 2), 9, task_bytes=3_000
        ),
        partial(check, spark, generate_overlapping_texts(4, 12, 6), 4),
    )


def test_splitting_shards_does_not_change_output(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_overloaded", lambda *_: {0: 5})
    check(spark, generate_overlapping_texts(5, 160, 5_000), 50)


def test_detects_shard_skew_from_frequent_passage(spark):
    docs = spark.range(2_000).select(
        col("id").alias("doc_id"), lit("again " * 100).alias("text")
    )
    assert (
        len(substring_dedup._overloaded(select_text_bytes(docs), 50, 16, 100_000)) == 1
    )


def test_removes_50_word_but_not_49_word_duplicates_at_every_alignment(spark):
    words = generate_words(random.Random(0), 60_000, 10**7)
    texts = {0: " ".join(words)}
    for shift in range(26):
        start = 2_000 * shift + shift
        texts[100 + shift] = (
            f"Dear\treader,\n{' '.join(words[start : start + 50])} and\n so on"
        )
        texts[200 + shift] = " ".join(words[start + 1_000 : start + 1_049])
    expected = texts | dict.fromkeys(range(100, 126), "Dear\treader,\nand\n so on")
    assert (
        collect_by_doc_id(remove_repeated_passages(corpus(spark, texts)), "text")
        == expected
    )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir), REPEATED_PASSAGES_SQL, sample_dir
    )
