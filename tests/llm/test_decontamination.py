import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from shelftide.llm import queries
from shelftide.llm.decontamination import find_contamination
from shelftide.llm.positional_index import PHRASE_BLOCK_BYTES, PositionalIndex
from shelftide.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    assign_random_ids,
    generate_overlapping_docs,
    generate_words,
    load_sample_texts,
    table,
)
from tests.work import measured


def words_of(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(texts, phrases, slop):
    for doc_id, text in texts.items():
        words = words_of(text)
        for phrase_id, phrase in enumerate(map(words_of, phrases)):
            for start in (
                position for position, word in enumerate(words) if [word] == phrase[:1]
            ):
                window = enumerate(words[start : start + len(phrase) + slop], start + 1)
                ends = [
                    next((end for end, word in window if word == term), None)
                    for term in phrase
                ]
                if None not in ends:
                    yield doc_id, phrase_id, start, ends[-1]


@pytest.mark.parametrize(
    "block_bytes", [500, PHRASE_BLOCK_BYTES], ids=["routed", "broadcast"]
)
@pytest.mark.parametrize("slop", [0, 1, 3])
def test_search_matches_brute_force(spark, tmp_path, slop, block_bytes):
    rng = random.Random(slop)
    word_lists = generate_overlapping_docs(slop, 40, 25, 9)
    texts = assign_random_ids(
        [rng.choice([" ", ", ", "-\n"]).join(words) for words in word_lists]
        + EDGE_CASE_TEXTS
    )
    phrases = [
        " ".join(words[rng.randint(0, 3) :][: rng.randint(1, 7)])
        for words in word_lists
    ]
    phrases += [None, "...", "w0 unheard", "a a a", "é"]
    PositionalIndex.build(
        corpus(spark, texts), str(tmp_path / "index"), segment_bytes=1_500
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.search(
        table(spark, enumerate(phrases), "phrase_id long, text string"),
        slop,
        block_bytes,
    )
    assert index.segments.count() > 3
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        brute_force(texts, phrases, slop)
    )


def test_phrases_are_routed_only_to_candidate_segments(spark):
    rng = random.Random(0)
    # Each of the 200 segments contains most of the vocabulary, so single-term filters would prune almost none.
    word_lists = [generate_words(rng, 600, 400) for _ in range(200)]
    index = PositionalIndex.build(
        corpus(spark, dict(enumerate(map(" ".join, word_lists)))), segment_bytes=1
    )
    locations = [
        (doc_id, start) for doc_id in range(200) for start in range(0, 500, 10)
    ]
    phrases = [
        " ".join(word_lists[doc_id][start : start + 10]) for doc_id, start in locations
    ]
    phrases_df = table(spark, enumerate(phrases), "phrase_id long, text string")
    with measured(spark) as metrics:
        actual = sorted(
            map(tuple, index.search(phrases_df, block_bytes=2_000).collect())
        )
    assert actual == [
        (doc_id, phrase_id, start, start + 10)
        for phrase_id, (doc_id, start) in enumerate(locations)
    ]
    assert max(metrics.shuffled, metrics.written) < len(locations) * len(word_lists) / 3


def test_routed_search_on_empty_index_returns_no_matches(spark):
    phrases_df = table(
        spark,
        [(1, "some words"), (1, "some words"), (2, "?")],
        "phrase_id long, text string",
    )
    assert (
        PositionalIndex.build(corpus(spark, {1: None}))
        .search(phrases_df, block_bytes=1)
        .isEmpty()
    )


def test_contamination_handles_windows_short_items_and_edge_cases(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = {
        1: f"So: {item.upper().replace(' ', ', ')}!",
        2: "one two three four five six seven eight nine",
        3: "ten eleven. Short item, short item; nameless",
        4: item.replace("five", "five or so"),
        5: None,
    }
    items = [
        (9, item),
        (10, item),
        (10, "short item"),
        (10, "short item"),
        (None, "nameless"),
        (11, None),
        (12, "?"),
    ]
    index = PositionalIndex.build(corpus(spark, texts))
    benchmark_df = table(spark, items, "item_id long, text string")
    assert collect_by_doc_id(
        find_contamination(index, benchmark_df), "n_words", "hit", "item_ids"
    ) == {
        1: (12, [{"start": 1, "end": 12}], ["10", "9"]),
        2: (9, [], []),
        3: (7, [{"start": 2, "end": 7}], ["10"]),
        4: (13, [], []),
        5: (0, [], []),
    }
    assert collect_by_doc_id(find_contamination(index, benchmark_df, slop=2), "hit")[
        4
    ] == [{"start": 0, "end": 13}]
    assert not any(
        collect_by_doc_id(
            find_contamination(index, benchmark_df.limit(0)), "hit"
        ).values()
    )


def test_report_matches_brute_force(spark, sample_dir):
    item_ids_by_ngram, expected = {}, {}
    for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist():
        words = tuple(words_of(item["text"]))
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(
                str(item["item_id"])
            )
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in load_sample_texts(sample_dir).items():
        words, hit_positions, item_ids = tuple(words_of(text)), set(), set()
        for start, width in (
            (start, width)
            for width in widths
            for start in range(len(words) - width + 1)
        ):
            if matched_ids := item_ids_by_ngram.get(words[start : start + width]):
                hit_positions.update(range(start, start + width))
                item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected[doc_id] = (
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    report_df = queries.benchmark_leaks(spark, sample_dir)
    assert collect_by_doc_id(report_df, *report_df.columns[1:]) == expected


def test_report_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_leaks(spark, sample_dir),
        BENCHMARK_CONTAMINATION_SQL,
        sample_dir,
    )
