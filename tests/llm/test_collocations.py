import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelftide.llm import phrase_counts, queries, statements
from shelftide.llm.collocations import mine_collocations, rank_collocations
from shelftide.llm.phrase_counts import fingerprints, find_frequent_phrases
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, table

DOCUMENT_SCHEMA = "doc_id long, lang string, text string"


def generate_documents(seed):
    rng = random.Random(seed)
    fragments = [
        *"abcdÉé",
        "A",
        "New York",
        "new\tyork  City",
        "x" * 70,
        "x" * 69 + "y",
        "a\x1cb",
    ]
    fragments += [f"w{n}" for n in range(30)]
    separators = [" "] * 12 + [". ", ",", " ; ", "\n", "\r\n", "\v", "\t ", "!?:"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(90))
        )
        for _ in range(150)
    ]
    languages = ["en", "en", "en", "de", "", None, "und"]
    return [
        (doc_id, rng.choice(languages), text)
        for doc_id, text in enumerate(texts + texts[:5] * 4 + EDGE_CASE_TEXTS)
    ]


def reference_counts(rows, max_words):
    counts = Counter()
    for _, lang, text in rows:
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", clause)
            for start in range(len(words)):
                for end in range(start + 1, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, *words[start:end]] += 1
    return counts


def reference_collocations(rows, min_count, max_words):
    counts = reference_counts(rows, max_words)
    totals = Counter()
    collocations = []
    for (lang, _), count in reference_counts(rows, 1).items():
        totals[lang] += count
    candidates = [
        (lang, " ".join(words), count)
        for (lang, *words), count in counts.items()
        if words[1:] and count >= min_count
    ]
    for lang, phrase, count in candidates:
        others = [
            (text, other_count)
            for other_lang, text, other_count in candidates
            if other_lang == lang and text != phrase
        ]
        superphrase_counts = [
            other_count for text, other_count in others if f" {phrase} " in f" {text} "
        ]
        if 2 * max(superphrase_counts, default=0) < count:
            words = phrase.split(" ")
            split_counts = [
                (counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda split: 10**6 * count * count // (split[0] * split[1]),
            )
            collocations.append(
                (
                    lang,
                    phrase,
                    count,
                    left,
                    right,
                    totals[lang],
                    10**6 * count * count // (left * right),
                )
            )
    collocations.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    languages = [row[0] for row in collocations]
    return [
        (row[0], position - languages.index(row[0]) + 1, *row[1:])
        for position, row in enumerate(collocations)
    ]


def check_collocations(spark, min_count, max_words, bounds):
    rows = generate_documents(max_words)
    phrases_df = find_frequent_phrases(
        table(spark, rows, DOCUMENT_SCHEMA), min_count, max_words, *bounds
    )
    expected = reference_collocations(rows, min_count, max_words)
    assert sorted(map(tuple, rank_collocations(phrases_df).collect())) == expected != []


@pytest.mark.parametrize(
    ("min_count", "max_words", "bounds"),
    [(10, 3, ()), (3, 4, (300, 20)), (1, 2, (40, 10**6))],
)
def test_collocations_match_reference(
    spark, side_by_side, request, min_count, max_words, bounds
):
    side_by_side(request.node, partial(check_collocations, spark))


def test_fingerprint_collisions_do_not_affect_counts(spark, monkeypatch):
    def three_bit_fingerprints(*args, original=fingerprints):
        return (
            phrase_hashes & np.uint64(1 << 63 | 3) for phrase_hashes in original(*args)
        )

    monkeypatch.setattr(phrase_counts, "fingerprints", three_bit_fingerprints)
    rows = generate_documents(0)
    phrases = find_frequent_phrases(
        table(spark, rows, DOCUMENT_SCHEMA), 4, 3, block_bytes=2_000, bucket_entries=100
    ).collect()
    expected = {
        key: count for key, count in reference_counts(rows, 3).items() if count >= 4
    }
    assert {
        (row.lang, *row.phrase.split(" ")): row["count"] for row in phrases
    } == expected


def test_fingerprint_depends_only_on_word_sequence():
    words = np.random.default_rng(0).integers(0, 6, 500)
    word_hashes = np.random.default_rng(1).integers(0, 1 << 64, 6, np.uint64)[words]
    for width, phrase_hashes in enumerate(fingerprints(word_hashes, 4, seed=7), 1):
        phrases = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        assert (
            len(set(zip(phrases, phrase_hashes, strict=True)))
            == len(set(phrases))
            == len(set(phrase_hashes))
        )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 10**15
    counts = dict.fromkeys(["b", "a b", "y", "x y", "y z", "x y z"], large_count)
    counts |= {"a": large_count + 1, "x": large_count + 1, "z": large_count + 2}
    rows = [
        ("en", phrase, phrase.count(" ") + 1, count, 9 * large_count)
        for phrase, count in counts.items()
    ]
    ranked_df = rank_collocations(
        table(spark, rows, "lang string, phrase string, words int, count long, n long")
    )
    assert sorted(
        map(tuple, ranked_df.select("rank", "phrase", "l", "r", "score").collect())
    ) == [
        (1, "a b", large_count + 1, large_count, 999_999),
        (2, "x y z", large_count + 1, large_count, 999_999),
    ]


def test_handles_duplicate_rows_long_texts_conflicting_columns_and_empty_input(spark):
    rows = [*[(1, None, "to be. " * 9)] * 2, (None, None, "to be. " * 20)]
    rows += [(2, "en", "la " * 2_000_000), (3, None, None)]
    conflicting_columns = {
        name: lit(name)
        for name in ["phrase", "count", "words", "block", "n", "a", "rank", "score"]
    }
    collocations_df = mine_collocations(
        table(spark, rows, DOCUMENT_SCHEMA).withColumns(conflicting_columns)
    )
    assert collocations_df.select("lang", "phrase", "a", "n").collect() == [
        ("en", "la la la", 1_999_998, 2_000_000)
    ]
    assert mine_collocations(table(spark, [], DOCUMENT_SCHEMA)).isEmpty()


def test_report_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.top_collocations(spark, sample_dir),
        statements.TOP_COLLOCATIONS_SQL,
        sample_dir,
    )
