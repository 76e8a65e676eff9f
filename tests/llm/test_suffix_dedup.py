import hashlib
import random
from bisect import bisect_left
from collections import Counter
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftide.llm import queries
from shelftide.llm.suffix_dedup import remove_repeated_bytes
from shelftide.llm.suffix_sort import rank_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_checks_concurrently,
    collect_by_doc_id,
    corpus,
    assign_random_ids,
    generate_overlapping_docs,
    generate_words,
    load_sample_texts,
)


def brute_force(texts, length):
    """Return the removed spans and the remaining bytes for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[pos : pos + length]
        for data in encoded.values()
        for pos in range(len(data) - length + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        is_removed = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                is_removed[pos : pos + length] = True
        spans = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = [
            {"start": start, "end": end} for start, end in spans
        ], np.frombuffer(data, np.uint8)[~is_removed].tobytes()
    return results


def check(spark, texts, length, **options):
    result = remove_repeated_bytes(corpus(spark, texts), length, **options)
    assert collect_by_doc_id(result, "removed", "kept") == brute_force(texts, length)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"a" * 40, b"\x80"]),
        min_size=1,
        max_size=30,
    ),
    st.integers(1, 70),
    st.sampled_from([0, 8, 24]),
    st.integers(1, 3),
)
def test_deep_shallow_sort_ranks_match_naive_sort(
    fragments, depth, shallow_depth, n_buckets
):
    data = b"".join(fragments) + b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % n_buckets, data[start : start + depth]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = rank_suffixes(data, starts, starts % n_buckets, depth, shallow_depth)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def test_matches_brute_force_including_when_oversized_buckets_are_split(spark):
    def make_texts(seed, max_length, vocab_size):
        return assign_random_ids(
            [
                *map(
                    " ".join,
                    generate_overlapping_docs(seed, 50, max_length, vocab_size),
                ),
                *EDGE_CASE_TEXTS,
            ],
            seed,
        )

    run_checks_concurrently(
        partial(check, spark, make_texts(1, 150, 5_000), 400),
        partial(check, spark, make_texts(2, 150, 5_000), 400, max_bucket_suffixes=12),
        partial(check, spark, make_texts(3, 30, 2), 30, max_bucket_suffixes=40),
        partial(check, spark, make_texts(4, 10, 50), 8),
    )


def test_duplicates_require_400_bytes_and_do_not_span_document_boundaries(spark):
    short, exact, halved, long = (
        " ".join(generate_words(random.Random(seed), 40_000)).replace("é", "e")
        for seed in range(4)
    )
    texts = {
        1: f"<{short[:399]}>",
        2: f"[{short[:399]}]",
        3: f"<{exact[:400]}>",
        4: f"[{exact[:400]}]",
        5: halved[:300],
        6: halved[300:600],
        7: halved[:600],
        8: "z" * 400,
        9: "y" * 401,
        10: f"{long}|{long[32_500:33_100]}",
    }
    removed = collect_by_doc_id(remove_repeated_bytes(corpus(spark, texts)), "removed")
    assert {
        doc_id: [tuple(span.values()) for span in spans]
        for doc_id, spans in removed.items()
        if spans
    } == {
        3: [(1, 401)],
        4: [(1, 401)],
        9: [(0, 401)],
        10: [(32_500, 33_100), (len(long) + 1, len(long) + 601)],
    }


def test_removes_spans_without_python_udf_even_mid_character(spark):
    # Synthetic texts. The Thai letters differ only in their last byte, so the duplicate spans end mid-character.
    texts = {
        1: "a shared passage ก",
        2: "a shared passage ข",
        3: "".join(f"{chr(0x4E00 + 65 * i)} between all letters " for i in range(300)),
        4: "z" * 40,
        5: "nothing to cut in here",
        6: None,
    }
    result = remove_repeated_bytes(corpus(spark, texts), 16)
    assert collect_by_doc_id(result, "removed", "kept") == brute_force(texts, 16)
    assert collect_by_doc_id(result, "kept")[1] == "ก".encode()[2:]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "MapInArrow" not in plan


def test_report_matches_brute_force_on_sample_data(spark, data_root):
    texts = load_sample_texts(data_root / "sf0.001")
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    report = queries.repeated_bytes(spark, str(data_root / "sf0.001"))
    assert collect_by_doc_id(
        report, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in brute_force(texts, 400).items()
    }


def test_rejects_min_length_below_8_bytes(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_bytes(corpus(spark, {}), 7)
