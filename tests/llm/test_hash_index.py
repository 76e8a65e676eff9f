import hashlib
import random
import re
from collections import Counter, defaultdict

from shelftide.llm import queries
from shelftide.llm.hash_index import HashIndex, find_exact_duplicates
from shelftide.llm.statements import EXACT_DUPLICATES_SQL
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    assign_random_ids,
)

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(rb"\s+", b" ", (text or "").encode())].append(doc_id)
    return {
        doc_id: (
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def generate_texts_with_duplicates(seed):
    rng = random.Random(seed)
    texts = [
        rng.choice([" ", "\t", " \r\n\v\f"]).join(["text", str(rng.randrange(150))])
        for _ in range(300)
    ]
    return assign_random_ids(
        [
            *texts,
            *["the same"] * 200,
            "the same ",
            "The same",
            "the same",
            *EDGE_CASE_TEXTS * 2,
        ],
        seed,
    )


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark):
    texts = generate_texts_with_duplicates(1)
    groups_df, index = find_exact_duplicates(
        corpus(spark, texts), key_bits=2, bucket_bytes=2_000
    )
    assert collect_by_doc_id(groups_df, *COLUMNS) == brute_force(texts)
    chains = defaultdict(list)
    for entry in collect_rows(index.entries):
        chains[entry["key"]].append(entry["chain"])
    assert len(chains) == 4 and all(
        sorted(positions) == list(range(1, len(positions) + 1))
        for positions in chains.values()
    )


def test_extending_index_doubles_directory_and_splits_only_overflowing_buckets(
    spark, tmp_path
):
    texts = generate_texts_with_duplicates(2)
    capacity = 2_300
    initial_texts = dict(list(texts.items())[:10])
    new_texts = dict(list(texts.items())[10:])
    _, initial_index = find_exact_duplicates(
        corpus(spark, initial_texts), str(tmp_path / "small"), bucket_bytes=capacity
    )
    groups_df, _ = find_exact_duplicates(
        corpus(spark, new_texts),
        str(tmp_path / "large"),
        initial_index,
        bucket_bytes=capacity,
    )
    expected = brute_force(texts)
    assert collect_by_doc_id(groups_df, *COLUMNS) == {
        doc_id: expected[doc_id] for doc_id in new_texts
    }

    index = HashIndex.open(spark, str(tmp_path / "large"))
    directory = {row["slot"]: row for row in collect_rows(index.directory)}
    assert initial_index.depth == 0 and sorted(directory) == list(
        range(1 << index.depth)
    )
    assert len({row["local_depth"] for row in directory.values()}) > 1
    bucket_loads = Counter()
    for entry in collect_rows(index.entries):
        assert (
            directory[entry["key"] >> (index.key_bits - index.depth)]["bucket"]
            == entry["bucket"]
        )
        bucket_loads[entry["bucket"]] += min(
            len(entry["text"].encode()) + 100, capacity / 8
        )
    assert max(bucket_loads.values()) <= capacity
    assert all(
        len(list((tmp_path / f"large/buckets/bucket={bucket}").glob("*.parquet"))) == 1
        for bucket in bucket_loads
    )

    group_sizes = collect_by_doc_id(
        index.look_up(corpus(spark, {1: "the\nsame", 2: "never seen"})), "group_size"
    )
    assert group_sizes == {1: 200, 2: None}


def test_report_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_copies(spark, sample_dir), EXACT_DUPLICATES_SQL, sample_dir
    )
