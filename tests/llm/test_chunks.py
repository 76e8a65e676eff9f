import re
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftide.llm.chunks import map_groups
from shelftide.llm.scratch import materialize, scratch
from shelftide.llm.words import split_words

BYTE_FRAGMENTS = [b" ", b"\v", b"\0", b"a", "é".encode(), b"abcdefgh", b"x" * 63]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join)))
def test_split_words_matches_bytes_split_without_hash_collisions(texts):
    words = split_words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_map_groups_does_not_split_groups_across_chunks(spark):
    def count_by_key(chunk):
        yield dict(
            zip(("key", "n"), np.unique(chunk["key"].to_numpy(), return_counts=True))
        )

    df = spark.range(3_000).selectExpr("bigint(sqrt(id)) AS key")
    counts_df = map_groups(df, "key", count_by_key, "key long, n long", chunk_bytes=100)
    assert sorted(counts_df.collect()) == sorted(df.groupBy("key").count().collect())


def test_scratch_deletes_staged_tables_and_keeps_materialized_results(spark):
    original_conf = spark.conf.getAll
    with scratch(spark) as stage:
        staged_df = stage(spark.range(5))
        result_df = materialize(staged_df)
        files = [Path(urlsplit(file).path) for file in staged_df.inputFiles()]
        assert all(
            file.exists() and re.search("/scratch-[0-9a-f]{32}/", str(file))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert result_df.count() == 5 and spark.conf.getAll == original_conf
