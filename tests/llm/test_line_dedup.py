import random
from functools import partial
from os.path import commonprefix

import corpus_pipeline
from shelftide.llm import queries
from shelftide.llm.line_dedup import remove_repeated_lines
from shelftide.llm.prefix_doubling import with_lcp, build_suffix_array
from shelftide.llm.scratch import scratch
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_checks_concurrently,
    collect_by_doc_id,
    corpus,
    assign_random_ids,
    generate_overlapping_docs,
    load_sample_texts,
    table,
)


def brute_force(texts, min_lines, min_chars):
    seen_suffixes, results = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        nonblank_lines = [
            (line_no, trimmed)
            for line_no, line in enumerate(lines)
            if (trimmed := line.strip(" \t\v\f\r"))
        ]
        removed_lines = set()
        for start, (line_no, line) in enumerate(nonblank_lines):
            suffix = [line for _, line in nonblank_lines[start:]]
            longest_match = max(
                (
                    commonprefix([suffix, other])
                    for other in seen_suffixes.get(line, [])
                ),
                key=len,
                default=[],
            )
            if (
                longest_match
                and len(longest_match) >= min_lines
                and sum(map(len, longest_match)) >= min_chars
            ):
                removed_lines.update(
                    range(
                        line_no, nonblank_lines[start + len(longest_match) - 1][0] + 1
                    )
                )
            seen_suffixes.setdefault(line, []).append(suffix)
        results[doc_id] = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
    return results


def check(spark, seed, vocab_size, min_lines, min_chars, **options):
    rng = random.Random(seed)
    texts = [
        rng.choice(["\n", "\r\n", "\n \n"]).join(lines[:14])
        for lines in generate_overlapping_docs(seed, 60, 9, vocab_size)
    ]
    texts = assign_random_ids(texts + EDGE_CASE_TEXTS * 2, seed)
    deduplicated_df = remove_repeated_lines(
        corpus(spark, texts), min_lines, min_chars, **options
    )
    assert collect_by_doc_id(deduplicated_df, "text") == brute_force(
        texts, min_lines, min_chars
    )


def check_suffix_array(spark):
    rng = random.Random(0)
    sequences = [
        rng.choices([0, 3, 1 << 40], k=rng.randint(1, 7)) for _ in range(40)
    ] + [[3] * 12]
    rows = [
        (sequence_id, sequence_id, 5, symbols)
        for sequence_id, symbols in enumerate(sequences)
    ]
    with scratch(spark) as stage:
        df = table(
            spark, rows, "sequence long, doc_id long, start int, symbols array<long>"
        )
        suffix_array = sorted(
            collect_rows(with_lcp(build_suffix_array(df, stage), stage)),
            key=lambda row: row["rank"],
        )
    suffixes = [sequences[row["doc_id"]][row["position"] - 5 :] for row in suffix_array]
    assert [row["rank"] for row in suffix_array] == list(
        range(sum(map(len, sequences)))
    )
    assert suffixes == sorted(suffixes)
    assert [row["lcp"] for row in suffix_array] == [
        len(commonprefix(pair)) for pair in zip(suffixes, [[], *suffixes])
    ]


def test_matches_brute_force_including_intervals_spanning_tasks(spark):
    run_checks_concurrently(
        partial(check, spark, 1, 3, 4, 0, task_rows=7),
        partial(check, spark, 2, 5_000, 1, 12),
        partial(check, spark, 3, 8, 2, 9),
        partial(check_suffix_array, spark),
    )


def test_min_chars_removes_duplicate_block_but_keeps_isolated_lines(spark):
    menu = ["Home", "Products and services", "About the company", "Contact", "Jobs"]
    texts = {
        1: "\n".join([*menu, "First."]),
        2: "\n".join(["Second.", "", *menu, "", "End."]),
        3: "Jobs\nHome\nThird.",
    }
    assert collect_by_doc_id(
        remove_repeated_lines(corpus(spark, texts), min_chars=50),
        "text",
        "removed_lines",
    ) == {
        1: (texts[1], []),
        2: ("Second.\n\n\nEnd.", [{"start": 2, "end": 7}]),
        3: (texts[3], []),
    }


def test_keeps_only_first_occurrence_of_short_line_regardless_of_frequency(
    spark, tmp_path
):
    footer = "A footer made up for the test."
    bodies = {doc_id: f"Page {doc_id}." for doc_id in range(300)}
    texts = {doc_id: f"{text}\n{footer}" for doc_id, text in bodies.items()} | {
        300: "a\n}",
        301: "b\n}",
        302: footer,
    }
    expected = bodies | {0: texts[0], 300: "a\n}", 301: "b"}
    data_dir = str(tmp_path)
    corpus(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    report_texts, pipeline_texts = run_checks_concurrently(
        lambda: collect_by_doc_id(queries.repeated_lines(spark, data_dir), "text"),
        lambda: collect_by_doc_id(
            corpus_pipeline.drop_repeated_lines(spark, corpus(spark, texts), data_dir),
            "text",
        ),
    )
    assert report_texts == expected | {302: ""}
    assert pipeline_texts == expected


def test_report_matches_brute_force(spark, sample_dir):
    assert collect_by_doc_id(
        queries.repeated_lines(spark, sample_dir), "text"
    ) == brute_force(load_sample_texts(sample_dir), 1, 0)
