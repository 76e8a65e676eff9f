import random

import corpus_pipeline
from shelftide.llm import scratch
from shelftide.llm.corpus import SCHEMAS
from tests.compare import collect_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    apply_random_edits,
    generate_words,
    table,
)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    words = {doc_id: generate_words(rng, 120) for doc_id in range(40)}
    clean = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    footer = "This page was made up for the test, and so was its long footer."
    benchmark_item = " ".join(generate_words(rng, 12))
    low_quality = {
        doc_id: "!!! ".join(generate_words(rng, 60)).upper()
        for doc_id in range(100, 140)
    }
    # Two near-duplicates that no longer resemble the original once line deduplication removes the shared lines.
    lines = [" ".join(generate_words(rng, 30)) for _ in range(12)]
    clean[5] = "\n".join(lines)
    texts = {
        203: "\n".join(line + " more" * (i % 2) for i, line in enumerate(lines)),
        204: "\n".join([*lines, " ".join(generate_words(rng, 20))]),
        **clean,
        **low_quality,
        1: f"{clean[1]}\n{footer}",
        2: f"{clean[2]}\n{footer}",
        200: clean[3],
        201: " ".join(apply_random_edits(rng, words[4], 1) + ["more"]),
        202: f"{' '.join(generate_words(rng, 100))} {benchmark_item}",
    }
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        "labels": [
            (doc_id, int(doc_id in clean), 0)
            for doc_id in [*range(30), *range(100, 130)]
        ],
        "benchmark": [(0, benchmark_item)],
    }
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    output = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    assert {row["doc_id"]: row["text"] for row in output} == clean | {1: texts[1]}
    assert all(row["n_chars"] == len(row["text"]) for row in output)
    assert sorted(row["position"] for row in output) == list(
        range(1, len(output) + 1)
    ) and len(output) in (59, 60)


def test_near_dedup_merges_matches_from_before_and_after_line_dedup_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    body, note, other_body, new_body = (
        " ".join(generate_words(random.Random(seed), size))
        for seed, size in enumerate((200, 9, 200, 50))
    )
    raw_texts = {
        0: body,
        1: body,
        2: f"{body}\n{note}",
        3: f"{other_body}\n{note}",
        4: body,
        5: f"{body}\n",
        6: body,
    }
    corpus(spark, raw_texts).write.parquet(str(tmp_path / "documents.parquet"))
    # Document 0 was dropped upstream. Documents 4 to 7 aren't derived from their raw text by line removal, or have no words left.
    docs = corpus(
        spark, {1: body, 2: note, 3: note, 4: new_body, 5: "", 6: None, 7: other_body}
    )
    assert sorted(
        collect_by_doc_id(
            corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)), "text"
        )
    ) == [1, 4, 5, 6, 7]
