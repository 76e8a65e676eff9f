"""Test every operator and pipeline stage on nulls, duplicate rows, long texts, column name collisions and empty input."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from shelftide.llm import queries
from shelftide.llm.corpus import SCHEMAS, documents, read_table
from tests.compare import collect_rows
from tests.llm.corpora import collect_by_doc_id, generate_words, table

LONG_TEXT = "\n".join(
    " ".join(generate_words(random.Random(line), 5_000, 10**7)) for line in range(30)
)
SHORT_TEXT = " ".join(generate_words(random.Random(-99), 80, 10**7))
ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, f"{LONG_TEXT} ann@example.org", "en", "a", 1),
    (4, f"{LONG_TEXT} ann@example.org", "en", None, 1),
    *[(5, SHORT_TEXT, "en", "b", 2)] * 3,
    (6, "first version", "en", "b", 3),
    (6, "second version", "de", "b", 3),
    (6, None, "fr", "b", 3),
    (None, SHORT_TEXT, "en", "b", 2),
]
INTERNAL_COLUMN_NAMES = (
    "row spans start end count key keys slot bucket block size weight label draw kept score edit base copies "
    "removed_lines position epoch line symbol range first signature n_words hit"
).split()

# For each report, the column to check and its expected values for documents 1 to 6.
REPORTS = {
    "repeated_bytes": ("n_spans", [0, 0, 1, 1, 0, 0]),
    "near_copies": ("component_id", [1, 2, 3, 3, 5, 6]),
    "quality_scores": ("predicted", [1] * 6),
    "exact_copies": ("group_size", [2, 2, 2, 2, 1, 1]),
    "repeated_passages": ("n_removed", [0, 0, 0, 150_001, 0, 0]),
    "source_mix": ("size", [0, 0, 150_001, 150_001, 80, 2]),
    "repeated_lines": ("n_removed", [0, 0, 0, 30, 0, 0]),
    "benchmark_leaks": ("n_hit", [0, 0, 0, 0, 0, 2]),
    "personal_data": ("n_email", [0, 0, 1, 1, 0, 0]),
    "token_round_trip": (
        "n_spanned",
        [0, 0, *[len(LONG_TEXT.encode()) + 16] * 2, len(SHORT_TEXT.encode()), 14],
    ),
}
KEPT_BY_STAGE = {
    "quality": [1, 2, 3, 4, 5, 6],
    "line_dedup": [1, 2, 3, 5, 6],
    "near_dedup": [1, 2, 3, 5, 6],
    "decontamination": [1, 2, 3, 4, 5],
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write one directory of edge-case tables and one of empty tables. The email address in the data is synthetic."""
    extra_columns = {name: lit(name) for name in INTERNAL_COLUMN_NAMES} | {
        "dotted.name": create_map(lit(1), lit(2))
    }
    benchmark_items = [(1, "Second version"), (2, "first version")]
    tables = {
        "documents": ROWS,
        "labels": [(5, 1, None), (5, 1, 0)],
        "benchmark": benchmark_items,
    }
    paths = {kind: str(tmp_path_factory.mktemp(kind)) for kind in ("odd", "empty")}
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).withColumns(extra_columns).write.parquet(
            f"{paths['odd']}/{name}.parquet"
        )
        table(spark, [], SCHEMAS[name]).write.parquet(
            f"{paths['empty']}/{name}.parquet"
        )
    return paths


def check_report(spark, folders, name, kind):
    column, expected = REPORTS[name]
    assert collect_by_doc_id(
        getattr(queries, name)(spark, folders[kind]), column
    ) == dict(enumerate(expected * (kind == "odd"), 1))


def check_stage(spark, folders, name, kind):
    docs = read_table(spark, folders[kind], "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folders[kind])
    input_by_id = {row["doc_id"]: row for row in collect_rows(documents(docs))}
    rows = collect_rows(result)
    if name == "mixing":
        assert sorted(row["position"] for row in rows) == list(
            range(1, len(rows) + 1)
        ) and bool(rows) == bool(input_by_id)
        assert all(
            row | {"position": "position", "epoch": "epoch"}
            == input_by_id[row["doc_id"]]
            for row in rows
        )
    else:
        assert result.dtypes == docs.dtypes
        assert sorted(rows, key=lambda row: row["doc_id"]) == [
            input_by_id[doc_id] for doc_id in KEPT_BY_STAGE[name] if input_by_id
        ]


def test_documents_are_deduplicated_by_id(spark, folders):
    langs = collect_by_doc_id(
        documents(read_table(spark, folders["odd"], "documents")), "lang"
    )
    assert langs == {1: None, 2: "en", 3: "en", 4: "en", 5: "en", 6: "de"}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_report_handles_edge_cases(spark, folders, side_by_side, request, name, kind):
    side_by_side(request.node, partial(check_report, spark, folders))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_pipeline_stage_handles_edge_cases(
    spark, folders, side_by_side, request, name, kind
):
    side_by_side(request.node, partial(check_stage, spark, folders))
