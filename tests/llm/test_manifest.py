import hashlib
import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from shelftide.llm import queries
from shelftide.llm.manifest import TOP_TREE_ID, Manifest, folded
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, table

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def nulls_first_key(value):
    return (
        (False, 0)
        if value is None
        else (True, value.encode() if isinstance(value, str) else value)
    )


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root of the nodes and the inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = reference_merkle_tree(
        [sha256_hex(*group) for group in groups], fanout
    )
    return root, [
        [
            {
                "before": "".join(group[:position]),
                "after": "".join(group[position + 1 :]),
            },
            *parent_proof,
        ]
        for group, parent_proof in zip(groups, parent_proofs)
        for position in range(len(group))
    ]


def reference_manifest(rows, fanout=16):
    """Return the Merkle root and each row's doc_id, leaf, subroot and proof, in leaf order."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            nulls_first_key(row[1]),
            nulls_first_key(row[0]),
            leaf_of(row),
        ),
    ):
        rows_by_source[row[1]].append(row)
    trees = [
        reference_merkle_tree(list(map(leaf_of, source_rows)), fanout)
        for source_rows in rows_by_source.values()
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return root, [
        {
            "doc_id": row[0],
            "leaf": leaf_of(row),
            "subroot": subroot,
            "proof": leaf_proof + subroot_proof,
        }
        for source_rows, (subroot, leaf_proofs), subroot_proof in zip(
            rows_by_source.values(), trees, subroot_proofs
        )
        for row, leaf_proof in zip(source_rows, leaf_proofs)
    ]


def generate_documents(counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    ids = random.Random(0).sample(range(-50, 10 * len(sources)), len(sources))
    return [
        (doc_id, source, "en", doc_id % 7, f"Text {doc_id}")
        for doc_id, source in zip(ids, sources)
    ]


EDGE_CASE_ROWS = [
    *generate_documents({None: 3, "": 1, "Z": 9, "a": 10, "￿": 2, "😀": 1, "hot": 82}),
    *[
        (doc_id, "odd", None, None, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000], 5_000)
    ],
    *[(7_000, "odd", "en", 1, "same")] * 5,
    *[(7_000, "odd", "en", 1, "other"), (None, "odd", "en", 1, "no id"), (None,) * 5],
]
CASES = {
    "odd rows": (EDGE_CASE_ROWS, 3, 7),
    "one row": (generate_documents({"a": 1}), 16, 4096),
    "one source": (generate_documents({"a": 257}), 16, 100),
    "lone leaves": (generate_documents(dict.fromkeys(map(str, range(33)), 1)), 2, 4096),
}


def check_proofs(spark, case):
    rows, fanout, batch_leaves = CASES[case]
    conflicting_columns = {
        name: lit(name)
        for name in [
            "leaf",
            "tree",
            "index",
            "position",
            "width",
            "row",
            "copy",
            "name",
        ]
    }
    manifest = Manifest.build(
        table(spark, rows, DOCUMENT_SCHEMA).withColumns(conflicting_columns),
        fanout=fanout,
    )
    root, expected = reference_manifest(rows, fanout)
    assert manifest.root == root
    for step in (1, 5):
        proofs_df = manifest.prove(
            manifest.leaves.filter(col("position") % step == 0), batch_leaves
        )
        actual = collect_rows(
            proofs_df.select(*expected[0], folded("leaf", "proof").alias("root"))
        )
        assert_same_rows(actual, [row | {"root": root} for row in expected[::step]])


@pytest.mark.parametrize("case", CASES)
def test_proofs_match_reference_merkle_tree(spark, side_by_side, request, case):
    side_by_side(request.node, partial(check_proofs, spark))


def test_multiproof_omits_nodes_derivable_from_its_leaves(spark, tmp_path):
    Manifest.build(
        table(spark, generate_documents({"a": 8, "b": 2}), DOCUMENT_SCHEMA),
        str(tmp_path / "manifest"),
        fanout=2,
    )
    manifest = Manifest.open(spark, str(tmp_path / "manifest"))

    def collect_proof_nodes(*positions):
        nodes_df = manifest.multiproofs(
            manifest.leaves.filter(col("position").isin(*positions))
        )
        return sorted(map(tuple, nodes_df.select("tree", "level", "index").collect()))

    assert collect_proof_nodes(0, 1, 2) == [(TOP_TREE_ID, 0, 1), (0, 0, 3), (0, 2, 1)]
    assert collect_proof_nodes(0, 7, 8) == [
        (0, 0, 1),
        (0, 0, 6),
        (0, 1, 1),
        (0, 1, 2),
        (1, 0, 1),
    ]
    assert collect_proof_nodes(*range(10)) == []


def test_audit_reports_changed_missing_and_added_rows(spark):
    rows = [(doc_id, "web", "en", 2, f"T{doc_id}") for doc_id in range(40)] + [
        (40, "web", "", 0, "")
    ]
    # Deliberately corrupt the copy: change a text and a source, replace an empty string with null, and add a row.
    corrupted_rows = [
        (0, "web", "en", 2, "t0"),
        (1, "news", "en", 2, "T1"),
        (40, "web", None, 0, ""),
    ]
    corrupted_rows.append((99, "web", "en", 0, ""))
    report_df = queries.audit_manifest(
        table(spark, rows, DOCUMENT_SCHEMA),
        table(spark, rows[3:40] + corrupted_rows, DOCUMENT_SCHEMA),
    )
    results = collect_by_doc_id(report_df, "verified", "leaf", "folded_root")
    assert len(results) == 42
    failed = {
        doc_id: (bool(leaf), bool(root))
        for doc_id, (verified, leaf, root) in results.items()
        if not verified
    }
    assert failed == {
        0: (True, True),
        1: (True, True),
        2: (True, False),
        40: (True, True),
        99: (False, False),
    }


def test_empty_manifest_has_no_root(spark):
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    manifest = Manifest.build(empty_df)
    assert manifest.root is None and manifest.audit(empty_df).isEmpty()
