"""A Merkle manifest of a corpus: a root digest that commits to every row, with per-row inclusion proofs.

Each source has its own Merkle tree over its rows, and a top tree combines their roots (the subroots). Each level
is a single aggregation of the level below, so hashing is distributed across all tasks regardless of source size.

Adjacent leaves share most of their proof nodes, so proofs are generated as multiproofs (Octopus; Aumasson and
Endignoux, 2018). For each batch of leaves, the few nodes that can't be derived from the batch are fetched in a
single join, the internal nodes on its paths are hashed once, and the per-leaf proofs are then expanded locally.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    zeroifnull,
)

from shelftide.llm.arrays import runs
from shelftide.llm.chunks import Columns, map_groups
from shelftide.llm.corpus import unpack_rows
from shelftide.llm.scratch import Stage, materialize, materialize_for_join, scratch
from shelftide.operators.ranking import add_row_numbers
from shelftide.session import new_temp_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
BATCH_LEAVES = 4096

# Id of the tree whose leaves are the subroots. Per-source trees are numbered from 0.
TOP_TREE_ID = -1

# Node coordinates: tree id, level (0 at the leaves) and index within the level.
Node = tuple[int, int, int]
_NODE_KEY = ["tree", "level", "index"]

_PROOF_TYPE = "array<struct<before: string, after: string>>"
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_HEX_DIGITS = 64
_PROOF_BATCH_SIZE = 256


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    texts = [col(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its proof. Doesn't require access to the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """The stored Merkle trees. Each node is the SHA-256 of the hex-encoded digests of up to `fanout` children.

    `leaves` holds each row's `doc_id`, `source`, `leaf` digest, global `position`, `tree`, tree `width` and `index`
    within the tree. `nodes` holds the `digest` of all remaining nodes. `root` is None for an empty corpus.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    trees: int
    fanout: int
    fields: Sequence[str]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        fields: Sequence[str] = FIELDS,
        fanout: int = FANOUT,
    ) -> "Manifest":
        """Write the manifest of `docs` to the new directory `path`, by default a temporary path on shared storage.

        Sources are sorted by UTF-8 bytes and leaves by `doc_id`, then digest, with nulls first. A manifest must
        detect any change, so every row is a leaf, including duplicates and rows with a null id, and a null field
        differs from an empty one. Texts of any length are hashed in full. Columns outside `fields` are ignored.
        """
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        spark = docs.sparkSession
        path, level_ids = path or new_temp_path(spark, "manifest"), count()

        def write_level(level: DataFrame) -> DataFrame:
            return materialize(level, f"{path}/nodes/{next(level_ids)}")

        with scratch(spark) as stage:
            leaves = materialize(_index_leaves(docs, fields, stage), f"{path}/leaves")
        max_width, trees = leaves.agg(
            zeroifnull(F.max("width")), zeroifnull(F.max("tree") + 1)
        ).first()
        subroots = _build_tree_levels(_as_nodes(leaves), max_width, fanout, write_level)
        top_tree_cols = {
            "tree": lit(TOP_TREE_ID),
            "level": lit(0),
            "index": col("tree"),
            "width": lit(trees),
        }
        top_leaves = write_level(
            subroots.withColumns(
                {name: value.cast("long") for name, value in top_tree_cols.items()}
            )
        )
        root = _build_tree_levels(top_leaves, trees, fanout, write_level).agg(
            F.max("digest").alias("root")
        )
        settings = {
            "trees": lit(trees),
            "fanout": lit(fanout),
            "fields": lit(list(fields)),
        }
        materialize(root.withColumns(settings), f"{path}/head")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest. The header is written last, so a partially written manifest fails to open."""
        header = spark.read.parquet(f"{path}/head").first()
        nodes = spark.read.parquet(f"{path}/nodes", recursiveFileLookup=True)
        return cls(spark.read.parquet(f"{path}/leaves"), nodes, **header.asDict())

    def multiproofs(
        self, target_leaves: DataFrame, batch_leaves: int = BATCH_LEAVES
    ) -> DataFrame:
        """Return the minimal nodes needed to recompute the root per `batch` of `target_leaves` (rows of `leaves`)."""
        find_nodes = partial(
            _find_multiproof_nodes, trees=self.trees, fanout=self.fanout
        )
        leaf_positions = target_leaves.select(
            _batch_id(batch_leaves), "tree", "index", "width"
        )
        missing = map_groups(
            leaf_positions,
            "batch",
            find_nodes,
            "batch long, tree long, level long, index long",
        )
        return (
            _as_nodes(self.leaves)
            .unionByName(self.nodes)
            .join(missing, _NODE_KEY)
            .select("batch", *_NODE_KEY, "digest")
        )

    def prove(
        self, target_leaves: DataFrame, batch_leaves: int = BATCH_LEAVES
    ) -> DataFrame:
        """Add `subroot` and `proof` columns to any subset of `leaves`, which may include extra columns.

        A proof has one step per level: the concatenated digests of the siblings `before` and `after` the node.
        `batch_leaves` bounds per-task memory and doesn't affect the result.
        """
        row = struct("*").cast(target_leaves.schema.toNullable()).alias("row")
        leaf_rows = target_leaves.select(
            _batch_id(batch_leaves),
            "tree",
            "index",
            "width",
            col("leaf").alias("digest"),
            row,
        )
        proof_inputs = leaf_rows.unionByName(
            self.multiproofs(target_leaves, batch_leaves), allowMissingColumns=True
        )
        schema = f"{proof_inputs.select('row').schema.toDDL()}, subroot string, proof {_PROOF_TYPE}"
        proofs = map_groups(
            proof_inputs,
            "batch",
            partial(_expand_multiproofs, trees=self.trees, fanout=self.fanout),
            schema,
        )
        return unpack_rows(proofs, {name: col(name) for name in ("subroot", "proof")})

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus, returning each leaf with its proof, `folded_root` and `verified` flag.

        The root is recomputed from the identical row in `docs`, falling back to a row with the same `doc_id` that
        isn't in the manifest (the smallest digest breaks ties). If neither exists, `folded_root` is null. An id
        found only in `docs` produces a row with just its `doc_id`. In both cases `verified` is false.
        """
        actual_digests = materialize(
            docs.select("doc_id", leaf_digest(self.fields).alias("leaf")).distinct()
        )
        unmatched = actual_digests.join(self.leaves, "leaf", "left_anti")
        changed = materialize(
            unmatched.groupBy("doc_id").agg(F.min("leaf").alias("changed"))
        )
        intact = actual_digests.selectExpr("leaf", "leaf AS intact")
        proofs = self.prove(
            materialize(
                self.leaves.join(intact, "leaf", "left").join(changed, "doc_id", "left")
            )
        )
        root = folded(coalesce("intact", "changed"), "proof").alias("folded_root")
        added = changed.join(self.leaves, "doc_id", "left_anti").select("doc_id")
        rows = proofs.select("doc_id", "source", "leaf", "subroot", "proof", root)
        verified = isnotnull("folded_root") & col("folded_root").eqNullSafe(self.root)
        return rows.unionByName(added, allowMissingColumns=True).withColumn(
            "verified", verified
        )


def _index_leaves(docs: DataFrame, fields: Sequence[str], stage: Stage) -> DataFrame:
    """Hash and number the leaves, using range partitioning to avoid sorting a whole source in one task."""
    digest = leaf_digest(fields).alias("leaf")
    row_id = monotonically_increasing_id().alias("copy")
    hashed = stage(docs.select(col("source").cast("string"), "doc_id", digest, row_id))
    ordered = add_row_numbers(hashed, hashed.columns, {"position": []}).withColumn(
        "position", col("position") - 1
    )
    source_ranges = (
        ordered.groupBy("source")
        .agg(F.min("position"), F.count("*"))
        .toDF("name", "first", "width")
    )
    sources = materialize_for_join(
        add_row_numbers(source_ranges, ["first"], {"tree": []})
    )
    return ordered.join(sources, col("source").eqNullSafe(col("name"))).selectExpr(
        "doc_id",
        "source",
        "leaf",
        "position",
        "tree - 1 AS tree",
        "position - first AS index",
        "width",
    )


def _as_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr("tree", "0L AS level", "index", "width", "leaf AS digest")


def _batch_id(batch_leaves: int) -> Column:
    return expr(f"position div {batch_leaves} AS batch")


def _build_tree_levels(
    leaf_nodes: DataFrame, max_width: int, fanout: int, write_level: Stage
) -> DataFrame:
    """Build and write all levels above `leaf_nodes`, and return the root of each tree."""
    levels = [leaf_nodes]
    parent_exprs = [
        "tree",
        "level + 1 AS level",
        f"index div {fanout} AS index",
        f"(width - 1) div {fanout} + 1 AS width",
    ]
    child_digests = sort_array(collect_list(struct("index", "digest")))["digest"]
    while max_width > 1:
        parents = levels[-1].filter("width > 1").groupBy(*map(expr, parent_exprs))
        levels.append(
            write_level(
                parents.agg(sha2(array_join(child_digests, ""), 256).alias("digest"))
            )
        )
        max_width = -(-max_width // fanout)
    return reduce(DataFrame.unionByName, levels).filter("width = 1")


def _node_coordinates(tree: int, level: int, index: int, width: int) -> Node:
    """Return a node's coordinates. The root of a per-source tree is addressed as a leaf of the top tree."""
    return (
        (TOP_TREE_ID, 0, tree)
        if width == 1 and tree != TOP_TREE_ID
        else (tree, level, index)
    )


def _build_proof_paths(
    leaves: pa.RecordBatch, trees: int, fanout: int
) -> tuple[list[Node], dict[Node, list[Node]]]:
    """Return the leaf coordinates and a mapping from each ancestor to its children, in bottom-up order."""
    leaf_positions = list(
        zip(*(leaves[name].to_pylist() for name in ("tree", "index", "width")))
    )
    indexes_by_tree = {}
    for tree, index, width in leaf_positions:
        indexes_by_tree.setdefault((tree, width), set()).add(index)
    indexes_by_tree[TOP_TREE_ID, trees] = {tree for tree, _ in indexes_by_tree}

    children = {}
    for (tree, width), path_indexes in indexes_by_tree.items():
        level = 0
        while width > 1:
            path_indexes, parent_width = {index // fanout for index in path_indexes}, -(
                -width // fanout
            )
            for parent in path_indexes:
                child_indexes = range(
                    parent * fanout, min(width, (parent + 1) * fanout)
                )
                children[_node_coordinates(tree, level + 1, parent, parent_width)] = [
                    (tree, level, index) for index in child_indexes
                ]
            level, width = level + 1, parent_width
    return [
        _node_coordinates(tree, 0, index, width)
        for tree, index, width in leaf_positions
    ], children


def _find_multiproof_nodes(
    chunk: pa.RecordBatch, trees: int, fanout: int
) -> Iterator[Columns]:
    """Yield each batch's multiproof nodes: children of its path nodes that aren't on any of its paths."""
    batch_ids = chunk["batch"].to_numpy()
    for batch_slice in runs(batch_ids):
        leaves, children = _build_proof_paths(chunk[batch_slice], trees, fanout)
        if missing := set(chain.from_iterable(children.values())).difference(
            leaves, children
        ):
            yield {
                "batch": np.full(len(missing), batch_ids[batch_slice.start]),
                **dict(zip(_NODE_KEY, zip(*missing))),
            }


def _expand_multiproofs(
    chunk: pa.RecordBatch, trees: int, fanout: int
) -> Iterator[Columns]:
    """Expand each batch's leaves and multiproof into one inclusion proof per leaf."""
    for batch_slice in runs(chunk["batch"].to_numpy()):
        batch = chunk[batch_slice]
        leaf_rows, proof_nodes = (
            batch.filter(batch["width"].is_valid()),
            batch.filter(batch["width"].is_null()).to_pydict(),
        )
        leaves, children = _build_proof_paths(leaf_rows, trees, fanout)
        proof_digests = dict(
            zip(zip(*(proof_nodes[name] for name in _NODE_KEY)), proof_nodes["digest"])
        )
        digests, hash_inputs = (
            proof_digests | dict(zip(leaves, leaf_rows["digest"].to_pylist())),
            {},
        )
        for parent, child_nodes in children.items():
            hash_inputs[parent] = "".join(digests[child] for child in child_nodes)
            digests[parent] = hashlib.sha256(hash_inputs[parent].encode()).hexdigest()

        steps, path_to_root = [], {}
        for parent, child_nodes in reversed(children.items()):
            for start, child in zip(count(0, _HEX_DIGITS), child_nodes):
                if child not in proof_digests:
                    path_to_root[child] = [len(steps), *path_to_root.get(parent, ())]
                    steps.append(
                        (
                            hash_inputs[parent][:start],
                            hash_inputs[parent][start + _HEX_DIGITS :],
                        )
                    )

        steps = pa.array(steps, _PROOF_STEP_TYPE)
        for start in range(0, len(leaves), _PROOF_BATCH_SIZE):
            leaf_slice = slice(start, start + _PROOF_BATCH_SIZE)
            step_indexes = pa.array(
                [path_to_root.get(leaf, []) for leaf in leaves[leaf_slice]],
                pa.list_(pa.int32()),
            )
            yield {
                "row": leaf_rows["row"][leaf_slice],
                "subroot": [
                    digests[TOP_TREE_ID, 0, tree]
                    for tree in leaf_rows["tree"][leaf_slice].to_pylist()
                ],
                "proof": pa.ListArray.from_arrays(
                    step_indexes.offsets, steps.take(step_indexes.values)
                ),
            }
