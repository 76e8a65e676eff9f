"""Find the connected components of a document graph.

Joins contract the graph by a constant factor per iteration until the remaining edges fit in a single task.
This avoids a long tail of iterations that would each launch a full stage for only a few edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from shelftide.llm.scratch import Stage

TASK_EDGES = 200_000


def connected_components(
    edges: DataFrame, stage: Stage, max_task_edges: int = TASK_EDGES
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, the minimum node id reachable from it."""
    edges, mappings = stage(edges), []
    while edges.count() > max_task_edges:
        mappings.append(stage(_contract_edges(edges, len(mappings))))
        relabeled = (
            edges.join(mappings[-1].toDF("a", "x"), "a")
            .join(mappings[-1].toDF("b", "y"), "b")
            .filter("x <> y")
        )
        edges = stage(
            relabeled.selectExpr("least(x, y) AS a", "greatest(x, y) AS b").distinct()
        )

    labels = stage(
        edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, component long"
        )
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = stage(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    min_nodes = stage(labels.groupBy("component").agg(F.min("node").alias("least")))
    return stage(
        labels.join(min_nodes, "component").selectExpr("node", "least AS component")
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node among itself and its neighbours. Reseeding each round shortens long chains."""
    node_key, neighbour_key = (
        expr(f"named_struct('draw', xxhash64({seed}, {col}), 'id', {col})")
        for col in ("node", "to")
    )
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, to)").groupBy("node")
    return neighbours.agg(
        least(F.min(neighbour_key), node_key)["id"].alias("component")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: link each tree to its smallest adjacent root and compress paths until no edge spans two trees."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, endpoints = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
