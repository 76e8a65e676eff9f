"""Entity resolution for seller accounts, whose shop names can change or be reused by other accounts."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from shelftide.functions.text import has_text
from shelftide.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, identified by a member node.

    Each iteration contracts every node into its lowest-hash neighbour, if that hash is lower than its
    own. The hash is salted per iteration, so even a long chain shrinks by a constant factor each time.
    A high-degree node's edges are only aggregated or joined, never collected into one task.
    """
    edges = checkpoint(edges.filter("a <> b"))
    mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        priority_template = "named_struct('hash', xxhash64({0}, {1}), 'node', {1})"
        component_sql = f"least(min({priority_template.format(iteration, 'other')}), {priority_template.format(iteration, 'node')}).node AS component"
        mapping = checkpoint(neighbours.groupBy("node").agg(expr(component_sql)))
        mappings.append(mapping)
        contracted_edges = (
            edges.join(mapping.toDF("a", "x"), "a")
            .join(mapping.toDF("b", "y"), "b")
            .filter("x <> y")
        )
        edges = checkpoint(
            contracted_edges.selectExpr(
                "least(x, y) AS a", "greatest(x, y) AS b"
            ).distinct()
        )

    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def identity_groups(observations_df: DataFrame) -> DataFrame:
    """Return one row per account with its identity group: the accounts transitively linked by shared names.

    Each account is linked to one representative account per name, which avoids generating all pairs.
    """
    name = when(has_text("seller_name"), col("seller_name")).alias("name")
    account = struct("platform", "seller_id").alias("node")
    account_names = checkpoint(
        observations_df.filter(has_text("seller_id")).select(account, name).distinct()
    )

    named_accounts = account_names.dropna(subset="name")
    representatives = named_accounts.groupBy("name").agg(
        F.min("node").alias("b"), F.count("*").alias("accounts")
    )
    edges = named_accounts.join(
        checkpoint(representatives.filter("accounts > 1")), "name"
    )
    components = connected_components(edges.selectExpr("node AS a", "b"))

    accounts = checkpoint(
        account_names.groupBy("node")
        .agg(F.count("name").alias("names"))
        .join(components, "node", "left")
        .selectExpr("node.*", "names", "coalesce(component, node) AS component")
    )
    groups = accounts.groupBy("component").agg(
        F.min(concat_ws(":", "platform", "seller_id")).alias("group_key"),
        F.count("*").alias("group_size"),
    )
    grouped_accounts = accounts.join(checkpoint(groups), "component")
    return grouped_accounts.select(
        "platform", "seller_id", "group_key", "group_size", "names"
    )
