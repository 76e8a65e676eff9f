import random
from functools import partial
from itertools import pairwise

from shelftide.llm.components import connected_components
from shelftide.llm.scratch import scratch
from tests.llm.corpora import run_checks_concurrently, table


def test_labels_components_by_min_node_regardless_of_contraction(spark):
    nodes = random.Random(0).sample(range(-500, 500), 700)
    chain, star, ring, pair = components = (
        nodes[:300],
        nodes[300:660],
        nodes[660:698],
        nodes[698:],
    )
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise(ring + ring[:1]),
        *[tuple(pair)] * 2,
    ]

    def check_components(max_edges_per_task):
        with scratch(spark) as stage:
            actual = connected_components(
                table(spark, edges, "a long, b long"), stage, max_edges_per_task
            ).collect()
        assert sorted(map(tuple, actual)) == sorted(
            (node, min(component)) for component in components for node in component
        )

    run_checks_concurrently(
        partial(check_components, 1_000), partial(check_components, 120)
    )
