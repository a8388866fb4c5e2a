import random
from itertools import pairwise

from leadtime.llm.components import connected_components
from tests.llm.corpus import find_connected_components
from tests.support import assert_rows_equal, create_df


def test_labels_chain_star_and_random_components_with_min_id(spark):
    rng = random.Random(1)
    chain_edges = list(pairwise(rng.sample(range(-20, 20), 40)))
    star_edges = [(999, leaf) for leaf in range(500, 700)]
    random_edges = [
        (rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(40)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:3], (2000, 2000)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_df(spark, "left long, right long", [*edges, (None, 3000), (None, None)])
    )
    assert_rows_equal(
        actual.rows, [(node, root) for node, root in expected.items() if node != root]
    )
