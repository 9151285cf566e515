import random
from itertools import pairwise

from registerkit.operators.components import connected_components, label_components
from tests.builders import make_df, collect_tuples

# Too large to be represented exactly as a double.
LARGE_ID = 9_100_000_000_000_001


def test_randomly_ordered_chain_converges_over_multiple_iterations(spark):
    chain = random.Random(6).sample(range(LARGE_ID, LARGE_ID + 400), 400)
    components_df = connected_components(
        make_df(spark, list(pairwise(chain)), "a long, b long"), edges_per_task=60
    )
    assert dict(collect_tuples(components_df)) == dict.fromkeys(chain, LARGE_ID)


def test_high_degree_nodes_split_across_partitions_stay_connected(spark):
    edges_df = spark.range(10, 120_000).selectExpr("id % 3 AS a", "id AS b")
    components_df = connected_components(edges_df)
    assert collect_tuples(components_df.groupBy("component").count()) == [
        (0, 39_997),
        (1, 39_998),
        (2, 39_998),
    ]
    assert components_df.filter("node % 3 != component").isEmpty()


def test_labels_each_graph_independently_and_keeps_isolated_nodes(spark):
    nodes_df = make_df(
        spark,
        [(graph, node) for graph in (1, 2) for node in (1, 2, 3)],
        "g int, node long",
    )
    edges_df = make_df(
        spark, [(1, 1, 2), (1, 2, 1), (1, 3, 3), (2, 3, 2)], "g int, a long, b long"
    )
    assert collect_tuples(label_components(nodes_df, edges_df, ["g"])) == [
        *[(1, 1, 1, 2), (1, 2, 1, 2), (1, 3, 3, 1)],
        *[(2, 1, 1, 1), (2, 2, 2, 2), (2, 3, 2, 2)],
    ]
    assert (
        label_components(nodes_df, edges_df.filter("false"), ["g"])
        .filter("size = 1")
        .count()
        == 6
    )
