"""Connected components by iterative graph contraction.

Each task computes the components of its own partition of the edges. Nodes that appear in several
partitions link those local components, and the links form the next, smaller graph. Edges are
partitioned by the endpoint with the lower hash, so adjacent edges are often co-located and even a
single long chain loses about a third of its edges per iteration. Once the remaining edges fit in
one partition, a single task finishes the computation.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.operators.relational import skew_join
from registerkit.session import checkpoint

EDGES_PER_TASK = 1_000_000
# A node with more than this fraction of a task's edges is a hub, and its edges are salted into
# splits of that size. Splits below the minimum size would barely contract.
_HUB_THRESHOLD_FRACTION = 0.01
_MIN_EDGES_PER_SPLIT = 32

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame,
    group_cols: Sequence[str] = (),
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``(group_cols..., node, component)`` for the nodes of edges ``(group_cols..., a, b)``.

    ``component`` is the smallest reachable node. Each group defined by ``group_cols`` is a
    separate graph. Columns must not contain nulls.
    """
    node_key = [*group_cols, "node"]
    edges = checkpoint(edges.select(*group_cols, "a", "b").where("a != b").distinct())
    schema = edges.selectExpr(*group_cols, "a AS node", "b AS component").schema
    min_tasks = edges.sparkSession.sparkContext.defaultParallelism
    levels: list[DataFrame] = []
    while True:
        num_edges = edges.count()
        num_tasks = max(
            math.ceil(num_edges / edges_per_task), 1 if levels else min_tasks
        )
        partitioned_edges = _partition_edges(
            edges, group_cols, num_edges, num_tasks, seed=len(levels)
        )
        local_labels = checkpoint(
            partitioned_edges.mapInPandas(
                lambda batches: _contract_edges(batches, group_cols), schema
            )
        )
        if num_tasks == 1:
            levels.append(local_labels)
            break
        min_labels = local_labels.groupBy(*node_key).agg(
            F.expr("min(component) AS component")
        )
        levels.append(min_labels)
        links = skew_join(
            local_labels.withColumnRenamed("component", "a"), min_labels, node_key
        )
        edges = checkpoint(
            links.selectExpr(*group_cols, "a", "component AS b")
            .where("a != b")
            .distinct()
        )

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.selectExpr(
            *group_cols, "node AS component", "component AS final"
        )
        labels = skew_join(
            level, parent_labels, [*group_cols, "component"], "left"
        ).selectExpr(*node_key, "coalesce(final, component) AS component")
    return labels


def label_components(
    nodes: DataFrame, edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Label each distinct ``node`` with its ``component`` and that component's ``size``."""
    component_key = [*group_cols, "component"]
    labels = checkpoint(connected_components(edges, group_cols))
    labels_with_size = skew_join(
        labels, labels.groupBy(*component_key).count(), component_key
    )
    return nodes.join(labels_with_size, [*group_cols, "node"], "left").selectExpr(
        *group_cols,
        "node",
        "coalesce(component, node) AS component",
        "coalesce(count, 1L) AS size",
    )


def _partition_edges(
    edges: DataFrame,
    group_cols: Sequence[str],
    num_edges: int,
    num_tasks: int,
    seed: int,
) -> DataFrame:
    """Partition edges by one of their endpoints, salting hub nodes to avoid skew."""
    if num_tasks == 1:
        return edges.coalesce(1)
    partition_key = [*group_cols, "_owner"]
    keyed_edges = edges.selectExpr(
        "*", f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS _owner"
    )
    split_size = max(
        int(_HUB_THRESHOLD_FRACTION * num_edges / num_tasks), _MIN_EDGES_PER_SPLIT
    )
    split_counts = keyed_edges.groupBy(*partition_key).agg(
        F.expr(f"count(*) div {split_size} + 1 AS _ways")
    )
    salted_edges = skew_join(
        keyed_edges, split_counts.where("_ways > 1"), partition_key, "left"
    )
    salt = F.expr("pmod(xxhash64(a, b), coalesce(_ways, 1))")
    return salted_edges.repartition(num_tasks, *partition_key, salt).drop(
        "_owner", "_ways"
    )


def _contract_edges(
    batches: Iterator[pd.DataFrame], group_cols: Sequence[str]
) -> Iterator[pd.DataFrame]:
    """Label each node in a partition with the smallest node reachable within that partition."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    columns = [*group_cols, "node"]
    endpoints = pd.concat(
        [edges[[*group_cols, endpoint]].set_axis(columns, axis=1) for endpoint in "ab"]
    )
    a, b = np.split(endpoints.groupby(columns).ngroup().to_numpy(), 2)
    nodes = endpoints.drop_duplicates().sort_values(columns)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a][roots_differ]
        b = parent[b][roots_differ]
    yield nodes.assign(component=nodes["node"].to_numpy()[parent])
