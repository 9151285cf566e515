"""Alias classes: the connected components of a graph of redirects and canonical links.

Each edge is directed from its higher address to its lower one. Large-star and small-star steps
alternate until each component is a star centered on its minimum address (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Neither step adds edges or changes connectivity, and
each iteration halves the length of a chain.

Both steps consist of a per-address minimum, aggregated map-side before the shuffle, and a skew join
that Spark can split. No single task collects all edges of an address, even for a hot key such as a
very popular redirect target, and no component has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm import tasks
from registerkit.operators.relational import skew_join


def find_alias_classes(edges: DataFrame) -> DataFrame:
    """Return ``(address, alias_class)``, where the class is the component's minimum address.

    The minimum address itself is omitted. ``edges`` are undirected ``(source, target)`` pairs.
    Duplicate edges, self-loops, edges with a null endpoint and extra columns are ignored.
    Empty input produces empty output.
    """
    edges = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    edges = tasks.settle(edges.distinct())
    while not _is_star_forest(edges):
        edges = tasks.settle(_small_star(tasks.settle(_large_star(edges))))
    return edges.selectExpr("high AS address", "low AS alias_class")


def propagate_blocklist(urls: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``alias_class`` and ``blocked_by`` to ``(url, address, is_blocked)`` rows.

    ``blocked_by`` is the minimum blocked URL in the class, or null. An address with no ``edges``
    forms its own class. Existing columns with either name are overwritten; others pass through.
    """
    urls = urls.drop("alias_class", "blocked_by")
    classified = skew_join(urls, find_alias_classes(edges), ["address"], "left")
    classified = tasks.settle(
        classified.withColumn("alias_class", F.coalesce("alias_class", "address"))
    )
    blocked_by_class = classified.filter("is_blocked").groupBy("alias_class")
    min_blocked_urls = blocked_by_class.agg(F.min("url").alias("blocked_by"))
    return skew_join(classified, min_blocked_urls, ["alias_class"], "left")


def _with_min_neighbor(edges: DataFrame, join_key: str) -> DataFrame:
    """Add ``lowest``: the minimum out-neighbor of each edge's ``join_key`` endpoint, or null."""
    minima = edges.groupBy(F.col("high").alias("address")).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(
        edges, minima.withColumnRenamed("address", join_key), [join_key], "left"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its target's minimum out-neighbor, if there is one."""
    return _with_min_neighbor(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each address and its other out-neighbors to its minimum out-neighbor."""
    rewired = _with_min_neighbor(edges, "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every address with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (address, points)"
    )
    is_violation = F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    return endpoints.groupBy("address").agg(is_violation).filter("tangled").isEmpty()
