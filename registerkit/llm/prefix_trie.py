"""A prefix trie for finding shared conversation prefixes and estimating prefix cache savings.

Each node is identified by a digest of all turns on its path. A task maps the distinct digests in
its shard to consecutive slots with a minimal perfect hash, scatters the counts into flat arrays,
and aggregates them bottom-up using an array of parent slots.

Nodes shared by many conversations form the *trunk*. Conversations are sharded by their first
non-trunk node, so each shard holds small, complete branches even when prefixes are heavily skewed.
Each shard computes partial counts for the trunk nodes, which Spark then sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm import arrays, tasks
from registerkit.llm.batches import Batches, align_batches_by_key
from registerkit.llm.perfect_hash import PerfectHash
from registerkit.operators.relational import skew_join

# Nodes with more members than this belong to the trunk. Affects partitioning only, not results.
BRANCH_MEMBERS = 16
_DIGEST_BYTES = 16
ROOT = bytes(_DIGEST_BYTES)
# Id lists are hashed in buckets of ids that differ only in this many low bits.
_ID_BUCKET_BITS = 12
_ROWS_PER_BATCH = 10_000

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PATHS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "nodes": pa.list_(pa.binary()),
        "sizes": pa.list_(pa.int64()),
    }
)
_PARTIAL_NODES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["node", "parent"], pa.binary()),
        **dict.fromkeys(
            ["depth", "conv_id", "parent_conv_id", *_SUM_COLUMNS], pa.int64()
        ),
    }
)
_ENDINGS_SCHEMA = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})


def collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, turns)`` per conversation.

    Turns are sorted by ``turn`` (nulls first), then by role and text. Null roles and texts become
    empty strings, and duplicate rows are kept as separate turns. Rows with a null id are dropped,
    and other columns are ignored.
    """
    turn_struct = F.struct(
        "turn", *(tasks.sanitize_utf8(name).alias(name) for name in ("role", "text"))
    )
    grouped = turns.filter("conv_id IS NOT NULL").groupBy("conv_id")
    return grouped.agg(
        F.sort_array(F.collect_list(turn_struct)).alias("said")
    ).selectExpr(
        "conv_id", "transform(said, one -> struct(one.role, one.text)) AS turns"
    )


class PrefixTrie:
    """A prefix trie over ``(conv_id, turns)``, where ``turns`` is an array of ``(role, text)``.

    Each distinct prefix of turns is a node, and its members are the conversations with that prefix.
    Null turns, roles and texts are treated as empty, and a conversation with no turns ends at the
    root. Texts are never truncated. Every row with a non-null id is a separate member, including
    duplicates. With no such rows, the trie is empty and has no root. Other columns are ignored.
    """

    def __init__(self, conversations: DataFrame, branch_members: int = BRANCH_MEMBERS):
        self._branch_members = branch_members
        self._conversations = conversations.filter("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id) AS conv_id",
            "CAST(turns.role AS array<binary>) AS roles",
            "CAST(turns.text AS array<binary>) AS texts",
        )
        paths = tasks.map_batches(
            self._conversations, lambda batches: map(_paths, batches), _PATHS_SCHEMA
        )
        self._paths = tasks.settle(
            paths.withColumn("member", F.monotonically_increasing_id())
        )

    def nodes(self) -> DataFrame:
        """Return one row per ``node``, with its ``parent`` (null for the root) and ``depth``.

        ``conv_id`` is the minimum id among the node's ``n_convs`` members, and ``parent_conv_id``
        is the same for its parent. ``n_children`` counts direct children, and ``n_leaves`` counts
        leaves in its subtree. ``saved_tokens`` estimates cache savings over the subtree: the code
        points in each node's last turn text, counted for all but one of that node's members.
        """
        shards = self._routed().repartition("branch")
        partials = tasks.map_batches(
            shards.sortWithinPartitions("branch", "member", "depth"),
            lambda batches: map(
                _aggregate_shard, align_batches_by_key(batches, "branch")
            ),
            _PARTIAL_NODES_SCHEMA,
        )
        group_keys = [
            name for name in _PARTIAL_NODES_SCHEMA.names if name not in _SUM_COLUMNS
        ]
        return partials.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )

    def ends(self) -> DataFrame:
        """Return each conversation's terminal node as ``(node, conv_id)``. Duplicates share a node."""
        return self._paths.selectExpr("element_at(nodes, -1) AS node", "conv_id")

    def with_last_turn(self, nodes: DataFrame) -> DataFrame:
        """Add the ``role`` and ``text`` of each node's last turn to a subset of :meth:`nodes`."""
        matched_convs = self._conversations.join(
            nodes.select("conv_id"), "conv_id", "left_semi"
        )
        schema = pa.schema(
            {"node": pa.binary(), "role": pa.binary(), "text": pa.binary()}
        )
        turns = tasks.map_batches(
            matched_convs,
            lambda batches: (_explode_turns(b, schema) for b in batches),
            schema,
        )
        turns = turns.dropDuplicates(["node"]).selectExpr(
            "node", "string(role) AS role", "string(text) AS text"
        )
        return nodes.drop("role", "text").join(turns, "node", "left")

    def _routed(self) -> DataFrame:
        """Return each prefix with its conversation's ``branch`` shard key and any trunk statistics."""
        prefixes = self._paths.selectExpr(
            "*", "posexplode(nodes) AS (depth, node)"
        ).selectExpr(
            "member",
            "conv_id",
            "depth",
            "node",
            "sizes[depth] AS size",
            "depth + 1 < size(sizes) AS goes_on",
        )
        node_stats = prefixes.groupBy("node").agg(
            F.expr("count(*) AS members"),
            F.expr("min(member) AS first_member"),
            F.expr("min(conv_id) AS lowest"),
            F.expr("bool_or(goes_on) AS has_children"),
        )
        trunk = node_stats.filter(f"members > {self._branch_members}")
        branch_root_expr = (
            "min_by(node, IF(members IS NULL, depth, NULL)) OVER (PARTITION BY member)"
        )
        return skew_join(prefixes, trunk, ["node"], "left").selectExpr(
            f"xxhash64(coalesce({branch_root_expr}, binary(string(member)))) AS branch",
            "member",
            "depth",
            "node",
            "size",
            "coalesce(lowest, conv_id) AS conv_id",
            "coalesce(has_children, goes_on) AS goes_on",
            "coalesce(first_member = member, true) AS stands_for_node",
        )


def with_ends_digest(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256``, the hash of the ascending, comma-separated ids that end at each node.

    SHA-256 cannot be merged from partial results, so ids are bucketed by range and concatenated in
    parallel, then the buckets are streamed through the hash in order.
    """
    ids_expr = "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
    buckets = ends.groupBy(
        "node", F.shiftright("conv_id", _ID_BUCKET_BITS).alias("run")
    ).agg(F.expr(ids_expr))
    sorted_buckets = buckets.repartition("node").sortWithinPartitions("node", "run")
    digests = tasks.map_batches(sorted_buckets, _hash_runs, _ENDINGS_SCHEMA)
    return nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _path(roles: list | None, texts: list | None) -> list[bytes]:
    """Return the digest of each prefix of a conversation, starting with the empty prefix."""
    nodes = [ROOT]
    for role, text in zip(roles or (), texts or ()):
        hasher = hashlib.sha256(b"%b%d %b" % (nodes[-1], len(role or b""), role or b""))
        hasher.update(text or b"")
        nodes.append(hasher.digest()[:_DIGEST_BYTES])
    return nodes


def _paths(conversations: pa.RecordBatch) -> pa.RecordBatch:
    ids, roles, texts = conversations.to_pydict().values()
    sizes = [
        [0, *(len((text or b"").decode(errors="replace")) for text in conv_texts or ())]
        for conv_texts in texts
    ]
    return pa.record_batch(
        [ids, list(map(_path, roles, texts)), sizes], schema=_PATHS_SCHEMA
    )


def _explode_turns(conversations: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    _, roles, texts = conversations.to_pydict().values()
    nodes = [node for path in map(_path, roles, texts) for node in path[1:]]
    turn_columns = (
        conversations[name].flatten().fill_null(b"") for name in ("roles", "texts")
    )
    return pa.record_batch([nodes, *turn_columns], schema=schema)


def _halves(digests: pa.Array) -> np.ndarray:
    return arrays.unpack_strings(digests, np.uint64)[0].reshape(-1, 2)


def _aggregate_shard(prefixes: pa.RecordBatch) -> pa.RecordBatch:
    """Compute a shard's partial aggregates per node. Each prefix must directly follow its parent."""
    node_index = PerfectHash(_halves(pc.unique(prefixes["node"])))
    node_slots = node_index.slots(_halves(prefixes["node"]))

    def get_column(name: str) -> np.ndarray:
        return prefixes[name].to_numpy(zero_copy_only=False)

    def scatter_checked(values: np.ndarray) -> np.ndarray:
        scattered = np.empty(len(node_index), np.int64)
        scattered[node_slots] = values
        if (node_slots < 0).any() or (scattered[node_slots] != values).any():
            raise RuntimeError("two different prefixes were given the same slot")
        return scattered

    def count_by_slot(slots: np.ndarray) -> np.ndarray:
        return np.bincount(slots, minlength=len(node_index))

    depth = scatter_checked(get_column("depth"))
    parent_slots = scatter_checked(
        np.where(get_column("depth") > 0, np.roll(node_slots, 1), node_slots)
    )
    n_convs = count_by_slot(node_slots)
    min_ids = arrays.group_min(node_slots, get_column("conv_id"), len(node_index))
    # A trunk node spans many shards, so only the owning shard counts the node itself.
    is_owner = count_by_slot(node_slots[get_column("stands_for_node")]) > 0
    n_children = count_by_slot(parent_slots[is_owner & (depth > 0)])
    is_leaf = is_owner & (count_by_slot(node_slots[get_column("goes_on")]) == 0)
    totals = np.stack(
        [is_leaf, (n_convs - is_owner) * scatter_checked(get_column("size"))], axis=1
    )
    levels = np.split(arrays.stable_argsort(depth), np.cumsum(np.bincount(depth))[:-1])
    for level in reversed(levels[1:]):
        np.add.at(totals, parent_slots[level], totals[level])

    digests = arrays.pack_strings(node_index.keys.ravel(), np.full(len(node_index), 2))
    parent_indices = pa.array(parent_slots, mask=depth == 0)
    min_ids = pa.array(min_ids)
    key_columns = [
        digests,
        digests.take(parent_indices),
        depth,
        min_ids,
        min_ids.take(parent_indices),
    ]
    return pa.record_batch(
        [*key_columns, n_convs, n_children, *totals.T.copy()],
        schema=_PARTIAL_NODES_SCHEMA,
    )


def _hash_runs(batches: Batches) -> Batches:
    def hash_buckets(buckets: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for idx, (_, _, ids) in enumerate(buckets):
            hasher.update(f",{ids}".encode() if idx else ids.encode())
        return hasher.hexdigest()

    buckets = (
        bucket for batch in batches for bucket in zip(*batch.to_pydict().values())
    )
    digests = (
        (node, hash_buckets(group)) for node, group in groupby(buckets, itemgetter(0))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=_ENDINGS_SCHEMA)
