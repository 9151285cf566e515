"""Deduplicate the register by moving superseded rows to the archive.

Duplicates are detected on the key columns of all tables at once, and a Bloom filter on the new keys
keeps nearly all existing keys out of the shuffle. Only the duplicates are then written: their rows
to the archive, and their gids to each table's tombstone table. No table is rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions.formats import pack_json
from registerkit.functions.sql import per_table_value, string_literals
from registerkit.jobs.declare import declare_tables, get_register_specs
from registerkit.jobs.removal import removed_gids, lookup_rows_by_gid
from registerkit.model import (
    ARCHIVE,
    KEYED_TABLES,
    REGISTER,
    STATISTICS,
    Specs,
    TableSpec,
)
from registerkit.operators.bloom import bloom_prefilter
from registerkit.operators.dedup import (
    Watermark,
    find_candidate_duplicate_keys,
    trace_replacements,
    split_duplicates,
)
from registerkit.operators.relational import find_missing_rows, union_all
from registerkit.plans import statistics
from registerkit.plans.register import TAGGED_KEY, union_tables, get_version_keys
from registerkit.session import checkpoint, scratch_table, run_concurrently
from registerkit.sources.partitions import gid_range_partitioning
from registerkit.sources.store import Store, Transaction, Version, removed_table

_STATISTICS_KEY = ["file_id", "table_name"]
_REMOVAL_COLUMNS = ["table_name", "gid", "replaced_by", "replaced_in"]
_KEYED_TABLES = {name: REGISTER[name] for name in KEYED_TABLES}
# State key for the register's folders and max gids as of the last time it had no duplicates.
_LAST_DEDUPLICATED_KEY = "last_clean"


def record_statistics(store: Store) -> None:
    """Backfill missing statistics for loaded deliveries, leaving existing rows unchanged."""
    _append_statistics(store, statistics.compute_delivery_history(store))


def deduplicate_delivery(store: Store, file_id: int | None = None) -> int:
    """Archive the duplicates caused by a delivery (default: the latest) and return their count.

    Live rows, the archive and the counts are committed atomically. The operation is idempotent.
    """
    can_look_up_stats = file_id is not None and STATISTICS in store
    delivery_stats = (
        statistics.of_delivery(store[STATISTICS], file_id) if can_look_up_stats else []
    )
    if not delivery_stats:
        record_statistics(store)
        delivery_stats = statistics.of_delivery(store[STATISTICS], file_id)
    if not delivery_stats and file_id is not None:
        raise ValueError(f"delivery {file_id} has not been loaded")
    return _finish(store, delivery_stats, _KEYED_TABLES)


def deduplicate_tables(store: Store, file_id: int, specs: Iterable[TableSpec]) -> int:
    """Deduplicate arbitrary tables by their business keys, like :func:`deduplicate_delivery`.

    The tables are first declared in the store, and any missing statistics are recorded. Tables
    without statistics for the previous delivery are checked in full; those without a key are
    not deduplicated.
    """
    specs = {spec.name: spec for spec in specs}
    declare_tables(store, specs.values())
    delivery_stats = statistics.of_delivery(store[STATISTICS], file_id, specs)
    if len(delivery_stats) < len(specs):
        _append_statistics(
            store, statistics.compute_delivery_stats(store, specs, file_id)
        )
        delivery_stats = statistics.of_delivery(store[STATISTICS], file_id, specs)
    keyed_specs = {name: spec for name, spec in specs.items() if spec.key}
    return _finish(
        store,
        [stats for stats in delivery_stats if stats.table_name in keyed_specs],
        keyed_specs,
    )


def deduplicate_register(store: Store) -> int:
    """Archive all duplicates under the latest delivery, including those incremental runs skip."""
    keyed_specs = {
        name: spec for name, spec in get_register_specs(store).items() if spec.key
    }
    row_ids = union_tables(store, keyed_specs, "gid", "file_id")
    max_ids = row_ids.groupBy("table_name").max("gid", "file_id").collect()
    if not max_ids:
        return 0
    latest_file_id = max(file_id for _, _, file_id in max_ids)
    return _deduplicate(
        store, latest_file_id, keyed_specs, {}, {name: gid for name, gid, _ in max_ids}
    )


def is_deduplicated(version: Version) -> bool:
    """Return whether the register is known to be duplicate-free, so readers can skip a shuffle."""
    return _LAST_DEDUPLICATED_KEY in version.state and version.state[
        _LAST_DEDUPLICATED_KEY
    ]["folders"] == _keyed_table_folders(version)


@contextmanager
def keeping_clean(pending: Transaction) -> Iterator[None]:
    """Preserve the register's deduplicated status while live rows are moved to other folders."""
    was_deduplicated = is_deduplicated(pending)
    yield
    if was_deduplicated:
        pending.state[_LAST_DEDUPLICATED_KEY] = {
            **pending.state[_LAST_DEDUPLICATED_KEY],
            "folders": _keyed_table_folders(pending),
        }


def replay_deliveries(store: Store) -> None:
    """Deduplicate a register for the first time, as if it had been done after every delivery.

    Each row is superseded by the next row with the same key, so the archive and statistics for
    all deliveries are computed in a single pass, regardless of the number of deliveries.
    """
    if ARCHIVE in store:
        raise ValueError(
            "rows have been archived already, so the register's history is incomplete"
        )
    replacements = trace_replacements(get_version_keys(store), TAGGED_KEY)
    removals = checkpoint(replacements.select(*_REMOVAL_COLUMNS))
    with store.transaction() as pending:
        move_to_archive(pending, removals, REGISTER)
        delivery_removals = removals.withColumnRenamed("replaced_in", "file_id")
        history = statistics.adjust_for_removals(
            statistics.compute_delivery_history(store), delivery_removals
        )
        pending.write(replace={STATISTICS: history})


def find_superseded_rows(
    version: Version, names: Sequence[str], key_cols: Sequence[str], mark: Watermark
) -> DataFrame:
    """Return ``(table_name, gid, replaced_by)`` for rows superseded by a row above the watermark.

    All named tables must share the same key. Soft-deleted rows are excluded last, so that the
    Bloom filter applies directly to the scan of the existing keys.
    """
    dedup_key = (*key_cols, "table_name")
    candidate_keys = scratch_table(
        find_candidate_duplicate_keys(
            union_tables(version, names, "gid", *key_cols), dedup_key, mark
        )
    )
    stored_keys = union_tables(
        {name: version.written(name) for name in names}, names, "gid", *key_cols
    )
    candidates = bloom_prefilter(
        stored_keys, candidate_keys, dedup_key, candidate_keys.count()
    )
    _, duplicates = split_duplicates(candidates, candidate_keys, dedup_key)
    if (tombstones := removed_gids(version, names)) is not None:
        duplicates = duplicates.join(tombstones, ["table_name", "gid"], "left_anti")
    return duplicates.select("table_name", "gid", "replaced_by")


def move_to_archive(
    pending: Transaction, removals: DataFrame, specs: Specs
) -> dict[str, int]:
    """Archive and soft-delete the live rows in ``removals``, and return the count per table.

    ``removals`` has the columns ``(table_name, gid, replaced_by, replaced_in)``. It is read
    several times, so it should be checkpointed.
    """
    gid_ranges_agg = F.expr(f"collect_set({gid_range_partitioning().value})")
    table_summaries = (
        removals.groupBy("table_name").agg(F.count("*"), gid_ranges_agg).collect()
    )
    tombstones, archive_dfs = {}, []
    for name, count, gid_ranges in table_summaries:
        table_removals = removals.filter(
            f"table_name = {string_literals(name)}"
        ).select(*_REMOVAL_COLUMNS[1:])
        tombstones[removed_table(name)] = table_removals.select("gid").hint("rebalance")
        removed_rows = lookup_rows_by_gid(
            pending, name, table_removals, count, gid_ranges
        )
        archive_dfs.append(to_archive_rows(removed_rows, specs[name]))
    if archive_dfs:
        pending.write(append={**tombstones, ARCHIVE: union_all(archive_dfs)})
    return {name: count for name, count, _ in table_summaries}


def to_archive_rows(removed_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert removed rows to the archive schema: key columns plus the other fields as JSON."""
    return removed_rows.withColumn("rest", pack_json(spec.rest)).selectExpr(
        "replaced_in AS file_id",
        f"{string_literals(spec.name)} AS table_name",
        "gid",
        *spec.archived_key,
        "rest",
        "replaced_by",
    )


def _append_statistics(store: Store, new_stats: DataFrame) -> None:
    with store.transaction() as pending:
        pending.write(
            append={
                STATISTICS: find_missing_rows(
                    store[STATISTICS], new_stats, _STATISTICS_KEY
                )
            }
        )


def _finish(store: Store, delivery_stats: Sequence, specs: Specs) -> int:
    """Deduplicate a delivery using its statistics, unless they show it is already deduplicated."""
    if all(stats.dup_count is not None for stats in delivery_stats):
        return sum(stats.dup_count for stats in delivery_stats)
    watermarks = {stats.table_name: stats.mark for stats in delivery_stats}
    max_gids = {stats.table_name: stats.max_gid for stats in delivery_stats}
    return _deduplicate(store, delivery_stats[0].file_id, specs, watermarks, max_gids)


def _deduplicate(
    store: Store,
    file_id: int,
    specs: Specs,
    watermarks: Mapping[str, int],
    max_gids: dict[str, int],
) -> int:
    def find_duplicates(key_cols: tuple[str, ...]) -> DataFrame:
        names = [name for name in specs if specs[name].key == key_cols]
        duplicates = find_superseded_rows(
            store, names, key_cols, _to_watermark(watermarks)
        )
        return duplicates.selectExpr("*", f"{file_id}L AS replaced_in")

    def update_dup_counts() -> None:
        if STATISTICS in store:
            condition = (
                f"file_id = {file_id} AND table_name IN ({string_literals(*specs)})"
            )
            dup_count_expr = f"IF({condition}, coalesce(dup_count, 0) + coalesce(count, 0), dup_count)"
            counts = F.broadcast(removals.groupBy("table_name").count())
            stats = store[STATISTICS].join(counts, "table_name", "left")
            pending.write(
                replace={
                    STATISTICS: stats.withColumn("dup_count", F.expr(dup_count_expr))
                }
            )

    removals = checkpoint(
        union_all(map(find_duplicates, {spec.key for spec in specs.values()}))
    )
    with store.transaction() as pending:
        removed_counts, _ = run_concurrently(
            store.spark,
            lambda: move_to_archive(pending, removals, specs),
            update_dup_counts,
        )
        if specs.keys() >= set(KEYED_TABLES) and _is_deduplicated_up_to(
            store, watermarks
        ):
            pending.state[_LAST_DEDUPLICATED_KEY] = {
                "folders": _keyed_table_folders(pending),
                "max_gids": max_gids,
            }
    return sum(removed_counts.values())


def _to_watermark(watermarks: Mapping[str, int]) -> Watermark:
    return per_table_value(watermarks) if any(watermarks.values()) else 0


def _is_deduplicated_up_to(version: Version, watermarks: Mapping[str, int]) -> bool:
    """Return whether the last duplicate-free state covers all rows at or below the watermarks."""
    if not any(watermarks.values()):
        return True
    if _LAST_DEDUPLICATED_KEY not in version.state:
        return False
    last_state = version.state[_LAST_DEDUPLICATED_KEY]
    current_folders = _keyed_table_folders(version)
    return all(
        set(last_state["folders"][name]) <= set(current_folders[name])
        and watermark <= last_state["max_gids"].get(name, 0)
        for name, watermark in watermarks.items()
    )


def _keyed_table_folders(version: Version) -> dict[str, list[str]]:
    return {
        name: [*version.folders(name), *version.folders(removed_table(name))]
        for name in KEYED_TABLES
    }
