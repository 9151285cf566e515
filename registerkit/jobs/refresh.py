"""Rebuild the derived tables and record each refresh in the registry.

The registry has one row per derived table, with refresh type A (automatic) or M (manual, refreshed
only by name). All tables in a refresh are committed atomically, so readers never see a gazetteer
that is inconsistent with its source addresses.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from registerkit.jobs.deduplicate import is_deduplicated
from registerkit.model import AREA_TABLES, REGISTER, REGISTRY, REGISTRY_HISTORY, SCHEMAS
from registerkit.plans.derived import (
    DERIVATIONS,
    INTERMEDIATES,
    DerivedTables,
    number_rows,
    add_refresh_number,
)
from registerkit.plans.register import Register
from registerkit.session import checkpoint, map_concurrently, create_literal_df
from registerkit.sources.store import Store, Transaction, Version, removed_table

RegistryEntry = dict[str, Any]


def register_tables(store: Store, manual: Collection[str] = ()) -> None:
    """Set which derived tables are refreshed manually. By default, all are automatic."""
    _validate_table_names(manual, DERIVATIONS)
    entries, history = _load_registry(store, manual)
    for name, entry in entries.items():
        refresh_type = "M" if name in manual else "A"
        if entry["refresh_type"] != refresh_type:
            entry.update(
                refresh_type=refresh_type, modify_dt=datetime.now(timezone.utc)
            )
            history.append({**entry, "operation": "U"})
    if history:
        with store.transaction() as pending:
            _write_registry(pending, entries, history)


def refresh_all(store: Store, as_of: datetime) -> dict[str, int]:
    """Rebuild the automatic tables at ``as_of`` and return their refresh numbers, in order."""
    with store.transaction() as pending:
        return refresh(pending, as_of)


def refresh_table(store: Store, name: str, as_of: datetime) -> int:
    """Rebuild one registered table, regardless of refresh type, and return its refresh number."""
    with store.transaction() as pending:
        return refresh(pending, as_of, [name])[name]


def materialize(pending: Transaction, name: str, df: DataFrame, refresh_no: int) -> int:
    """Write a derived table in sort order with gids and a refresh number; return its row count."""
    derivation = DERIVATIONS[name]
    numbered_df, row_count = number_rows(df, derivation.order_by)
    pending.write(
        replace={name: add_refresh_number(derivation.finish(numbered_df), refresh_no)}
    )
    return row_count


def refresh(
    pending: Transaction, as_of: datetime, names: Sequence[str] | None = None
) -> dict[str, int]:
    """Rebuild the named or all automatic tables, taking refresh numbers from a shared counter."""
    entries, history = _load_registry(pending)
    expected_tables = list(entries if names is None else names)
    if names is None:
        names = [
            name for name, entry in entries.items() if entry["refresh_type"] == "A"
        ]
    _validate_table_names(names, entries)
    last_refresh_no = max(entry["refresh_no"] for entry in entries.values())
    refresh_numbers = {
        name: refresh_no for refresh_no, name in enumerate(names, last_refresh_no + 1)
    }
    row_counts = _rebuild_tables(pending, refresh_numbers, as_of, expected_tables)
    for name, refresh_no in refresh_numbers.items():
        entries[name].update(
            refresh_no=refresh_no, modify_dt=datetime.now(timezone.utc)
        )
        history.append(
            {**entries[name], "operation": "U", "row_count": row_counts[name]}
        )
    _write_registry(pending, entries, history)
    return refresh_numbers


def _rebuild_tables(
    pending: Transaction,
    refresh_numbers: Mapping[str, int],
    as_of: datetime,
    expected_tables: Collection[str],
) -> dict[str, int]:
    """Write tables in dependency order, building independent tables concurrently.

    Intermediates shared by several ``expected_tables`` are computed once. The open store caches
    them for subsequent manual refreshes as long as the register and ``as_of`` are unchanged.
    """
    existing_tables = {
        name: pending[name]
        for name in DERIVATIONS
        if name in pending and name not in refresh_numbers
    }
    tables = DerivedTables(
        Register(pending, as_of, resolve_copies=not is_deduplicated(pending)),
        existing_tables,
    )
    dependencies = {name: DERIVATIONS[name].source for name in refresh_numbers}
    inputs = (*REGISTER, *AREA_TABLES)
    cache_key = as_of.isoformat(), [
        *map(pending.folders, (*inputs, *map(removed_table, inputs)))
    ]
    tables.ready |= {
        name: df
        for name, (stored_key, df) in pending.computed.items()
        if stored_key == cache_key
    }
    consumer_counts = Counter(DERIVATIONS[name].source for name in expected_tables)
    missing_intermediates = (
        INTERMEDIATES.keys() & set(dependencies.values()) - tables.ready.keys()
    )
    dependencies.update(
        {
            name: None
            for name in sorted(missing_intermediates)
            if consumer_counts[name] > 1
        }
    )
    row_counts = {}

    def build_with_dependents(name: str) -> None:
        if name in INTERMEDIATES:
            tables.ready[name] = checkpoint(tables[name])
            pending.computed[name] = cache_key, tables.ready[name]
        else:
            row_counts[name] = materialize(
                pending, name, tables[name], refresh_numbers[name]
            )
            tables.ready[name] = pending[name].drop("refresh_no", "gid")
        map_concurrently(
            pending.spark,
            build_with_dependents,
            [dependent for dependent, source in dependencies.items() if source == name],
        )

    map_concurrently(
        pending.spark,
        build_with_dependents,
        [name for name, source in dependencies.items() if source not in dependencies],
    )
    return row_counts


def _load_registry(
    store: Version, manual: Collection[str] = ()
) -> tuple[dict[str, RegistryEntry], list[RegistryEntry]]:
    """Return the entries in refresh order, plus their initial history if the registry is new."""
    if REGISTRY in store:
        stored_entries = store[REGISTRY].toArrow().sort_by("seq_no").to_pylist()
        return {entry["mview_name"]: entry for entry in stored_entries}, []
    entries = {
        name: {
            "mview_name": name,
            "seq_no": seq_no,
            "refresh_no": 0,
            "refresh_type": "M" if name in manual else "A",
            "modify_dt": datetime.now(timezone.utc),
        }
        for seq_no, name in enumerate(DERIVATIONS, 1)
    }
    return entries, [{**entry, "operation": "I"} for entry in entries.values()]


def _write_registry(
    pending: Transaction,
    entries: Mapping[str, RegistryEntry],
    history: list[RegistryEntry],
) -> None:
    def to_table_dict(
        name: str, rows: Collection[RegistryEntry]
    ) -> dict[str, DataFrame]:
        return {name: create_literal_df(pending.spark, rows, SCHEMAS[name])}

    pending.write(
        replace=to_table_dict(REGISTRY, entries.values()),
        append=to_table_dict(REGISTRY_HISTORY, history),
    )


def _validate_table_names(names: Collection[str], known_names: Collection[str]) -> None:
    unknown_names = [name for name in names if name not in known_names]
    if unknown_names:
        raise ValueError(f"not a registered derived table: {', '.join(unknown_names)}")
