"""Declare additional tables, such as buildings, to be managed by a store."""

from __future__ import annotations

from collections.abc import Iterable

from registerkit.model import REGISTER, TableSpec
from registerkit.sources.store import Store, TableMetadata, Version

_DECLARED_KEYS = "declared_keys"


def declare_tables(store: Store, specs: Iterable[TableSpec]) -> None:
    """Include the given tables in future delivery deduplication and rollbacks.

    Each table needs ``gid`` and ``file_id`` columns. Tables not yet in the store are created empty.
    """
    with store.transaction() as pending:
        for spec in (spec for spec in specs if spec.name not in REGISTER):
            pending.tables.setdefault(
                spec.name, TableMetadata(spec.schema.toNullable())
            )
            declared_keys = pending.state.get(_DECLARED_KEYS, {})
            pending.state[_DECLARED_KEYS] = {**declared_keys, spec.name: list(spec.key)}


def declared_tables(version: Version) -> dict[str, TableSpec]:
    """Return the specs of tables declared in addition to the built-in register tables."""
    return {
        name: TableSpec(name, version.tables[name].schema, key=tuple(key_cols))
        for name, key_cols in version.state.get(_DECLARED_KEYS, {}).items()
    }


def get_register_specs(version: Version) -> dict[str, TableSpec]:
    """Return the specs of all tables a delivery can load into, both built-in and declared."""
    return {**REGISTER, **declared_tables(version)}
