"""Shared helpers for building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def row_hash(columns: Iterable[str]) -> str:
    """Build a 64-bit hash of the columns that, unlike Spark's own, accounts for null positions."""
    return f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"


def string_literals(*values: str) -> str:
    """Format the values as escaped, comma-separated SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def per_table_value(values: Mapping[str, int]) -> str:
    """Build an expression that maps the row's ``table_name`` to its value, defaulting to 0.

    Over a union of tagged tables this constant-folds to one literal per table, so predicates that
    use it are still pushed down to the Parquet scans.
    """
    cases = " ".join(
        f"WHEN {string_literals(name)} THEN {value}L" for name, value in values.items()
    )
    return f"CASE table_name {cases} ELSE 0L END" if cases else "0L"


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal to compare with the timezone-naive validity periods."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Build a ``TIMESTAMP_LTZ`` literal, treating a naive ``timestamp`` as UTC."""
    tz_aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    return f"TIMESTAMP_LTZ '{tz_aware.isoformat()}'"
