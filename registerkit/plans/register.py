"""Point-in-time views of the register."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from registerkit.model import BUSINESS_KEY, KEYED_TABLES, KNOWN_TABLES, Tables
from registerkit.operators.dedup import drop_superseded_rows
from registerkit.operators.relational import union_tagged
from registerkit.operators.temporal import VALIDITY_MASK, filter_current_records

# The business key for a union of tables. The id comes first because it sorts fastest.
TAGGED_KEY = (*BUSINESS_KEY, "table_name")


@dataclass(frozen=True)
class Register:
    """Point-in-time views of ``tables`` at one or more ``as_of`` timestamps.

    Versions are deduplicated before filtering, because the surviving row may be the one that
    closes or withdraws the version. Set ``resolve_copies=False`` to keep duplicates.
    """

    tables: Tables
    as_of: datetime | Sequence[datetime]
    resolve_copies: bool = True

    def __getitem__(self, name: str) -> DataFrame:
        """Return all versions in a table."""
        table = self.tables[name]
        spec = KNOWN_TABLES.get(name)
        return (
            drop_superseded_rows(table, spec.key)
            if self.resolve_copies and spec and spec.key
            else table
        )

    def current(self, name: str, *columns: str) -> DataFrame:
        """Return the versions valid at ``as_of``, including withdrawn ones.

        ``columns`` are SQL expressions to select.
        """
        return keep(filter_current_records(self[name], self.as_of), *columns)

    def existing(self, name: str, *columns: str) -> DataFrame:
        """Return the versions valid at ``as_of`` that have a status and are not withdrawn."""
        spec = KNOWN_TABLES[name]
        return keep(
            filter_current_records(
                self[name], self.as_of, spec.status, [spec.withdrawn]
            ),
            *columns,
        )


def keep(df: DataFrame, *columns: str) -> DataFrame:
    """Select SQL expressions (default: all columns), keeping the ``in_force`` mask if present."""
    if not columns:
        return df
    return df.selectExpr(
        *columns, *([VALIDITY_MASK] if VALIDITY_MASK in df.columns else [])
    )


def union_tables(tables: Tables, names: Iterable[str], *columns: str) -> DataFrame:
    """Union ``columns`` across tables, tagged with ``table_name``, to process them in one pass."""
    return union_tagged({name: tables[name].selectExpr(*columns) for name in names})


def get_version_keys(
    tables: Tables, *extra_columns: str, names: Iterable[str] = KEYED_TABLES
) -> DataFrame:
    """Return the table name, gid, file_id and business key of every row in the keyed tables."""
    return union_tables(tables, names, "gid", "file_id", *BUSINESS_KEY, *extra_columns)
