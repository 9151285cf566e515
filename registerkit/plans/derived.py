"""Definitions of the ten derived tables, including their dependencies and sort order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from registerkit.model import TOWNS
from registerkit.operators.numbering import assign_dense_ids
from registerkit.plans import addresses, boundaries, gazetteers
from registerkit.plans.register import Register
from registerkit.session import checkpoint, map_concurrently

# Unpublished intermediates that are expensive to compute and each feed several published tables.
NUMBERED_LINKS = "numbered_links"
TOWN_STRETCHES = "town_stretches"
INTERMEDIATES = {
    NUMBERED_LINKS: addresses.numbered_links,
    TOWN_STRETCHES: boundaries.town_stretches,
}


class DerivedTables:
    """Derived tables by name, taken from ``ready`` if present and otherwise built as lazy plans.

    Lookups accept any table mapping, so this class is interchangeable with a refreshed store.
    """

    def __init__(
        self, register: Register, ready: Mapping[str, DataFrame] | None = None
    ):
        self.register = register
        self.ready = dict(ready or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.ready:
            return self.ready[name]
        if name in INTERMEDIATES:
            return INTERMEDIATES[name](self.register)
        return DERIVATIONS[name].build(self)

    def computed(self, *names: str) -> DerivedTables:
        """Checkpoint the named tables concurrently and return a copy that reuses the results."""
        spark = self.register[TOWNS].sparkSession
        tables = map_concurrently(spark, lambda name: checkpoint(self[name]), names)
        return DerivedTables(self.register, {**self.ready, **dict(zip(names, tables))})


@dataclass(frozen=True)
class Derivation:
    """Definition of a derived table. ``source`` names its dependency other than the register."""

    build: Callable[[DerivedTables], DataFrame]
    order_by: Sequence[str]
    source: str | None = None
    # Adds columns after the rows are numbered, which keeps them out of the sort.
    finish: Callable[[DataFrame], DataFrame] = lambda df: df


# Listed in refresh order.
DERIVATIONS = {
    "gemeente": Derivation(
        lambda tables: boundaries.municipalities(
            tables.register, tables[TOWN_STRETCHES]
        ),
        ("gemeentecode", "gemeentenaam"),
        TOWN_STRETCHES,
    ),
    "provincie": Derivation(
        lambda tables: boundaries.provinces(tables.register, tables[TOWN_STRETCHES]),
        ("provinciecode", "provincienaam"),
        TOWN_STRETCHES,
    ),
    "adres": Derivation(
        lambda tables: addresses.addresses(
            tables.register,
            tables[NUMBERED_LINKS],
            addresses.get_street_town_pairs(tables.register),
        ),
        addresses.ADDRESS_TEXT_COLUMNS,
        NUMBERED_LINKS,
        addresses.with_search_tokens,
    ),
    "geo_adres": Derivation(
        lambda tables: addresses.geo_addresses(tables.register, tables[NUMBERED_LINKS]),
        [
            addresses.GEO_NAMES.get(name, name)
            for name in addresses.ADDRESS_TEXT_COLUMNS
        ],
        NUMBERED_LINKS,
    ),
    "geo_postcode6": Derivation(
        lambda tables: gazetteers.geo_postcode6(tables["geo_adres"]),
        gazetteers.POSTCODE_KEY,
        "geo_adres",
    ),
    "geo_postcode4": Derivation(
        lambda tables: gazetteers.geo_postcode4(tables["geo_postcode6"]),
        gazetteers.TOWN_KEY,
        "geo_postcode6",
    ),
    "geo_straatnaam": Derivation(
        lambda tables: gazetteers.geo_streets(tables["geo_postcode6"]),
        gazetteers.STREET_KEY,
        "geo_postcode6",
    ),
    "geo_woonplaats": Derivation(
        lambda tables: gazetteers.geo_towns(tables.register), gazetteers.TOWN_KEY
    ),
    "geo_gemeente": Derivation(
        lambda tables: gazetteers.geo_municipalities(
            tables.register, tables["gemeente"]
        ),
        gazetteers.MUNICIPALITY_KEY,
        "gemeente",
    ),
    "geo_provincie": Derivation(
        lambda tables: gazetteers.geo_provinces(
            tables.register, tables[TOWN_STRETCHES]
        ),
        ("provincie",),
        TOWN_STRETCHES,
    ),
}


def number_rows(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Assign gids 1..N in sort order, breaking ties on the other columns for determinism."""
    geometry_sort_keys = {
        "geopunt": [f"geopunt.{axis}" for axis in "xyz"],
        "geovlak": [],
    }
    tiebreakers = [
        key
        for name in df.columns
        if name not in order_by
        for key in geometry_sort_keys.get(name, [name])
    ]
    return assign_dense_ids(df, [*order_by, *tiebreakers])


def add_refresh_number(df: DataFrame, refresh_no: int) -> DataFrame:
    """Prepend a ``refresh_no`` column identifying the refresh that produced the rows."""
    return df.selectExpr(f"{refresh_no} AS refresh_no", "*")
