"""Maintain the address table incrementally by recomputing only the rows a delivery affects.

Every address row belongs to one house number. Addresses are recomputed for all house numbers
linked to the delivery through any version of any row. Those that changed are deleted and
reinserted, so a merge writes only the changes and shuffles little more than the affected rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from registerkit import model
from registerkit.model import ID, Tables
from registerkit.operators.bloom import bloom_semi_join
from registerkit.operators.changes import compute_change_set
from registerkit.operators.relational import union_all
from registerkit.plans.addresses import (
    ADDRESS_COLUMNS,
    addresses,
    get_street_town_pairs,
)
from registerkit.plans.register import Register, union_tables
from registerkit.session import checkpoint, scratch_table
from registerkit.sources.store import Store, removed_table

ADDRESS_ROWS = "address_row"
ADDRESS_CHANGE_SETS = "address_change_set"
_DERIVED_AT = "address_rows_as_of"
_NUMBER = ["nummeraanduiding"]

# Maps each table that links objects to house numbers to its house number foreign key.
_HOLDERS = {
    model.DWELLINGS: "hoofdadres",
    model.PLOTS: "hoofdadres",
    model.SECONDARY_ADDRESSES: "nevenadres",
}


def store_addresses(
    store: Store, as_of: datetime, tables: Tables | None = None
) -> None:
    """Write the full address table, without gids, as the baseline for incremental merges.

    Addresses are derived from the store, or from ``tables`` (e.g. an earlier version) if given.
    """
    register = Register(store if tables is None else tables, as_of)
    address_df = addresses(register, sites=get_street_town_pairs(register))
    with store.transaction() as pending:
        pending.write(replace={ADDRESS_ROWS: _with_since_version(address_df, store)})
        pending.state[_DERIVED_AT] = as_of.isoformat()


def merge_delivery(store: Store, file_id: int) -> None:
    """Merge a loaded delivery into the stored addresses and record the change set.

    Idempotent: merging the same delivery again is a no-op.
    """
    if _DERIVED_AT not in store.state:
        raise ValueError("there are no stored addresses to merge into")
    as_of = datetime.fromisoformat(store.state[_DERIVED_AT])
    affected_ids = scratch_table(find_affected_house_numbers(store, file_id))
    new_df = checkpoint(
        addresses(
            Register(_filter_to_house_numbers(store, affected_ids), as_of)
        ).select(*ADDRESS_COLUMNS)
    )

    join_keys = affected_ids.withColumnRenamed(ID, "nummeraanduiding")
    old_df = checkpoint(bloom_semi_join(store[ADDRESS_ROWS], join_keys, _NUMBER))
    change_set = scratch_table(
        compute_change_set(old_df.select(*ADDRESS_COLUMNS), new_df)
    )
    if change_set.isEmpty():
        return
    old_df, new_df = (
        bloom_semi_join(df, change_set, _NUMBER) for df in (old_df, new_df)
    )
    with store.transaction() as pending:
        pending.write(
            append={
                ADDRESS_ROWS: _with_since_version(new_df, store),
                removed_table(ADDRESS_ROWS): old_df.select(
                    *_NUMBER, "since_version"
                ).distinct(),
                ADDRESS_CHANGE_SETS: change_set.selectExpr(
                    f"{file_id}L AS file_id", "*"
                ),
            }
        )


def find_affected_house_numbers(tables: Tables, file_id: int) -> DataFrame:
    """Return the ``identificatie`` of each house number whose addresses the delivery may change."""

    def get_delivered_ids(*names: str) -> DataFrame:
        return (
            union_tables(tables, names, ID, "file_id")
            .filter(f"file_id = {file_id}")
            .select(ID)
        )

    town_ids = get_delivered_ids(model.TOWNS)
    town_street_ids = _find_referencing_ids(
        tables[model.STREETS], "gerelateerdewoonplaats", town_ids
    )
    street_ids = scratch_table(get_delivered_ids(model.STREETS).union(town_street_ids))
    # The version that an object's stored address was derived from may have been archived since.
    stored_refs = tables[ADDRESS_ROWS].select("adresseerbaarobject", "nummeraanduiding")
    all_refs = _house_number_references(tables).union(stored_refs)
    return union_all(
        [
            get_delivered_ids(model.NUMBERS),
            _find_referencing_ids(
                tables[model.NUMBERS], "gerelateerdeopenbareruimte", street_ids
            ),
            _find_referencing_ids(
                tables[model.NUMBERS], "gerelateerdewoonplaats", town_ids
            ),
            _find_referencing_ids(
                all_refs.toDF("holder", ID), "holder", get_delivered_ids(*_HOLDERS)
            ),
        ]
    ).distinct()


def _with_since_version(df: DataFrame, store: Store) -> DataFrame:
    return df.selectExpr(*ADDRESS_COLUMNS, f"{store.version + 1}L AS since_version")


def _filter_to_house_numbers(tables: Tables, number_ids: DataFrame) -> Tables:
    """Filter the register to the given house numbers and the objects that ever referenced them.

    All versions of each entity are kept, so cleaning gives the same result as on the full register.
    """
    object_ids = scratch_table(
        _find_referencing_ids(
            _house_number_references(tables), "number", number_ids
        ).distinct()
    )
    return {
        **{
            name: tables[name]
            for name in (model.STREETS, model.TOWNS, *model.AREA_TABLES)
        },
        **{name: bloom_semi_join(tables[name], object_ids, [ID]) for name in _HOLDERS},
        model.NUMBERS: bloom_semi_join(tables[model.NUMBERS], number_ids, [ID]),
    }


def _house_number_references(tables: Tables) -> DataFrame:
    return union_all(
        tables[name].selectExpr(ID, f"{column} AS number")
        for name, column in _HOLDERS.items()
    )


def _find_referencing_ids(
    df: DataFrame, column: str, target_ids: DataFrame
) -> DataFrame:
    """Return the ``identificatie`` of the rows whose ``column`` value is in ``target_ids``."""
    join_keys = target_ids.withColumnRenamed(ID, column)
    return bloom_semi_join(
        df.filter(f"{column} IS NOT NULL"), join_keys, [column]
    ).select(ID)
