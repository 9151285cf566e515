"""Create a store, either empty or from existing tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from registerkit.jobs.refresh import register_tables
from registerkit.model import AREA_TABLES, LEDGER, LEDGER_HISTORY, Tables
from registerkit.plans.ledger import build_initial_history
from registerkit.sources.store import Store
from registerkit.sources.tables import TableFolder


def create_store(spark: SparkSession, root: str, areas: Tables | None = None) -> Store:
    """Create an empty register with its ledger, history, statistics, archive and table registry.

    ``areas`` supplies the two municipality tables, which are not included in deliveries.
    """
    store = require_new_store(spark, root)
    with store.transaction() as txn:
        if areas is not None:
            txn.write(replace={name: areas[name] for name in AREA_TABLES})
    register_tables(store)
    return store


def adopt_tables(folder: TableFolder, root: str, names: Iterable[str]) -> Store:
    """Create a store from the named tables in a folder, without copying or modifying them."""
    store = require_new_store(folder.spark, root)
    with store.transaction() as txn:
        for name in names:
            txn.attach(name, folder.path(name))
        if LEDGER in txn:
            txn.write(append={LEDGER_HISTORY: build_initial_history(txn[LEDGER])})
    return store


def require_new_store(spark: SparkSession, root: str) -> Store:
    """Return the store at ``root``, raising if it already has a committed version."""
    store = Store(spark, root)
    if store.version:
        raise FileExistsError(f"there is a store at {store.root} already")
    return store
