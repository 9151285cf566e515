"""Queries on the building tables, which a store only maintains once they are declared."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registerkit.functions.geometry import vertex_count
from registerkit.jobs.deduplicate import deduplicate_tables
from registerkit.jobs.rollback import unarchive
from registerkit.model import ARCHIVE, BUILDING_TABLES, BUILDINGS, ID
from registerkit.operators.relational import union_all, union_tagged
from registerkit.plans import buildings
from registerkit.plans.addresses import addresses
from registerkit.plans.statistics import get_latest_file_id
from registerkit.queries.common import AS_OF, load_register_as_of, create_working_store

BUILDING_SUMMARY = "building_summary"


def deduplicate_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the buildings and their links, and return both retained and archived rows."""
    store = create_working_store(spark, data_dir, BUILDING_TABLES)
    if (file_id := get_latest_file_id(store, BUILDING_TABLES)) is not None:
        deduplicate_tables(store, file_id, BUILDING_TABLES.values())
    retained = union_tagged({name: store[name] for name in BUILDING_TABLES})
    metadata_columns = {"table_name": "table_name", "archived_under": "file_id"}
    archived = unarchive(store[ARCHIVE], BUILDING_TABLES[BUILDINGS], **metadata_columns)
    return union_all([retained, archived]).select(
        "table_name",
        "gid",
        ID,
        "archived_under",
        "bouwjaar",
        "status",
        "gerelateerdpand",
        vertex_count("geovlak").alias("vertex_count"),
    )


def building_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish every existing building with its footprint, dwellings, addresses and municipality."""
    register = load_register_as_of(spark, data_dir, as_of)
    store = create_working_store(spark, data_dir)
    summary = buildings.building_summary(register, addresses(register))
    with store.transaction() as txn:
        txn.write(replace={BUILDING_SUMMARY: summary})
    return store[BUILDING_SUMMARY]
