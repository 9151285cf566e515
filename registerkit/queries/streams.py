"""Queries that run each streaming job over all available input and then stop it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit import model
from registerkit.jobs.declare import declare_tables
from registerkit.jobs.deduplicate import deduplicate_register
from registerkit.jobs.load import with_record_ids
from registerkit.jobs.refresh import refresh_table
from registerkit.model import BUSINESS_KEY, END, NUMBERS
from registerkit.operators.relational import union_tagged
from registerkit.plans.addresses import HOUSE_COLUMNS
from registerkit.plans.register import get_version_keys
from registerkit.queries.common import AS_OF, REGISTER_AND_AREAS, create_working_store
from registerkit.sources.tables import TableFolder
from registerkit.streaming import deliveries
from registerkit.streaming.current import current_table_name, stream_current_versions
from registerkit.streaming.geocoding import ANSWERS_TABLE, stream_geocoding
from registerkit.streaming.ledger import stream_changes
from registerkit.streaming.receipts import RECEIPTS_TABLE


def stream_deliveries(
    spark: SparkSession, data_dir: str, refresh_at: datetime | None = None
) -> DataFrame:
    """Stream raw records into the deduplicated register; return its rows and their origin."""
    store = create_working_store(spark, data_dir, [*REGISTER_AND_AREAS, model.LEDGER])
    deduplicate_register(store)
    raw = TableFolder(spark, data_dir).stream(model.DELTA_RECORDS)
    deliveries.stream_deltas(raw, store, refresh_at).awaitTermination()
    return with_record_ids(
        get_version_keys(store, END), store[model.LOAD_LOG]
    ).selectExpr(
        "table_name",
        "IF(record_id IS NULL, 'register', 'delta') AS origin",
        "coalesce(record_id, gid) AS origin_id",
        "file_id",
        *BUSINESS_KEY,
        END,
    )


def stream_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ZIP deliveries into the deduplicated register and building tables; return all rows."""
    store = create_working_store(spark, data_dir, [*model.KNOWN_TABLES, model.LEDGER])
    declare_tables(store, model.BUILDING_TABLES.values())
    deduplicate_register(store)
    archives = TableFolder(spark, data_dir).stream(model.DELIVERY_ARCHIVES)
    deliveries.stream_archives(archives, store).awaitTermination()
    return union_tagged({name: store[name] for name in model.KNOWN_TABLES}).select(
        "table_name",
        "gid",
        "file_id",
        *BUSINESS_KEY,
        END,
        "hoofdadres",
        "nevenadres",
        "bouwjaar",
        "gerelateerdpand",
    )


def stream_archive_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ZIP deliveries into an empty register and return the receipt for each archive."""
    store = create_working_store(spark, data_dir, [model.LEDGER])
    archives = TableFolder(spark, data_dir).stream(model.DELIVERY_ARCHIVES)
    deliveries.stream_archives(
        archives, store, model.BUILDING_TABLES.values()
    ).awaitTermination()
    return store[RECEIPTS_TABLE]


def stream_duplicate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream house numbers into an empty store; return each superseded row with its successor."""
    store = create_working_store(spark, data_dir)
    house_numbers = TableFolder(spark, data_dir).stream(NUMBERS)
    deliveries.stream_versions(house_numbers, store, NUMBERS).awaitTermination()
    return store[model.ARCHIVE].select("gid", *BUSINESS_KEY, "replaced_by", "file_id")


def stream_current_house_numbers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream house number versions and return the current row for each house number."""
    store = create_working_store(spark, data_dir)
    house_numbers = TableFolder(spark, data_dir).stream(NUMBERS)
    stream_current_versions(house_numbers, store, NUMBERS, as_of).awaitTermination()
    return store[current_table_name(NUMBERS)].select(
        model.ID, "gid", *HOUSE_COLUMNS, "gerelateerdeopenbareruimte"
    )


def stream_delivery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of total and invalid records per delivery and table."""
    store = create_working_store(spark, data_dir)
    raw = TableFolder(spark, data_dir).stream(model.DELTA_RECORDS)
    deliveries.stream_progress(raw, store).awaitTermination()
    return store[deliveries.DELIVERY_PROGRESS]


def stream_ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream; return the ledger with per-row update counts, excluding no-ops."""
    store = create_working_store(spark, data_dir, [model.LEDGER])
    changes = TableFolder(spark, data_dir).stream(model.LEDGER_CHANGES)
    stream_changes(changes, store).awaitTermination()
    update_counts = (
        store[model.LEDGER_HISTORY]
        .groupBy("file_id")
        .agg(F.expr("count_if(operation = 'U') AS update_count"))
    )
    return store[model.LEDGER].join(update_counts, "file_id")


def stream_geocode_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the geocoding table and geocode each streamed address request exactly once."""
    store = create_working_store(spark, data_dir, REGISTER_AND_AREAS)
    refresh_table(store, "geo_adres", as_of)
    stream_geocoding(
        TableFolder(spark, data_dir).stream(model.REQUESTS), store
    ).awaitTermination()
    return store[ANSWERS_TABLE]
