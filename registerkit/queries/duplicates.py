"""Queries for deduplication and duplicate metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.functions.sql import per_table_value
from registerkit.jobs import deduplicate
from registerkit.model import (
    ARCHIVE,
    BUSINESS_KEY,
    END,
    KEYED_TABLES,
    REGISTER,
    STATISTICS,
)
from registerkit.operators import dedup
from registerkit.plans import checks, statistics
from registerkit.plans.inflation import address_inflation
from registerkit.plans.register import TAGGED_KEY, get_version_keys
from registerkit.queries.common import (
    AS_OF,
    load_register_as_of,
    read_delivery_statistics,
    create_working_store,
)
from registerkit.sources.tables import TableFolder


def deduplicate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates introduced by the latest delivery and return the archived rows."""
    store = create_working_store(spark, data_dir, KEYED_TABLES)
    deduplicate.deduplicate_delivery(store)
    return store[ARCHIVE].drop("replaced_by")


def deduplicate_full_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the register and return each retained row with its removed duplicate count."""
    store = create_working_store(spark, data_dir, KEYED_TABLES)
    deduplicate.deduplicate_register(store)
    removed_counts_df = (
        store[ARCHIVE].groupBy("table_name", F.expr("replaced_by AS gid")).count()
    )
    return (
        get_version_keys(store, END)
        .join(removed_counts_df, ["table_name", "gid"], "left")
        .selectExpr(
            "table_name",
            "gid",
            "file_id",
            *BUSINESS_KEY,
            END,
            "coalesce(count, 0) AS removed_copies",
        )
    )


def delivery_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record table sizes per delivery and return them with the deduplication high-water mark."""
    store = create_working_store(spark, data_dir, REGISTER)
    deduplicate.record_statistics(store)
    return statistics.with_previous_high_water_mark(store[STATISTICS]).drop("dup_count")


def replay_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store as if each delivery had been deduplicated; return per-delivery counts."""
    store = create_working_store(spark, data_dir, REGISTER)
    deduplicate.replay_deliveries(store)
    return read_delivery_statistics(store)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate business keys and affected rows per table."""
    return statistics.duplicate_report(TableFolder(spark, data_dir))


def delivery_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run deduplication of the latest delivery; return duplicate keys and the gids to keep."""
    tables = TableFolder(spark, data_dir)
    duplicate_keys_df = dedup.find_duplicate_keys(
        get_version_keys(tables),
        TAGGED_KEY,
        per_table_value(statistics.get_latest_high_water_marks(tables)),
    )
    return duplicate_keys_df.select(
        "table_name", "winner_gid", *BUSINESS_KEY, "new_rows", "old_rows"
    )


def batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys duplicated within the latest delivery, which indicate a supplier error."""
    tables = TableFolder(spark, data_dir)
    return dedup.find_batch_duplicates(
        get_version_keys(tables),
        TAGGED_KEY,
        per_table_value(statistics.get_latest_high_water_marks(tables)),
    )


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored versions resent in the latest delivery as corrections or exact duplicates."""
    tables = TableFolder(spark, data_dir)
    high_water_marks = per_table_value(statistics.get_latest_high_water_marks(tables))
    return dedup.find_cross_batch_duplicates(
        get_version_keys(tables), TAGGED_KEY, high_water_marks
    )


def duplicate_payload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate's changed columns to distinguish exact duplicates from overwrites."""
    return checks.find_duplicate_payload_changes(TableFolder(spark, data_dir))


def duplicate_address_inflation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count address rows per municipality before and after deduplication."""
    return address_inflation(load_register_as_of(spark, data_dir, as_of))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entities and versions after each delivery to monitor duplicate growth."""
    return statistics.approx_distinct_keys(TableFolder(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in days between validity start and arrival for each delivery's rows."""
    return statistics.approx_delivery_lag(TableFolder(spark, data_dir))
