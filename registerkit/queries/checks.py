"""Data-quality reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registerkit.plans import address_checks, checks
from registerkit.queries.common import (
    AS_OF,
    build_derived_tables_as_of,
    load_register_as_of,
)
from registerkit.sources.tables import TableFolder


def register_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register rows that violate a not-null, allowed-values or conditional constraint."""
    return checks.find_rule_violations(TableFolder(spark, data_dir))


def multiple_current_versions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find entities that still have multiple current versions after deduplication."""
    return checks.find_multiple_current_versions(
        load_register_as_of(spark, data_dir, as_of)
    )


def repeated_addresses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find duplicate addresses: the same street, number, letter and suffix under different ids."""
    return checks.find_duplicate_addresses(load_register_as_of(spark, data_dir, as_of))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference ids that were never delivered."""
    return checks.find_dangling_references(TableFolder(spark, data_dir))


def validity_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between the validity periods of consecutive versions."""
    return checks.find_validity_gaps_and_overlaps(TableFolder(spark, data_dir))


def dropped_address_links(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report why an existing object, or one of its addresses, is missing from the address table."""
    return address_checks.find_dropped_address_links(
        load_register_as_of(spark, data_dir, as_of)
    )


def truncated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are truncated to fit the published column widths."""
    return checks.find_truncated_values(TableFolder(spark, data_dir))


def dwellings_outside_town(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find dwellings whose point geometry lies outside the town in their address."""
    return address_checks.dwellings_outside_town(
        load_register_as_of(spark, data_dir, as_of)
    )


def town_overrides(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find house numbers with a town override, where the two address tables can differ."""
    return address_checks.town_overrides(load_register_as_of(spark, data_dir, as_of))


def postcode_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count addresses that requiring a postcode would drop, per municipality and object type."""
    return address_checks.compute_postcode_coverage(
        build_derived_tables_as_of(spark, data_dir, as_of)["adres"]
    )
