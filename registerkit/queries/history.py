"""Historical and point-in-time queries on the register."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registerkit.model import NUMBERS
from registerkit.plans import history
from registerkit.queries.common import AS_OF, YEAR_BEFORE
from registerkit.sources.tables import TableFolder


def address_changes(
    spark: SparkSession,
    data_dir: str,
    old: datetime = YEAR_BEFORE,
    new: datetime = AS_OF,
) -> DataFrame:
    """Return the addresses inserted, updated or deleted between two timestamps."""
    return history.find_address_changes(TableFolder(spark, data_dir), old, new)


def address_stock_by_month(
    spark: SparkSession,
    data_dir: str,
    first: datetime = YEAR_BEFORE,
    last: datetime = AS_OF,
) -> DataFrame:
    """Count house numbers and objects per municipality on the first day of each month."""
    month_indices = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    month_starts = [datetime(index // 12, index % 12 + 1, 1) for index in month_indices]
    return history.compute_address_stock(TableFolder(spark, data_dir), month_starts)


def address_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's street name, house number and postcode per validity period."""
    return history.build_address_name_history(TableFolder(spark, data_dir))


def restated_number_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_BEFORE
) -> DataFrame:
    """Count house numbers at ``as_of``, restated for each delivery's late and corrected rows."""
    counts = history.compute_restated_counts(
        TableFolder(spark, data_dir), NUMBERS, as_of
    )
    return counts.withColumnRenamed("stock", "number_count")


def object_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group objects linked by shared addresses over time, for example through renumbering."""
    return history.build_object_lineage(TableFolder(spark, data_dir))
