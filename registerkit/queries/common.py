"""Default timestamps and input loaders shared by the queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from registerkit.jobs.setup import adopt_tables
from registerkit.model import AREA_TABLES, REGISTER, STATISTICS
from registerkit.plans.derived import DerivedTables
from registerkit.plans.register import Register
from registerkit.session import new_folder
from registerkit.sources.store import Store
from registerkit.sources.tables import TableFolder

# The register is queried at AS_OF and compared with YEAR_BEFORE; NOW is the ledger's current time.
AS_OF = datetime(2025, 1, 1)
YEAR_BEFORE = datetime(2024, 1, 1)
NOW = datetime(2025, 6, 1, tzinfo=timezone.utc)

REGISTER_AND_AREAS = (*REGISTER, *AREA_TABLES)


def create_working_store(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = ()
) -> Store:
    """Create a store initialized with the given input tables."""
    return adopt_tables(
        TableFolder(spark, data_dir), new_folder(spark, "store"), table_names
    )


def load_register_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> Register:
    """Load the input tables as a point-in-time view of the register."""
    return Register(TableFolder(spark, data_dir), as_of)


def build_derived_tables_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DerivedTables:
    """Build the derived tables as lazy plans, so lookups benefit from column pruning."""
    return DerivedTables(load_register_as_of(spark, data_dir, as_of))


def read_delivery_statistics(store: Store) -> DataFrame:
    """Return the post-load size and number of duplicates removed per delivery and table."""
    return store[STATISTICS].select(
        "file_id", "table_name", "row_count", "max_gid", "dup_count"
    )
