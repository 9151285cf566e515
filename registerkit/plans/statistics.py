"""Row counts, high-water marks and duplicate counts per register table and delivery.

Rows are aggregated to one per table and delivery before any window function runs, so a window
partition never has more rows than there are deliveries.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from registerkit import model
from registerkit.functions.formats import to_utc_timestamp_ntz
from registerkit.functions.sql import all_not_null, string_literals
from registerkit.model import BUSINESS_KEY, KEYED_TABLES, REGISTER, Tables
from registerkit.operators.quality import check_unique
from registerkit.operators.relational import pad_missing_groups
from registerkit.plans.register import TAGGED_KEY, union_tables, get_version_keys

IS_KEYED = f"table_name IN ({string_literals(*KEYED_TABLES)})"
_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY table_name ORDER BY file_id ROWS UNBOUNDED PRECEDING)"
)
# 2**16 HyperLogLog registers give a standard error of 0.4% at 32 kB per sketch.
_SKETCH_BITS = 16


def compute_table_stats(
    tables: Tables, table_names: Collection[str] = REGISTER, *extra_aggs: Column
) -> DataFrame:
    """Return ``(table_name, row_count, max_gid)`` and ``extra_aggs``; empty tables get zeros."""
    return (
        pad_missing_groups(
            union_tables(tables, table_names, "gid", "file_id"),
            "table_name",
            table_names,
        )
        .groupBy("table_name")
        .agg(
            F.expr("count(gid) AS row_count"),
            F.expr("coalesce(max(gid), 0) AS max_gid"),
            *extra_aggs,
        )
    )


def compute_delivery_stats(
    tables: Tables, table_names: Collection[str], file_id: int
) -> DataFrame:
    """Compute per-table statistics for a delivery that has just been loaded."""
    table_stats = compute_table_stats(
        tables, table_names, F.expr(f"count_if(file_id = {file_id}) AS new_rows")
    )
    return table_stats.selectExpr(f"{file_id}L AS file_id", "*")


def get_latest_file_id(
    tables: Tables, table_names: Collection[str] = KEYED_TABLES
) -> int | None:
    """Return the highest ``file_id`` across the tables, or None if they are all empty."""
    return (
        union_tables(tables, table_names, "file_id")
        .selectExpr("max(file_id)")
        .first()[0]
    )


def get_latest_high_water_marks(tables: Tables) -> dict[str, int]:
    """Compute each keyed table's high-water mark before the latest delivery, from its rows."""
    return {
        row.table_name: row.mark
        for row in of_delivery(compute_delivery_history(tables))
    }


def of_delivery(
    statistics: DataFrame,
    file_id: int | None = None,
    table_names: Collection[str] = KEYED_TABLES,
) -> list[Row]:
    """Collect the per-table statistics and ``mark`` of a delivery, by default the latest."""
    stats_with_marks = with_previous_high_water_mark(statistics).filter(
        f"table_name IN ({string_literals(*table_names)})"
    )
    if file_id is not None:
        stats_with_marks = stats_with_marks.filter(f"file_id = {file_id}")
    return stats_with_marks.orderBy(F.desc("file_id")).take(len(table_names))


def compute_table_growth(df: DataFrame) -> DataFrame:
    """Compute table growth from ``(table_name, gid, file_id)`` rows.

    Returns one row per delivery and register table, with ``new_rows`` and the cumulative
    ``row_count`` and ``max_gid``. ``loaded`` is true if the delivery added rows to a keyed table.
    """
    increments = df.groupBy("file_id", "table_name").agg(
        F.expr("struct(count(*) AS rows, max(gid) AS gid) AS sizes")
    )
    per_delivery = increments.groupBy("file_id").agg(
        F.expr("map_from_entries(collect_list(struct(table_name, sizes))) AS brought"),
        F.expr(f"bool_or({IS_KEYED}) AS loaded"),
    )
    delivery_table_pairs = per_delivery.selectExpr(
        "*", f"explode(array({string_literals(*REGISTER)})) AS table_name"
    )
    new_rows_expr = "coalesce(brought[table_name].rows, 0)"
    return delivery_table_pairs.selectExpr(
        "file_id",
        "table_name",
        "loaded",
        f"{new_rows_expr} AS new_rows",
        f"sum({new_rows_expr}) {_CUMULATIVE_WINDOW} AS row_count",
        f"coalesce(max(brought[table_name].gid) {_CUMULATIVE_WINDOW}, 0) AS max_gid",
    )


def compute_delivery_history(tables: Tables) -> DataFrame:
    """Compute statistics for all loaded deliveries from tables that were never deduplicated."""
    history = compute_table_growth(
        union_tables(tables, REGISTER, "gid", "file_id")
    ).filter("loaded")
    return history.drop("loaded").selectExpr("*", "CAST(NULL AS bigint) AS dup_count")


def adjust_for_removals(history: DataFrame, removals: DataFrame) -> DataFrame:
    """Adjust :func:`compute_table_growth` for the rows each ``file_id`` removed per table."""
    removal_counts = removals.groupBy("file_id", "table_name").count()
    return history.join(removal_counts, ["file_id", "table_name"], "left").withColumns(
        {
            "row_count": F.expr(
                f"row_count + coalesce(count, 0) - coalesce(sum(count) {_CUMULATIVE_WINDOW}, 0)"
            ),
            "dup_count": F.expr(f"IF({IS_KEYED}, coalesce(count, 0), NULL)"),
        }
    )


def with_previous_high_water_mark(statistics: DataFrame) -> DataFrame:
    """Add ``mark``: the table's highest gid after delivery ``file_id - 1``.

    After a gap in the file ids the mark is 0, so deduplication scans the whole table.
    """
    previous_marks = statistics.selectExpr(
        "file_id + 1 AS file_id", "table_name", "max_gid AS mark"
    )
    return statistics.join(previous_marks, ["file_id", "table_name"], "left").fillna(
        {"mark": 0}
    )


def duplicate_report(tables: Tables) -> DataFrame:
    """Count duplicate business keys and their rows per keyed table, treating nulls as equal."""
    duplicates = check_unique(get_version_keys(tables), TAGGED_KEY).select(
        "table_name", "row_count"
    )
    return (
        pad_missing_groups(duplicates, "table_name", KEYED_TABLES)
        .groupBy("table_name")
        .agg(
            F.expr("count(row_count) AS dup_keys"),
            F.expr("coalesce(sum(row_count), 0) AS dup_count"),
        )
    )


def count_duplicates_per_delivery(tables: Tables) -> DataFrame:
    """Return ``(file_id, dup_count)`` partial counts of rows that duplicate an earlier row.

    Sum them to get each delivery's total. Every row contributes +1 and the first row of each
    key also contributes -1, which avoids a join.
    """
    keys = get_version_keys(tables).filter(all_not_null(BUSINESS_KEY))
    first_occurrences = keys.groupBy(*TAGGED_KEY).agg(
        F.expr("min_by(file_id, gid) AS file_id")
    )
    return keys.selectExpr("file_id", "1L AS dup_count").union(
        first_occurrences.selectExpr("file_id", "-1L")
    )


def approx_distinct_keys(tables: Tables) -> DataFrame:
    """Estimate cumulative distinct versions and entities by merging per-delivery HLL sketches."""
    has_complete_key = all_not_null(BUSINESS_KEY)
    sketches = (
        get_version_keys(tables)
        .selectExpr(
            "table_name",
            "file_id",
            f"IF({has_complete_key}, xxhash64({', '.join(BUSINESS_KEY)}), NULL) AS version",
            f"IF({has_complete_key}, {model.ID}, NULL) AS thing",
        )
        .groupBy("table_name", "file_id")
        .agg(
            F.expr("count(version) AS new_rows"),
            F.expr(f"hll_sketch_agg(version, {_SKETCH_BITS}) AS versions"),
            F.expr(f"hll_sketch_agg(thing, {_SKETCH_BITS}) AS things"),
        )
    )
    return sketches.selectExpr(
        "table_name",
        "file_id",
        f"sum(new_rows) {_CUMULATIVE_WINDOW} AS row_count",
        f"hll_sketch_estimate(hll_union_agg(versions) {_CUMULATIVE_WINDOW}) AS key_estimate",
        f"hll_sketch_estimate(hll_union_agg(things) {_CUMULATIVE_WINDOW}) AS id_estimate",
    )


def approx_delivery_lag(tables: Tables) -> DataFrame:
    """Compute min, max and approximate quantiles of the days from validity start to delivery.

    The delivery date is constant within a group, so it is added after aggregating.
    """
    age_stats = (
        get_version_keys(tables)
        .filter(f"{model.BEGIN} IS NOT NULL")
        .selectExpr(
            "table_name", "file_id", f"-unix_date(to_date({model.BEGIN})) AS age"
        )
        .groupBy("table_name", "file_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(age) AS least"),
            F.expr("max(age) AS most"),
            F.expr("percentile_approx(age, array(0.5, 0.9, 0.99), 2000) AS quantiles"),
        )
    )
    delivery_day = F.unix_date(F.to_date(to_utc_timestamp_ntz("modify_dt"))).alias(
        "day"
    )
    return age_stats.join(
        tables[model.LEDGER].select("file_id", delivery_day), "file_id"
    ).selectExpr(
        "table_name",
        "file_id",
        "row_count",
        "day + least AS min_lag",
        "day + most AS max_lag",
        *[
            f"day + quantiles[{i}] AS p{percentile}_lag"
            for i, percentile in enumerate((50, 90, 99))
        ],
    )
