"""Data quality checks for the register tables and the store's metadata tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit import model
from registerkit.functions.sql import all_not_null, timestamp_ntz_literal
from registerkit.functions.text import POSTCODE_PATTERN
from registerkit.model import BEGIN, END, ID, KEYED_TABLES, REGISTER, Tables
from registerkit.operators.dedup import drop_superseded_rows, find_payload_changes
from registerkit.operators.ordered import with_neighbours
from registerkit.operators.quality import check_references, check_rows, check_unique
from registerkit.operators.relational import union_all, union_tagged
from registerkit.operators.temporal import filter_current_records
from registerkit.plans.ledger import count_constraint_violations
from registerkit.plans.register import TAGGED_KEY, Register, get_version_keys
from registerkit.session import checkpoint

VERSION_RULES = {
    "key_null": all_not_null([model.INACTIVE, model.CORRECTION, BEGIN]),
    "end_before_begin": f"{END} >= {BEGIN}",
}
NUMBER_RULES = {
    **VERSION_RULES,
    "number_null": "huisnummer IS NOT NULL",
    "status_value": "nummeraanduidingstatus IN ('Naamgeving uitgegeven', 'Naamgeving ingetrokken')",
    "postcode_form": f"postcode RLIKE r'{POSTCODE_PATTERN}'",
}

_UNIQUE_KEYS = (
    (model.LEDGER_HISTORY, ["file_id", "version_no"]),
    (model.STATISTICS, ["file_id", "table_name"]),
    (model.ARCHIVE, ["table_name", "gid"]),
    (model.REGISTRY, ["mview_name"]),
)

# Primary and foreign keys per entity type, as (table, column) pairs.
_PRIMARY_KEYS = {
    "number": [(model.NUMBERS, ID)],
    "object": [(model.DWELLINGS, ID), (model.PLOTS, ID)],
    "street": [(model.STREETS, ID)],
    "town": [(model.TOWNS, ID)],
    "municipality": [(model.MUNICIPALITY_PROVINCES, "gemeentecode")],
}
_FOREIGN_KEYS = {
    "number": [
        (model.DWELLINGS, "hoofdadres"),
        (model.PLOTS, "hoofdadres"),
        (model.SECONDARY_ADDRESSES, "nevenadres"),
    ],
    "object": [(model.SECONDARY_ADDRESSES, ID)],
    "street": [(model.NUMBERS, "gerelateerdeopenbareruimte")],
    "town": [
        (model.NUMBERS, "gerelateerdewoonplaats"),
        (model.STREETS, "gerelateerdewoonplaats"),
        (model.TOWN_MUNICIPALITIES, "woonplaatscode"),
    ],
    "municipality": [(model.TOWN_MUNICIPALITIES, "gemeentecode")],
}


def find_rule_violations(tables: Tables) -> DataFrame:
    """Return one row per register record and violated rule."""
    violations = {
        name: check_rows(
            tables[name], NUMBER_RULES if name == model.NUMBERS else VERSION_RULES
        )
        for name in REGISTER
    }
    return union_tagged(
        {name: df.select("gid", "rule_name", ID) for name, df in violations.items()}
    )


def count_metadata_violations(store: Tables) -> DataFrame:
    """Count violating rows per constraint in a store's ledger, history, statistics and archive."""
    ledger = store[model.LEDGER]
    results = [
        count_constraint_violations(ledger).withColumn(
            "table_name", F.lit(model.LEDGER)
        )
    ]

    def add_result(name: str, rule: str, violations: DataFrame) -> None:
        results.append(
            violations.selectExpr(
                f"'{name}' AS table_name", f"'{rule}' AS rule_name", "row_count"
            )
        )

    for name, keys in _UNIQUE_KEYS:
        add_result(name, f"unique({', '.join(keys)})", check_unique(store[name], keys))
    for name in (model.STATISTICS, model.ARCHIVE):
        add_result(
            name,
            "known_delivery",
            check_references(store[name], ledger, {"file_id": "file_id"}),
        )
    violation_counts = union_all(results).filter("row_count > 0")
    return violation_counts.groupBy("table_name", "rule_name").agg(
        F.expr("sum(row_count) AS row_count")
    )


def find_dangling_references(tables: Tables) -> DataFrame:
    """Find referenced IDs that were never delivered, checking all foreign keys in one join."""

    def union_key_values(
        columns_by_entity: dict[str, list[tuple[str, str]]],
    ) -> DataFrame:
        return union_all(
            tables[table].selectExpr(
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                f"'{entity_type}' AS kind",
                f"{column} AS id",
            )
            for entity_type, columns in columns_by_entity.items()
            for table, column in columns
        )

    join_keys = {"kind": "kind", "id": "id"}
    group_by = ["table_name", "column_name"]
    missing = check_references(
        union_key_values(_FOREIGN_KEYS),
        union_key_values(_PRIMARY_KEYS),
        join_keys,
        group_by,
    )
    return missing.selectExpr(*group_by, "id AS missing_id", "row_count")


def find_truncated_values(tables: Tables) -> DataFrame:
    """Find values that exceed the width of their published column."""
    results = {}
    for table in (
        model.NUMBERS,
        model.STREETS,
        model.TOWNS,
        model.MUNICIPALITY_PROVINCES,
    ):
        widths = {
            name: model.COLUMN_WIDTHS[name]
            for name in model.SCHEMAS[table].names
            if name in model.COLUMN_WIDTHS
        }
        stack_args = ", ".join(
            f"'{name}', {name}, left({name}, {width})" for name, width in widths.items()
        )
        too_long = " OR ".join(
            f"length({name}) > {width}" for name, width in widths.items()
        )
        unpivot = f"stack({len(widths)}, {stack_args}) AS (column_name, full_value, cut_value)"
        results[table] = tables[table].filter(too_long).selectExpr(unpivot)
    truncated = union_tagged(results).filter("full_value != cut_value")
    return truncated.groupBy(*truncated.columns).agg(F.expr("count(*) AS row_count"))


def find_duplicate_payload_changes(tables: Tables) -> DataFrame:
    """List the columns in which each row dropped by deduplication differs from the retained row."""
    results = {}
    for name in KEYED_TABLES:
        payload_columns = [
            column for column in REGISTER[name].rest.names if column != "file_id"
        ]
        changes = find_payload_changes(
            tables[name], REGISTER[name].key, payload_columns
        )
        results[name] = changes.select("gid", ID, "winner_gid", "changed_columns")
    return union_tagged(results)


def find_multiple_current_versions(register: Register) -> DataFrame:
    """Find entities with multiple current versions, which cause fan-out in the address joins."""
    versions = drop_superseded_rows(get_version_keys(register.tables, END), TAGGED_KEY)
    return check_unique(
        filter_current_records(versions, register.as_of),
        ["table_name", ID],
        F.expr(
            f"count_if({END} = {timestamp_ntz_literal(register.as_of)}) AS ending_now"
        ),
        F.expr("min(gid) AS min_gid"),
        F.expr("max(gid) AS max_gid"),
    ).withColumnRenamed("row_count", "version_count")


def find_validity_gaps_and_overlaps(tables: Tables) -> DataFrame:
    """Find validity gaps and overlaps between consecutive active versions of an entity."""
    entity_key = [ID, "table_name"]
    order_by = [BEGIN, "gid"]
    versions = drop_superseded_rows(get_version_keys(tables, END), TAGGED_KEY)
    active = versions.filter(f"NOT {model.INACTIVE} AND {BEGIN} IS NOT NULL")
    periods = checkpoint(
        active.selectExpr(*entity_key, *order_by, f"{END} AS valid_to")
    )
    return (
        with_neighbours(
            periods, entity_key, order_by, after={"next_gid": "gid", "next_from": BEGIN}
        )
        .filter("next_gid IS NOT NULL AND NOT valid_to <=> next_from")
        .selectExpr(
            "table_name",
            "gid",
            ID,
            "valid_to",
            "next_gid",
            "next_from",
            "IF(valid_to < next_from, 'gap', 'overlap') AS fault",
        )
    )


def find_duplicate_addresses(register: Register) -> DataFrame:
    """Find combinations of street, number, letter and suffix registered under multiple IDs."""
    address_key = [
        "gerelateerdeopenbareruimte",
        "huisnummer",
        "huisletter",
        "huisnummertoevoeging",
    ]
    numbers = register.existing(model.NUMBERS, *address_key, ID).filter(
        all_not_null(address_key[:2])
    )
    id_bounds = F.expr(f"min({ID}) AS first_id"), F.expr(f"max({ID}) AS last_id")
    duplicates = check_unique(numbers.distinct(), address_key, *id_bounds)
    return duplicates.withColumnRenamed("row_count", "id_count")
