"""Historical queries: address changes, monthly counts, name history, restatements and lineage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit import model
from registerkit.functions.sql import all_not_null, string_literals
from registerkit.model import BEGIN, BUSINESS_KEY, END, ID, REGISTER, Tables
from registerkit.operators.components import label_components
from registerkit.operators.dedup import drop_superseded_rows
from registerkit.operators.intervals import overlap_join
from registerkit.operators.relational import skew_join
from registerkit.operators.temporal import (
    VALIDITY_MASK,
    MAX_MOMENTS,
    has_begun,
    is_current,
)
from registerkit.plans.addresses import ADDRESS_TEXT_COLUMNS, addresses
from registerkit.plans.register import TAGGED_KEY, Register, get_version_keys
from registerkit.session import checkpoint


def find_address_changes(
    tables: Tables, old_as_of: datetime, new_as_of: datetime
) -> DataFrame:
    """Find address inserts (I), deletes (D) and text updates (U) between two snapshots."""
    old_bit, new_bit, both_bits = 1, 2, 3
    address_key = ["adresseerbaarobject", "nummeraanduiding", "nevenadres"]
    text_variants = (
        addresses(Register(tables, [old_as_of, new_as_of]))
        .groupBy(*address_key, *ADDRESS_TEXT_COLUMNS)
        .agg(F.expr(f"bit_or({VALIDITY_MASK}) AS sides"))
    )
    min_exprs = {
        f"{snapshot}_{name}": f"min({column}) FILTER (WHERE sides & {bit} != 0)"
        for name, column in (("postcode", "postcode"), ("street", "openbareruimtenaam"))
        for snapshot, bit in (("old", old_bit), ("new", new_bit))
    }
    operation = f"CASE bit_or(sides) WHEN {new_bit} THEN 'I' WHEN {old_bit} THEN 'D' ELSE 'U' END"
    diff = text_variants.groupBy(*address_key).agg(
        F.expr(f"bit_and(sides) != {both_bits} AS differs"),
        F.expr(f"{operation} AS operation"),
        *[F.expr(f"{expr} AS {name}") for name, expr in min_exprs.items()],
    )
    return diff.filter("differs").drop("differs")


def compute_address_stock(tables: Tables, timestamps: Sequence[datetime]) -> DataFrame:
    """Count distinct house numbers and objects per municipality as of each timestamp.

    Addresses are derived once per batch of up to ``MAX_MOMENTS`` timestamps.
    """
    if len(timestamps) > MAX_MOMENTS:
        batch = timestamps[:MAX_MOMENTS]
        remaining = timestamps[MAX_MOMENTS:]
        return compute_address_stock(tables, batch).union(
            compute_address_stock(tables, remaining)
        )
    area_key = ["provincienaam", "gemeentenaam"]
    unpivot_ids = "stack(2, true, nummeraanduiding, false, adresseerbaarobject) AS (is_number, id)"
    counts_by_mask = (
        addresses(Register(tables, timestamps))
        .selectExpr(*area_key, VALIDITY_MASK, unpivot_ids)
        .groupBy(*area_key, "is_number", "id")
        .agg(F.expr(f"bit_or({VALIDITY_MASK}) AS {VALIDITY_MASK}"))
        .groupBy(*area_key, "is_number", VALIDITY_MASK)
        .count()
    )
    date_literals = ", ".join(
        f"DATE '{timestamp:%Y-%m-%d}'" for timestamp in timestamps
    )
    return (
        counts_by_mask.selectExpr(
            "*", f"posexplode(array({date_literals})) AS (moment, as_of)"
        )
        .filter(f"getbit({VALIDITY_MASK}, moment) = 1")
        .groupBy("as_of", *area_key)
        .agg(
            F.expr("sum(IF(is_number, count, 0)) AS number_count"),
            F.expr("sum(IF(is_number, 0, count)) AS object_count"),
        )
    )


def build_address_name_history(tables: Tables) -> DataFrame:
    """Join house number versions to their street versions, returning each overlapping period."""

    def get_active_versions(table_name: str, *columns: str) -> DataFrame:
        spec = REGISTER[table_name]
        return (
            drop_superseded_rows(tables[table_name], spec.key)
            .filter(
                f"NOT {model.INACTIVE} AND {spec.status} != {string_literals(spec.withdrawn)}"
            )
            .selectExpr(f"{BEGIN} AS valid_from", f"{END} AS valid_to", *columns)
        )

    numbers = get_active_versions(
        model.NUMBERS,
        "gid AS number_gid",
        f"{ID} AS nummeraanduiding",
        "gerelateerdeopenbareruimte AS street_id",
        "huisnummer",
        "postcode",
    )
    streets = get_active_versions(
        model.STREETS, "gid AS street_gid", f"{ID} AS street_id", "openbareruimtenaam"
    )
    return overlap_join(numbers, streets, "street_id").select(
        "number_gid",
        "street_gid",
        "nummeraanduiding",
        "openbareruimtenaam",
        "huisnummer",
        "postcode",
        "valid_from",
        "valid_to",
    )


def compute_restated_counts(
    tables: Tables, table_name: str, as_of: datetime
) -> DataFrame:
    """Compute how each delivery restated the number of entities that existed at ``as_of``.

    Counts are accumulated from deltas rather than recomputed per delivery. A version is added
    or removed when a newer record changes whether it is current, and an entity counts while it
    has at least one current version. Each window partition has one row per delivery.
    """
    spec = REGISTER[table_name]
    current_flag = (
        f"int(coalesce({is_current(as_of, spec.status, [spec.withdrawn])}, false))"
    )
    version_key = [*BUSINESS_KEY, "alone"]

    def build_window_clause(*keys: str) -> str:
        return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY file_id)"

    latest_per_delivery = (
        tables[table_name]
        .filter(has_begun(as_of))
        .selectExpr("*", f"IF({all_not_null(BUSINESS_KEY)}, NULL, gid) AS alone")
        .groupBy(*version_key, "file_id")
        .agg(F.expr(f"max_by({current_flag}, gid) AS counts"))
    )
    entity_changes = (
        latest_per_delivery.selectExpr(
            ID,
            "file_id",
            f"counts - lag(counts, 1, 0) {build_window_clause(*version_key)} AS move",
        )
        .filter("move != 0")
        .groupBy(ID, "file_id")
        .agg(F.expr("sum(move) AS move"))
        .selectExpr(
            "file_id", "move", f"sum(move) {build_window_clause(ID)} AS versions"
        )
        .selectExpr(
            "file_id",
            "versions > 0 AND versions = move AS enters",
            "versions = 0 AND move < 0 AS leaves",
        )
    )
    deliveries = entity_changes.unionByName(
        tables[table_name].select("file_id"), allowMissingColumns=True
    )
    return (
        deliveries.groupBy("file_id")
        .agg(F.expr("count_if(enters) AS added"), F.expr("count_if(leaves) AS removed"))
        .selectExpr(
            "file_id",
            "sum(added - removed) OVER (ORDER BY file_id) AS stock",
            "added",
            "removed",
        )
    )


def build_object_lineage(tables: Tables) -> DataFrame:
    """Group objects into connected components by the house numbers they have ever used.

    Each object is linked to the minimum object ID for each of its house numbers, so the edge
    count is linear rather than quadratic in the number of objects sharing a house number.
    """
    versions = get_version_keys(
        tables, "hoofdadres", names=[model.DWELLINGS, model.PLOTS]
    )
    main_links = checkpoint(
        drop_superseded_rows(versions, TAGGED_KEY).selectExpr(
            f"{ID} AS node", "hoofdadres AS number"
        )
    )
    nodes = main_links.select("node").distinct()
    secondary_links = tables[model.SECONDARY_ADDRESSES].selectExpr(
        f"{ID} AS node", "nevenadres AS number"
    )
    links = main_links.union(skew_join(secondary_links, nodes, ["node"])).filter(
        "number IS NOT NULL"
    )
    node_bounds = links.groupBy("number").agg(
        F.expr("min(node) AS b"), F.expr("max(node) AS last")
    )
    edges = skew_join(links, node_bounds.filter("b != last"), ["number"]).selectExpr(
        "node AS a", "b"
    )
    return label_components(nodes, edges).toDF(ID, "lineage_id", "lineage_size")
