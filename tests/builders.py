"""Builders for small test tables. All names, addresses and URLs in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from registerkit import model
from registerkit.model import BEGIN, CORRECTION, ID, INACTIVE, SCHEMAS
from registerkit.plans.ledger import build_initial_history
from registerkit.session import create_literal_df

AS_OF = datetime(2025, 1, 1)
DISTANT_PAST = datetime(2000, 1, 1)
NOW = datetime(2025, 6, 1, tzinfo=timezone.utc)

# Synthetic edge cases covering nulls, whitespace, escaping, Unicode and long values.
EDGE_CASE_STRINGS = [
    *[None, "", " ", "  padded ", "null", "\\N", '""', '"', "\\", 'a\\"b,c', "#first"],
    *["two\nlines", "a\r\nb", "\r", "\t", "<a>&amp;]]>", "é😀", "x" * 6000],
]


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    return create_literal_df(
        spark, [dict(zip(struct.names, row)) for row in rows], struct
    )


def table(spark, name, rows):
    """Create a DataFrame from dicts using the named table's schema; missing columns are null."""
    return create_literal_df(spark, rows, SCHEMAS[name])


def collect_tuples(df, *columns):
    """Collect a DataFrame, or the selected columns, as a sorted list of tuples."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def point(x, y, z=None):
    return {"x": float(x), "y": float(y), "z": z}


def ring(*vertices):
    return [point(*vertex) for vertex in (*vertices, vertices[0])]


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def version(gid, object_id, file_id=1001, **values):
    """Build an active register row with no end date."""
    defaults = {INACTIVE: False, CORRECTION: 0, BEGIN: DISTANT_PAST, "status": "in use"}
    return {"gid": gid, "file_id": file_id, ID: object_id, **defaults, **values}


def number(gid, object_id, file_id=1001, **values):
    defaults = {
        "huisnummer": object_id,
        "postcode": "1000AA",
        "nummeraanduidingstatus": "Naamgeving uitgegeven",
        "typeadresseerbaarobject": "Verblijfsobject",
        "gerelateerdeopenbareruimte": 10,
    }
    return version(gid, object_id, file_id, **{**defaults, **values})


def ledger_row(file_id, status="Registered", modified=NOW, name=None, log=None):
    return {
        "file_id": file_id,
        "file_type": "BAG",
        "file_status": status,
        "update_url": f"https://example.org/{file_id}.zip",
        "modify_dt": modified,
        "downloaded_name": name,
        "log_file_name": log,
    }


def record(record_id, file_id, payload, name=model.NUMBERS):
    """Build a raw delivery record from a register row or a string payload."""
    if not isinstance(payload, str):
        payload = json.dumps(payload, default=lambda timestamp: timestamp.isoformat())
    return {
        "record_id": record_id,
        "file_id": file_id,
        "table_name": name,
        "payload": payload,
    }


def area(code, name, province_code, province_name):
    return dict(
        gemeentecode=code,
        gemeentenaam=name,
        provinciecode=province_code,
        provincienaam=province_name,
    )


def make_register(spark, **overrides):
    """Build a register with two adjacent towns and one address; ``overrides`` replace tables."""
    defaults = {
        model.NUMBERS: [number(1, 1)],
        model.DWELLINGS: [version(1, 500, hoofdadres=1, geopunt=point(1, 1, 0.0))],
        model.PLOTS: [],
        model.STREETS: [
            version(1, 10, openbareruimtenaam="Dam", gerelateerdewoonplaats=20)
        ],
        model.TOWNS: [
            version(1, 20, woonplaatsnaam="West", geovlak=[[box(0, 0, 10, 10)]]),
            version(2, 21, woonplaatsnaam="Oost", geovlak=[[box(10, 0, 20, 10)]]),
        ],
        model.SECONDARY_ADDRESSES: [],
        model.TOWN_MUNICIPALITIES: [
            {"woonplaatscode": 20, "gemeentecode": 30},
            {"woonplaatscode": 21, "gemeentecode": 31},
        ],
        model.MUNICIPALITY_PROVINCES: [
            area(30, "Westland", 40, "Noord"),
            area(31, "Oostland", 40, "Noord"),
        ],
    }
    return {
        name: table(spark, name, rows)
        for name, rows in {**defaults, **overrides}.items()
    }


def populate_store(store, tables):
    """Commit tables to a store, adding the initial ledger history if they include a ledger."""
    if model.LEDGER in tables:
        tables = {
            **tables,
            model.LEDGER_HISTORY: build_initial_history(tables[model.LEDGER]),
        }
    with store.transaction() as pending:
        pending.write(replace=tables)
    return store


def write_parquet_tables(folder, tables):
    """Write tables as ``<name>.parquet`` files, the layout that the queries expect."""
    folder.mkdir(exist_ok=True)
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)
