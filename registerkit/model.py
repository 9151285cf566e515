"""Schemas and keys of the register tables and their metadata tables.

A register table stores multiple *versions* of each entity. ``gid`` records the load order and
``file_id`` identifies the source delivery. The *business key* identifies a version. Deliveries
can repeat a version, in which case the most recently loaded row takes precedence.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class Tables(Protocol):
    """A lookup from table name to DataFrame, such as a directory, a store or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING, DATE = StringType(), DateType()
WALL_CLOCK = TimestampNTZType()
INSTANT = TimestampType()
# Planar coordinates in metres; z is null for 2D points.
POINT = struct(x=DOUBLE, y=DOUBLE, z=DOUBLE)
# A multipolygon, nested as polygons, closed rings (shell first, then holes) and vertices.
OUTLINE = ArrayType(ArrayType(ArrayType(POINT)))

ID = "identificatie"
INACTIVE = "aanduidingrecordinactief"
CORRECTION = "aanduidingrecordcorrectie"
BEGIN = "begindatumtijdvakgeldigheid"
END = "einddatumtijdvakgeldigheid"
_KEY_FIELDS = {ID: LONG, INACTIVE: BOOLEAN, CORRECTION: INT, BEGIN: WALL_CLOCK}
BUSINESS_KEY = tuple(_KEY_FIELDS)

NUMBERS = "nummeraanduiding"
DWELLINGS = "verblijfsobject"
PLOTS = "ligstandplaats"
STREETS = "openbareruimte"
TOWNS = "woonplaats"
SECONDARY_ADDRESSES = "adresseerbaarobjectnevenadres"
BUILDINGS = "pand"
BUILDING_LINKS = "verblijfsobjectpand"
TOWN_MUNICIPALITIES = "gemeente_woonplaats"
MUNICIPALITY_PROVINCES = "gemeente_provincie"

LEDGER = "file_ledger"
LEDGER_CHANGES = "ledger_change"
DELTA_RECORDS = "delta_record"
DELIVERY_ARCHIVES = "delivery_archive"
REQUESTS = "address_request"

LEDGER_HISTORY = "ledger_history"
STATISTICS = "load_statistics"
ARCHIVE = "duplicate_archive"
LOAD_LOG = "load_log"
QUARANTINE = "quarantined_record"
REGISTRY = "refresh_registry"
REGISTRY_HISTORY = "refresh_history"
COLUMN_STATISTICS = "column_statistics"
KEY_STATE = "stream_key_state"
TABLE_SIZES = "stream_table_size"


@dataclass(frozen=True)
class TableSpec:
    """A register table's schema, business key and the status that marks a row as withdrawn."""

    name: str
    schema: StructType
    withdrawn: str | None = None
    status: str | None = "status"
    key: tuple[str, ...] = BUSINESS_KEY

    @property
    def delivered(self) -> StructType:
        """The schema of delivered records, before the loader adds ``gid`` and ``file_id``."""
        return self._without("gid", "file_id")

    @property
    def archived_key(self) -> tuple[str, ...]:
        """The key columns that the archive stores as separate columns."""
        return tuple(name for name in BUSINESS_KEY if name in self.key)

    @property
    def rest(self) -> StructType:
        """The schema of the columns that the archive stores as JSON."""
        return self._without("gid", *self.archived_key)

    def _without(self, *names: str) -> StructType:
        return StructType([field for field in self.schema if field.name not in names])


Specs = Mapping[str, TableSpec]


def _build_versioned_schema(**fields: DataType) -> StructType:
    return struct(gid=LONG, file_id=LONG, **_KEY_FIELDS, **{END: WALL_CLOCK}, **fields)


_SPECS = (
    TableSpec(
        NUMBERS,
        _build_versioned_schema(
            officieel=BOOLEAN,
            inonderzoek=BOOLEAN,
            documentnummer=STRING,
            documentdatum=DATE,
            huisnummer=INT,
            huisletter=STRING,
            huisnummertoevoeging=STRING,
            postcode=STRING,
            nummeraanduidingstatus=STRING,
            typeadresseerbaarobject=STRING,
            gerelateerdeopenbareruimte=LONG,
            gerelateerdewoonplaats=LONG,
        ),
        withdrawn="Naamgeving ingetrokken",
        status="nummeraanduidingstatus",
    ),
    TableSpec(
        DWELLINGS,
        _build_versioned_schema(hoofdadres=LONG, status=STRING, geopunt=POINT),
        withdrawn="Verblijfsobject ingetrokken",
    ),
    TableSpec(
        PLOTS,
        _build_versioned_schema(
            soort=STRING, hoofdadres=LONG, status=STRING, geovlak=OUTLINE
        ),
        withdrawn="Plaats ingetrokken",
    ),
    TableSpec(
        STREETS,
        _build_versioned_schema(
            openbareruimtenaam=STRING, status=STRING, gerelateerdewoonplaats=LONG
        ),
        withdrawn="Naamgeving ingetrokken",
    ),
    TableSpec(
        TOWNS,
        _build_versioned_schema(woonplaatsnaam=STRING, status=STRING, geovlak=OUTLINE),
        withdrawn="Woonplaats ingetrokken",
    ),
    TableSpec(
        SECONDARY_ADDRESSES,
        _build_versioned_schema(nevenadres=LONG),
        status=None,
        key=(),
    ),
)

REGISTER = {spec.name: spec for spec in _SPECS}
KEYED_TABLES = tuple(spec.name for spec in _SPECS if spec.key)
AREA_TABLES = (TOWN_MUNICIPALITIES, MUNICIPALITY_PROVINCES)

# Optional tables, which a store maintains only after they are registered with it.
BUILDING_TABLES = {
    BUILDINGS: TableSpec(
        BUILDINGS,
        _build_versioned_schema(bouwjaar=INT, status=STRING, geovlak=OUTLINE),
        "Pand gesloopt",
    ),
    BUILDING_LINKS: TableSpec(
        BUILDING_LINKS,
        _build_versioned_schema(gerelateerdpand=LONG),
        status=None,
        key=(),
    ),
}
KNOWN_TABLES = {**REGISTER, **BUILDING_TABLES}

_LEDGER_FIELDS = dict(
    file_id=LONG,
    file_type=STRING,
    file_status=STRING,
    update_url=STRING,
    modify_dt=INSTANT,
    downloaded_name=STRING,
    log_file_name=STRING,
)
LEDGER_COLUMNS = tuple(_LEDGER_FIELDS)
_REGISTRY_FIELDS = dict(
    mview_name=STRING,
    seq_no=INT,
    refresh_no=INT,
    refresh_type=STRING,
    modify_dt=INSTANT,
)

# The tables that every store is initialized with.
STORE_SCHEMAS = {
    **{spec.name: spec.schema for spec in _SPECS},
    TOWN_MUNICIPALITIES: struct(woonplaatscode=LONG, gemeentecode=LONG),
    MUNICIPALITY_PROVINCES: struct(
        gemeentecode=LONG, gemeentenaam=STRING, provinciecode=LONG, provincienaam=STRING
    ),
    LEDGER: struct(**_LEDGER_FIELDS),
    LEDGER_HISTORY: struct(
        **_LEDGER_FIELDS, version_no=LONG, operation=STRING, change_id=LONG
    ),
    STATISTICS: struct(
        file_id=LONG,
        table_name=STRING,
        new_rows=LONG,
        row_count=LONG,
        max_gid=LONG,
        dup_count=LONG,
    ),
    ARCHIVE: struct(
        file_id=LONG,
        table_name=STRING,
        gid=LONG,
        **_KEY_FIELDS,
        rest=STRING,
        replaced_by=LONG,
    ),
    LOAD_LOG: struct(
        table_name=STRING, gid=LONG, file_id=LONG, source_part=STRING, record_id=LONG
    ),
    QUARANTINE: struct(
        file_id=LONG,
        source_part=STRING,
        record_id=LONG,
        table_name=STRING,
        payload=STRING,
        reason=STRING,
    ),
    REGISTRY: struct(**_REGISTRY_FIELDS),
    REGISTRY_HISTORY: struct(**_REGISTRY_FIELDS, operation=STRING, row_count=LONG),
}

# External input feeds: ledger changes, raw delivery records and lookup requests.
FEED_SCHEMAS = {
    LEDGER_CHANGES: struct(
        change_id=LONG,
        issued_at=INSTANT,
        change_kind=STRING,
        file_id=LONG,
        update_url=STRING,
        file_status=STRING,
        downloaded_name=STRING,
        log_file_name=STRING,
    ),
    DELTA_RECORDS: struct(
        record_id=LONG, file_id=LONG, table_name=STRING, payload=STRING
    ),
    DELIVERY_ARCHIVES: struct(
        archive_id=LONG, file_id=LONG, archive_name=STRING, content=BinaryType()
    ),
    REQUESTS: struct(
        request_id=LONG,
        received_at=INSTANT,
        request_kind=STRING,
        postcode=STRING,
        huisnummer=INT,
        straatnaam=STRING,
        woonplaats=STRING,
        gemeente=STRING,
        query_text=STRING,
        object_id=LONG,
        number_id=LONG,
        x=DOUBLE,
        y=DOUBLE,
        min_x=DOUBLE,
        min_y=DOUBLE,
        max_x=DOUBLE,
        max_y=DOUBLE,
        confirmed_number=LONG,
    ),
}

SCHEMAS = {
    **STORE_SCHEMAS,
    **FEED_SCHEMAS,
    **{name: spec.schema for name, spec in BUILDING_TABLES.items()},
}

# Widths, in characters, of the text columns of the published address tables.
COLUMN_WIDTHS = {
    "openbareruimtenaam": 80,
    "huisletter": 1,
    "huisnummertoevoeging": 4,
    "postcode": 6,
    "woonplaatsnaam": 80,
    "gemeentenaam": 80,
    "provincienaam": 16,
}
