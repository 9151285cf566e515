"""Generate a small synthetic register with key collisions, duplicates and missing values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from registerkit import model
from registerkit.plans.ledger import STATUSES
from tests.builders import EDGE_CASE_STRINGS, NOW, box, ledger_row, point, record, ring

NUMBER_IDS = range(9_100_000_000_000_001, 9_100_000_000_000_060)
OBJECT_IDS = range(500, 560)
STREET_IDS = range(10, 18)
TOWN_IDS = range(20, 32)
NAMES = [
    "Molenweg",
    "Molenweg ",
    "MOLENWEG",
    "Molenwég",
    "'t Hoekje",
    "Oude Kade",
    "",
    "y" * 80 + "a",
    "y" * 80 + "b",
]
POSTCODES = ["1000AA", "1000AB", "1000 aa", "2000AA", "1000AAX", "12", "", " "]
TIMESTAMPS = [
    datetime(*day)
    for day in (
        (2001, 1, 1),
        (2020, 1, 1),
        (2024, 1, 1),
        (2024, 3, 31, 2, 30),
        (2025, 1, 1),
    )
]
TOWN_SIZE = 512


def write_tables(output_dir: Path, rows: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows`` are written empty."""
    for name in (
        *model.KNOWN_TABLES,
        *model.AREA_TABLES,
        model.LEDGER,
        *model.FEED_SCHEMAS,
    ):
        table = pa.Table.from_pylist(
            rows.get(name, []), to_arrow_schema(model.SCHEMAS[name])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def random_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for all input tables, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    row_counts = dict(zip(model.REGISTER, (220, 120, 50, 30, 40, 50)))
    tables = {
        name: rng.register_table(name, num_rows)
        for name, num_rows in row_counts.items()
    }
    tables[model.TOWN_MUNICIPALITIES] = [
        {
            "woonplaatscode": rng.choice([*TOWN_IDS, 99]),
            "gemeentecode": rng.maybe(range(30, 36)),
        }
        for _ in range(20)
    ]
    tables[model.MUNICIPALITY_PROVINCES] = [
        {
            "gemeentecode": rng.choice(range(30, 35)),
            "gemeentenaam": rng.maybe(NAMES),
            "provinciecode": rng.maybe([40, 41]),
            "provincienaam": rng.maybe(["Noord", "P" * 16 + "a", "P" * 16 + "b"]),
        }
        for _ in range(8)
    ]
    tables[model.LEDGER] = [rng.ledger_row(file_id) for file_id in range(990, 1011)]
    tables[model.LEDGER_CHANGES] = [
        rng.statement(change_id * 5000) for change_id in range(150)
    ]
    tables[model.DELTA_RECORDS] = [rng.record(record_id) for record_id in range(150)]
    requests = [rng.request(request_id) for request_id in range(300)]
    tables[model.REQUESTS] = requests + requests[:40]
    tables |= {name: rng.register_table(name, 200) for name in model.BUILDING_TABLES}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class _RandomRowGenerator(random.Random):
    def maybe(self, values, null_probability=0.08):
        return None if self.random() < null_probability else self.choice(values)

    def coordinate(self):
        return self.randint(-2, 34) * TOWN_SIZE / 8

    def register_table(self, name, num_rows):
        candidate_ids = [
            1001,
            1001,
            1002,
            1004,
            1005,
            *([1003] if name == model.SECONDARY_ADDRESSES else []),
        ]
        file_ids = sorted(self.choices(candidate_ids, k=num_rows))
        return [
            {"gid": row_number * 3000, "file_id": file_id, **self.version(name)}
            for row_number, file_id in enumerate(file_ids, 1)
        ]

    def version(self, name):
        spec = model.KNOWN_TABLES[name]
        ids_by_table = {
            model.NUMBERS: NUMBER_IDS,
            model.STREETS: STREET_IDS,
            model.TOWNS: TOWN_IDS,
        }
        entity_id = self.choice(ids_by_table.get(name, OBJECT_IDS))
        status = self.maybe(
            ["Naamgeving uitgegeven"] * 6
            + [spec.withdrawn, (spec.withdrawn or "").upper()]
        )
        x, y = self.coordinate(), self.coordinate()
        geometry = (
            self.town_outline(entity_id)
            if name == model.TOWNS
            else [[box(x, y, x + 8, y + 4)]]
        )
        values = {
            model.ID: entity_id,
            model.INACTIVE: self.maybe([False] * 9 + [True], 0.04),
            model.CORRECTION: self.maybe([0, 0, 0, 1]),
            model.BEGIN: self.maybe([*TIMESTAMPS[:1] * 5, *TIMESTAMPS], 0.04),
            model.END: self.maybe([*TIMESTAMPS, datetime(2025, 1, 1, 0, 0, 0, 1)], 0.6),
            "officieel": self.maybe([True, False]),
            "documentnummer": self.choice(EDGE_CASE_STRINGS),
            "huisnummer": self.maybe(range(4)),
            "huisletter": self.maybe(["A", "AB", " ", ""], 0.7),
            "huisnummertoevoeging": self.maybe(["1", "boven", " "], 0.7),
            "postcode": self.maybe(POSTCODES),
            "nummeraanduidingstatus": status,
            "typeadresseerbaarobject": self.maybe(
                ["Verblijfsobject", "Ligplaats", "Standplaats"]
            ),
            "gerelateerdeopenbareruimte": self.maybe([*STREET_IDS, 99]),
            "gerelateerdewoonplaats": self.maybe(
                [*TOWN_IDS, 98], 0.6 if name == model.NUMBERS else 0.05
            ),
            "hoofdadres": self.maybe([*NUMBER_IDS, 1]),
            "nevenadres": self.maybe([*NUMBER_IDS, 2]),
            "status": status,
            "bouwjaar": 1900 + int(x) % 7,
            "gerelateerdpand": OBJECT_IDS[int(y) % 23],
            "soort": self.choice(["LIG", "STA"]),
            "openbareruimtenaam": self.maybe(NAMES),
            "woonplaatsnaam": self.maybe(NAMES),
            "geopunt": self.maybe([point(x, y), point(x, y, 3.0)]),
            "geovlak": self.maybe(
                [*[geometry] * 10, [], [[ring((x, y), (x + 3, y + 3), (x + 1, y + 1))]]]
            ),
        }
        return {column: values.get(column) for column in spec.delivered.names}

    def town_outline(self, town_id):
        """Return the town's outline as a grid cell.

        The last town overlaps the first, and the second-to-last fills the hole in their polygon.
        """
        cell_index = TOWN_IDS.index(town_id) % 11
        hole = box(128, 128, 256, 256)
        if cell_index == 10:
            return [[hole]]
        west = cell_index % 4 * TOWN_SIZE
        south = cell_index // 4 * TOWN_SIZE
        shell = box(west, south, west + TOWN_SIZE, south + TOWN_SIZE)
        shell.insert(1, point(west + self.choice([0, 64, 100]), south))
        return [[shell[:: self.choice([1, -1])], *([hole] if cell_index == 0 else [])]]

    def ledger_row(self, file_id):
        status = self.choice(
            STATUSES[:2] if file_id > 1005 or file_id == 1003 else STATUSES[2:]
        )
        modified_at = NOW - timedelta(days=self.choice([0, 1, 2, 1080, 1081]))
        return ledger_row(
            file_id,
            status,
            modified_at,
            self.maybe("ab", 0.3),
            self.maybe(["", "l" * 22, "l" * 23]),
        )

    def statement(self, change_id):
        return {
            "change_id": change_id,
            "issued_at": NOW - timedelta(hours=self.randrange(5)),
            "change_kind": self.choice([*["update"] * 12, *["register"] * 4, "delete"]),
            "file_id": self.maybe([*range(1000, 1018), *[1001] * 9]),
            "update_url": self.maybe(
                [f"https://example.org/{self.randrange(1000, 1030)}.zip", "http://a b"]
            ),
            "file_status": self.maybe([*STATUSES, "updated"]),
            "downloaded_name": self.maybe("ab", 0.3),
            "log_file_name": self.maybe("ab", 0.3),
        }

    def record(self, record_id):
        file_id = self.choice([1003, *range(1006, 1010)])
        name = self.choice([*model.REGISTER, model.NUMBERS])
        invalid_payloads = (
            ["", "{}", '{"identificatie":"een"}'] if file_id == 1007 else []
        )
        return record(
            record_id,
            file_id,
            self.choice([self.version(name), *invalid_payloads]),
            name,
        )

    def request(self, request_id):
        search_terms = [*NAMES, "molenwg", "hoekjes", "kade", "1", "2", "a", "boven"]
        return {
            "request_id": request_id,
            "received_at": NOW,
            "request_kind": self.choice(
                ["address", "place", "text", "id", "point", "box"]
            ),
            "postcode": self.maybe([*POSTCODES, "9999ZZ"], 0.3),
            "huisnummer": self.maybe(range(6)),
            **{
                name: self.maybe([*NAMES, "y" * 80], 0.4)
                for name in ("straatnaam", "woonplaats", "gemeente")
            },
            "query_text": self.maybe(
                [", ".join(self.choices(search_terms, k=self.randrange(4)))]
            ),
            "object_id": self.maybe(OBJECT_IDS, 0.3),
            "number_id": self.maybe(NUMBER_IDS, 0.3),
            **{
                name: self.maybe([self.coordinate()], 0.03)
                for name in ("x", "y", "min_x", "min_y", "max_x", "max_y")
            },
            "confirmed_number": self.maybe(NUMBER_IDS, 0.5),
        }
