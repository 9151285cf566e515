"""Tests that streaming across micro-batches and restarts gives the same result as one batch run."""

import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from registerkit import model
from registerkit.jobs.declare import declare_tables
from registerkit.jobs.deliveries import json_source, process_delta
from registerkit.jobs.ledger import apply_change_log
from registerkit.jobs.refresh import refresh_table
from registerkit.model import (
    ARCHIVE,
    END,
    LEDGER,
    LEDGER_HISTORY,
    NUMBERS,
    SCHEMAS,
    STATISTICS,
)
from registerkit.queries import ledger_sql
from registerkit.sources.store import Store
from registerkit.streaming import deliveries
from registerkit.streaming.current import current_table_name, stream_current_versions
from registerkit.streaming.geocoding import ANSWERS_TABLE, stream_geocoding
from registerkit.streaming.ledger import stream_changes
from tests.builders import (
    AS_OF,
    DISTANT_PAST,
    NOW,
    populate_store,
    ledger_row,
    number,
    record,
    table,
    collect_tuples,
    version,
    make_register,
    write_parquet_tables,
)
from tests.compare import assert_same_rows, run_sql
from tests.test_ledger import make_ledger_tables, random_statements
from tests.test_sources import make_zip


class FailsAfterPublish(Store):
    """Store that fails after publishing a batch, before Spark checkpoints it, to force a replay."""

    def publish(self, txn):
        is_batch = txn.state != self.state
        super().publish(txn)
        if is_batch:
            raise RuntimeError("stopped")


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that streams batches, crashing on the first and restarting after each."""

    def run_batches(table_name, batches, start_query):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(str(input_dir))
        for index, rows in enumerate(batches):
            pq.write_table(
                table(spark, table_name, rows).toArrow(), input_dir / f"{index}.parquet"
            )
            if index == 0:
                with pytest.raises(StreamingQueryException, match="stopped"):
                    start_query(
                        stream_df, FailsAfterPublish(spark, store.root)
                    ).awaitTermination()
            start_query(stream_df, Store(spark, store.root)).awaitTermination()
        store.reload()

    return run_batches


RECORDS = [
    [record(1, 1002, number(0, 1)), record(2, 1002, number(0, 2))],
    [
        record(3, 1002, number(0, 2)),
        record(4, 1002, "cut"),
        record(5, 1003, number(0, 1, postcode="2000BB")),
    ],
]


def test_deliveries_split_over_batches(spark, store, feed):
    populate_store(
        store,
        make_register(
            spark, **{LEDGER: [ledger_row(1002), ledger_row(1003), ledger_row(1004)]}
        ),
    )
    feed(
        model.DELTA_RECORDS,
        RECORDS,
        lambda df, target: deliveries.stream_deltas(df, target, AS_OF),
    )
    assert collect_tuples(store[NUMBERS], "gid", "file_id", "identificatie") == [
        (4, 1002, 2),
        (5, 1003, 1),
    ]
    assert collect_tuples(store[ARCHIVE], "gid", "file_id") == [
        (1, 1002),
        (2, 1003),
        (3, 1002),
    ]
    stats_df = store[STATISTICS].filter(f"table_name = '{NUMBERS}'").drop("table_name")
    assert collect_tuples(stats_df) == [(1002, 3, 4, 4, 2), (1003, 1, 3, 5, 1)]
    assert collect_tuples(
        store[LEDGER_HISTORY].filter("operation = 'U'"), "file_id"
    ) == [(1002,), (1003,)]
    assert collect_tuples(store[model.QUARANTINE], "record_id") == [(4,)]
    assert collect_tuples(store["adres"], "refresh_no", "postcode") == [(13, "2000BB")]


def make_random_duplicates(seed):
    """Return three random, overlapping batches of ``(row_id, file_id, key)`` and a successor map.

    The map links each superseded row ID to the next row with the same key.
    """
    rng = random.Random(seed)
    rows = [(row_id, 1002 + row_id // 14, rng.randrange(9)) for row_id in range(1, 41)]
    successors = {
        previous[0]: successor
        for key in range(9)
        for previous, successor in pairwise(row for row in rows if row[2] == key)
    }
    shuffled = rng.sample(rows, len(rows))
    return [shuffled[:14], shuffled[12:28], shuffled[24:]], successors


def test_randomly_split_deliveries_match_single_load(spark, store, feed):
    batches, successors = make_random_duplicates(1)
    raw_batches = [
        [record(row_id, file_id, number(0, key)) for row_id, file_id, key in batch]
        for batch in batches
    ]
    feed(model.DELTA_RECORDS, raw_batches, deliveries.stream_deltas)

    record_id_by_gid = dict(collect_tuples(store[model.LOAD_LOG], "gid", "record_id"))
    assert sorted(record_id_by_gid.values()) == list(range(1, 41))
    retained_ids = sorted(
        record_id_by_gid[gid] for (gid,) in collect_tuples(store[NUMBERS], "gid")
    )
    assert retained_ids == [
        row_id for row_id in range(1, 41) if row_id not in successors
    ]
    archived = collect_tuples(store[ARCHIVE], "gid", "replaced_by", "file_id")
    assert sorted(
        (record_id_by_gid[gid], record_id_by_gid[new_gid], file_id)
        for gid, new_gid, file_id in archived
    ) == sorted((row_id, *successor[:2]) for row_id, successor in successors.items())
    row_count, expected = 0, []
    for file_id, new_rows in ((1002, 13), (1003, 14), (1004, 13)):
        dup_count = sum(successor[1] == file_id for successor in successors.values())
        expected.append((file_id, new_rows, row_count + new_rows, dup_count))
        row_count += new_rows - dup_count
    stats_df = store[STATISTICS].filter(f"table_name = '{NUMBERS}'")
    assert (
        collect_tuples(stats_df, "file_id", "new_rows", "row_count", "dup_count")
        == expected
    )


def test_randomly_split_rows_link_to_successors_without_table_rewrites(store, feed):
    batches, successors = make_random_duplicates(2)
    row_batches = [
        [number(gid, key, file_id) for gid, file_id, key in batch] for batch in batches
    ]
    feed(
        NUMBERS,
        row_batches,
        lambda df, target: deliveries.stream_versions(df, target, NUMBERS),
    )
    archived = collect_tuples(
        store[ARCHIVE], "gid", "replaced_by", "file_id", "identificatie"
    )
    assert archived == sorted(
        (gid, *successor) for gid, successor in successors.items()
    )
    assert collect_tuples(store[NUMBERS], "gid") == [
        (n,) for n in range(1, 41) if n not in successors
    ]
    previous_version = Store(store.spark, store.root, store.version - 1)
    for name in (NUMBERS, ARCHIVE):
        assert set(previous_version.folders(name)) < set(store.folders(name))


def test_stream_and_batch_results_match_for_declared_table(
    spark, store, feed, tmp_path
):
    buildings_spec = model.BUILDING_TABLES[model.BUILDINGS]
    spec = model.TableSpec(
        buildings_spec.name, buildings_spec.schema, key=(model.ID, "bouwjaar")
    )
    years_by_file = {1002: [1900, 1900, 1950, None], 1003: [1950, None, 2000]}
    batches = [
        [
            record(n, file_id, version(0, 7, bouwjaar=year), spec.name)
            for n, year in indexed_years
        ]
        for file_id, indexed_years in zip(
            years_by_file, map(enumerate, years_by_file.values())
        )
    ]
    batch_store = Store(spark, str(tmp_path / "batch"))
    for target in (store, batch_store):
        populate_store(
            target, {LEDGER: table(spark, LEDGER, map(ledger_row, years_by_file))}
        )
        declare_tables(target, [spec])

    feed(model.DELTA_RECORDS, batches, deliveries.stream_deltas)
    raw_df = table(spark, model.DELTA_RECORDS, sum(batches, []))
    for file_id in years_by_file:
        process_delta(
            batch_store,
            file_id,
            json_source(raw_df, {**model.REGISTER, spec.name: spec}),
        )
    assert collect_tuples(store[spec.name], "gid") == [(2,), (4,), (5,), (6,), (7,)]
    for name in (spec.name, ARCHIVE, STATISTICS, model.QUARANTINE):
        assert collect_tuples(store[name]) == collect_tuples(batch_store[name])


def test_zipped_deliveries_load_atomically_or_get_error_status(spark, store, feed):
    def make_archive(archive_id, file_id, *building_ids, truncate_at=None):
        inactive_xml = "<aanduidingRecordInactief>N</aanduidingRecordInactief>"
        format_building = (
            f"<Pand><identificatie>{{}}</identificatie>{inactive_xml}</Pand>".format
        )
        xml = f"<Levering><producten>{''.join(map(format_building, building_ids))}</producten></Levering>"
        return dict(
            archive_id=archive_id,
            file_id=file_id,
            content=make_zip(xml=xml)[:truncate_at],
        )

    buildings_spec = model.BUILDING_TABLES[model.BUILDINGS]
    specs = [
        model.TableSpec(
            buildings_spec.name, buildings_spec.schema, key=(model.ID, model.INACTIVE)
        )
    ]
    statuses = {1002: "Updated", 1003: "Error", 1004: "Updated", 1005: "Updated"}
    ledger_rows = [*map(ledger_row, statuses), ledger_row(1006, "Archived")]
    populate_store(store, {LEDGER: table(spark, LEDGER, ledger_rows)})
    first = [make_archive(2, 1002, 8, "acht"), make_archive(-1, 1002, 7, 8)]
    second = [
        make_archive(3, 1003, 7),
        make_archive(4, 1003, 9, truncate_at=-5),
        make_archive(5, 1004, 7),
    ]
    batches = [
        first,
        [
            *first,
            *second,
            make_archive(6, 1005),
            make_archive(7, 1006, 8),
            make_archive(8, 9999, 8),
        ],
    ]
    batches.append(
        [make_archive(9, 1002, 7), make_archive(9, 1002, 7), make_archive(8, 9999, 8)]
    )

    def start_query(archives_df, target):
        return deliveries.stream_archives(archives_df, target, specs)

    declare_tables(store, specs)
    feed(model.DELIVERY_ARCHIVES, batches, start_query)
    assert collect_tuples(store[buildings_spec.name], "gid", "file_id", model.ID) == [
        (3, 1002, 8),
        (4, 1004, 7),
    ]
    assert collect_tuples(store[ARCHIVE], "gid", "file_id") == [(1, 1004), (2, 1002)]
    assert dict(collect_tuples(store[LEDGER], "file_id", "file_status")) == {
        **statuses,
        1006: "Archived",
    }
    quarantined = collect_tuples(store[model.QUARANTINE], "file_id", "reason")
    assert quarantined == [(1002, "bad_value"), (1003, "damaged")]
    stats_df = (
        store[STATISTICS]
        .filter(f"table_name = '{buildings_spec.name}'")
        .drop("table_name")
    )
    assert collect_tuples(stats_df) == [
        (1002, 3, 3, 3, 1),
        (1004, 1, 3, 4, 1),
        (1005, 0, 2, 4, 0),
    ]
    outcomes = {
        3: "withheld",
        4: "damaged",
        7: "not_pending",
        8: "not_pending",
        9: "late",
    }
    assert collect_tuples(
        store[deliveries.RECEIPTS_TABLE], "archive_id", "outcome"
    ) == [
        (archive_id, outcomes.get(archive_id, "loaded"))
        for archive_id in (-1, *range(2, 10))
    ]


def test_progress_counts_each_record_once(store, feed):
    feed(model.DELTA_RECORDS, RECORDS[::-1], deliveries.stream_progress)
    assert collect_tuples(store[deliveries.DELIVERY_PROGRESS]) == [
        (1002, NUMBERS, 4, 1, 4, DISTANT_PAST),
        (1003, NUMBERS, 1, 0, 5, DISTANT_PAST),
    ]


def test_each_replaced_row_is_archived_once(store, feed):
    batches = [
        [number(1, 1), number(2, 2), number(3, 1)],
        [number(7, 2, 1002), number(8, 2, 1003), number(9, 1, 1003)],
    ]
    feed(
        NUMBERS,
        batches,
        lambda df, target: deliveries.stream_versions(df, target, NUMBERS),
    )
    archived = collect_tuples(store[ARCHIVE], "gid", "replaced_by", "file_id")
    assert archived == [(1, 3, 1001), (2, 7, 1002), (3, 9, 1003), (7, 8, 1003)]
    assert collect_tuples(store[NUMBERS], "gid") == [(8,), (9,)]


def test_current_versions_handle_fallback_expiry_and_stale_duplicates(store, feed):
    expired = {END: DISTANT_PAST}
    corrected = {model.CORRECTION: 1}
    batches = [
        [
            number(1, 1),
            number(2, 1, **corrected),
            number(3, 2),
            number(9, 3, **expired),
            number(5, 4),
        ],
        [
            number(6, 1, **corrected, **expired),
            number(7, 2, **expired),
            number(4, 3),
            number(8, 5),
        ],
    ]
    feed(
        NUMBERS,
        batches,
        lambda df, target: stream_current_versions(df, target, NUMBERS, AS_OF),
    )
    assert collect_tuples(
        store[current_table_name(NUMBERS)], "identificatie", "gid"
    ) == [(1, 1), (4, 5), (5, 8)]


def test_ledger_statements_are_applied_once(spark, store, feed, tmp_path):
    statements = random_statements(200)
    tables = make_ledger_tables(spark, statements)
    tables_dir = write_parquet_tables(tmp_path / "tables", tables)
    populate_store(store, {LEDGER: tables[LEDGER]})
    feed(model.LEDGER_CHANGES, [statements[:130], statements[130:]], stream_changes)
    apply_change_log(store, tables[model.LEDGER_CHANGES])
    assert_same_rows(
        store[LEDGER], run_sql(ledger_sql.APPLY_LEDGER_CHANGES, tables_dir)
    )
    assert_same_rows(
        store[LEDGER_HISTORY], run_sql(ledger_sql.LEDGER_AUDIT_TRAIL, tables_dir)
    )


def test_retried_request_is_answered_once(spark, store, feed):
    def make_request(request_id, postcode, kind="address"):
        return dict(
            request_id=request_id,
            received_at=NOW,
            request_kind=kind,
            postcode=postcode,
            huisnummer=1,
        )

    refresh_table(populate_store(store, make_register(spark)), "geo_adres", AS_OF)
    batches = [
        [make_request(1, "1000 aa")] * 2,
        [
            make_request(1, "1000 aa"),
            make_request(2, " "),
            make_request(3, "1000AA", "id"),
        ],
    ]
    feed(model.REQUESTS, batches, stream_geocoding)
    assert collect_tuples(store[ANSWERS_TABLE], "request_id", "match_count", "x") == [
        (1, 1, 1),
        (2, 0, None),
    ]
