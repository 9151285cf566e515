from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from registerkit import model
from registerkit.jobs import deduplicate, deliveries, refresh, rollback
from registerkit.jobs.declare import declare_tables, declared_tables, get_register_specs
from registerkit.jobs.deliveries import DeliveryOptions
from registerkit.model import (
    ARCHIVE,
    END,
    LEDGER,
    LEDGER_HISTORY,
    NUMBERS,
    QUARANTINE,
    STATISTICS,
    TOWNS,
)
from registerkit.plans.checks import count_metadata_violations
from registerkit.plans.derived import DERIVATIONS
from registerkit.sources.store import Store
from tests.builders import (
    AS_OF,
    EDGE_CASE_STRINGS,
    NOW,
    box,
    populate_store,
    ledger_row,
    number,
    record,
    table,
    collect_tuples,
    version,
    make_register,
)
from tests.compare import assert_same_rows

NUMBERS_FILTER = f"table_name = '{NUMBERS}'"


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


def make_store_with_pending_deliveries(spark, store, *file_ids):
    """Populate the store with a duplicate of number 2 and the given pending deliveries, oldest first."""
    ledger = [ledger_row(1001, "Updated", name="full", log="log")]
    ledger += [
        ledger_row(file_id, "Downloaded", NOW + timedelta(i), "zip")
        for i, file_id in enumerate(file_ids)
    ]
    numbers = [number(1, 1), number(2, 2), number(5, 2)]
    return populate_store(
        store, make_register(spark, **{NUMBERS: numbers, LEDGER: ledger})
    )


def raw(spark, *records):
    return table(
        spark,
        model.DELTA_RECORDS,
        [record(i, *record_args) for i, record_args in enumerate(records)],
    )


def test_job_recovers_from_crash_before_and_after_every_commit(spark, store, tmp_path):
    make_store_with_pending_deliveries(spark, store, 1002, 1003)
    source = deliveries.json_source(
        raw(
            spark,
            (1002, number(0, 1)),
            (1002, "cut"),
            (1002, number(0, 3)),
            (1002, number(0, 3)),
            (1003, number(0, 4)),
        )
    )
    options = DeliveryOptions(snapshots=str(tmp_path))
    attempts = []

    class CrashingStore(Store):
        def publish(self, txn):
            attempts.append(self.version)
            if attempts.count(self.version) == 2:
                super().publish(txn)
            raise SimulatedCrash

    while len(attempts) < 8:
        with pytest.raises(SimulatedCrash):
            deliveries.process_next_delivery(
                CrashingStore(spark, store.root), source, options
            )

    store.reload()
    assert not store.state
    assert collect_tuples(store[NUMBERS], "gid", "identificatie") == [
        (2, 2),
        (5, 2),
        (6, 1),
        (8, 3),
    ]
    assert collect_tuples(store[ARCHIVE], "file_id", "gid", "replaced_by") == [
        (1002, 1, 6),
        (1002, 7, 8),
    ]
    assert collect_tuples(store[STATISTICS].filter(NUMBERS_FILTER)) == [
        (1001, NUMBERS, 3, 3, 5, None),
        (1002, NUMBERS, 3, 6, 8, 2),
    ]
    assert collect_tuples(store[QUARANTINE], "file_id", "payload", "reason") == [
        (1002, "cut", "malformed")
    ]
    assert collect_tuples(
        store[LEDGER_HISTORY].filter("operation = 'U'"), "file_id", "file_status"
    ) == [(1002, "Updated")]
    assert Store(spark, str(tmp_path / "1002-dups"))[NUMBERS].count() == 6
    assert not (tmp_path / "1002-de_duplicated").exists()
    assert count_metadata_violations(store).isEmpty()


@pytest.mark.parametrize(
    "step", ["dups", "deduplicate_delivery", "refresh_all", "de_duplicated"]
)
def test_failure_after_load_rolls_back_delivery(
    step, spark, store, monkeypatch, tmp_path
):
    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(
        deliveries, "snapshot_tables", lambda *args: step in args and fail()
    )
    if hasattr(deliveries, step):
        monkeypatch.setattr(deliveries, step, fail)
    original_rows = collect_tuples(
        make_store_with_pending_deliveries(spark, store, 1002)[NUMBERS]
    )
    refresh.register_tables(store, manual=DERIVATIONS.keys() - {"geo_woonplaats"})
    source = deliveries.json_source(raw(spark, (1002, number(0, 1))))
    outcome = deliveries.process_next_delivery(
        store, source, DeliveryOptions(AS_OF, str(tmp_path))
    )
    assert isinstance(outcome.error, OSError)

    assert "geo_woonplaats" not in store
    for name in (model.REGISTRY, model.REGISTRY_HISTORY):
        assert collect_tuples(store[name], "refresh_no") == [(0,)] * len(DERIVATIONS)
    assert collect_tuples(store[NUMBERS]) == original_rows
    assert (
        store[ARCHIVE].isEmpty()
        and store[STATISTICS].filter("file_id = 1002").isEmpty()
    )
    history_df = store[LEDGER_HISTORY].filter("file_id = 1002")
    assert collect_tuples(history_df, "version_no", "file_status") == [
        (1, "Downloaded"),
        (2, "Updated"),
        (3, "Error"),
    ]
    assert deliveries.process_next_delivery(store, source) is None
    with pytest.raises(ValueError, match="not pending"):
        deliveries.process_delta(store, 1002, source)


def test_strict_mode_rejects_empty_or_malformed_delivery(spark, store):
    make_store_with_pending_deliveries(spark, store, 1002, 1003)
    source = deliveries.json_source(raw(spark, (1003, number(0, 9)), (1003, "cut")))
    for _ in range(2):
        outcome = deliveries.process_next_delivery(
            store, source, DeliveryOptions(strict=True)
        )
        assert isinstance(outcome.error, deliveries.DeliveryRejectedError)
    changes_df = store[LEDGER_HISTORY].filter("operation = 'U'")
    assert collect_tuples(changes_df, "file_id", "file_status") == [
        (1002, "Error"),
        (1003, "Error"),
    ]
    assert (store[NUMBERS].count(), store[QUARANTINE].count()) == (3, 1)


def test_declared_table_with_custom_key_is_loaded_deduplicated_and_rolled_back(
    spark, store
):
    def make_building(gid, object_id, year_built, begin_year):
        return version(
            gid,
            object_id,
            bouwjaar=year_built,
            **{model.BEGIN: datetime(begin_year, 1, 1)},
        )

    original_df = table(
        spark,
        model.BUILDINGS,
        [make_building(1, 7, 1900, 2001), make_building(2, 7, 1950, 2001)],
    )
    populate_store(
        make_store_with_pending_deliveries(spark, store, 1002),
        {model.BUILDINGS: original_df},
    )
    year_keyed_spec = replace(
        model.BUILDING_TABLES[model.BUILDINGS], key=(model.ID, "bouwjaar")
    )
    declare_tables(store, [year_keyed_spec])
    records_df = raw(
        spark,
        (1002, make_building(0, 7, 1900, 2002), model.BUILDINGS),
        (1002, number(0, 9)),
    )
    source = deliveries.json_source(records_df, get_register_specs(store))
    outcome = deliveries.process_next_delivery(
        store, source, DeliveryOptions(strict=True)
    )
    assert outcome == deliveries.DeliveryOutcome(1002, removed_rows=1)
    assert collect_tuples(store[model.BUILDINGS], "gid", "bouwjaar") == [
        (2, 1950),
        (3, 1900),
    ]
    assert collect_tuples(store[STATISTICS].filter("table_name = 'pand'")) == [
        (1002, "pand", 1, 3, 3, 1)
    ]
    version_before_rerun = store.version
    assert (
        deduplicate.deduplicate_tables(store, 1002, declared_tables(store).values())
        == 1
    )
    assert store.version == version_before_rerun

    rollback.roll_back_delivery(store, 1002)
    assert_same_rows(store[model.BUILDINGS], original_df)


def test_deduplication_is_idempotent_and_rollback_restores_all_values(spark, store):
    valid_to = {END: datetime(2030, 3, 31, 2, 30, 0, 1)}
    originals = [
        number(gid, gid, documentnummer=text, **valid_to)
        for gid, text in enumerate(EDGE_CASE_STRINGS, 1)
    ]
    towns = [version(1, 20, geovlak=[[box(0.1, 0.2, 155000.333, 1e-3)]])]
    duplicates = [
        number(100 + row["gid"], row["gid"] % len(originals) + 1, 1002)
        for row in originals
    ] + [number(200, 1, 1002)]
    populate_store(
        store,
        make_register(
            spark,
            **{NUMBERS: originals + duplicates, TOWNS: [*towns, version(2, 20, 1002)]},
        ),
    )

    assert deduplicate.deduplicate_delivery(store, 1002) == len(originals) + 2
    version_before_rerun = store.version
    assert deduplicate.deduplicate_delivery(store, 1002) == len(originals) + 2
    assert store.version == version_before_rerun
    with pytest.raises(ValueError, match="not the latest"):
        rollback.roll_back_delivery(store, 1001)
    with pytest.raises(ValueError, match="not been loaded"):
        deduplicate.deduplicate_delivery(store, 1003)
    assert collect_tuples(store[STATISTICS].filter(NUMBERS_FILTER), "row_count") == [
        (len(originals),),
        (len(originals + duplicates),),
    ]

    rollback.roll_back_delivery(store, 1002)
    assert_same_rows(store[NUMBERS], table(spark, NUMBERS, originals))
    assert_same_rows(store[TOWNS], table(spark, TOWNS, towns))
    assert store[ARCHIVE].isEmpty()


def test_refresh_table_reads_published_upstream_tables(spark, store):
    populate_store(store, make_register(spark))
    assert refresh.refresh_table(store, "geo_adres", AS_OF) == 1
    populate_store(
        store, {NUMBERS: table(spark, NUMBERS, [number(1, 1, postcode="2000BB")])}
    )
    reopened_store = Store(spark, store.root)
    assert refresh.refresh_table(reopened_store, "geo_postcode6", AS_OF) == 2
    assert collect_tuples(
        reopened_store["geo_postcode6"], "refresh_no", "gid", "postcode", "geopunt.z"
    ) == [(2, 1, "1000AA", None)]
    with pytest.raises(ValueError, match="not a registered"):
        refresh.refresh_table(reopened_store, "pand", AS_OF)


def test_reports_metadata_violations(spark, store):
    ledger = [ledger_row(1001, "Updated"), ledger_row(1001, "Lost", modified=None)]
    statistics = [{"file_id": 7, "table_name": NUMBERS}]
    populate_store(
        store,
        {
            LEDGER: table(spark, LEDGER, ledger),
            STATISTICS: table(spark, STATISTICS, statistics),
        },
    )
    assert collect_tuples(count_metadata_violations(store)) == [
        (LEDGER, "no_downloaded_name", 1),
        (LEDGER, "no_log_file_name", 1),
        (LEDGER, "no_modify_dt", 1),
        (LEDGER, "status_value", 1),
        (LEDGER, "unique(file_id)", 2),
        (LEDGER, "unique(update_url)", 2),
        (LEDGER_HISTORY, "unique(file_id, version_no)", 2),
        (STATISTICS, "known_delivery", 1),
    ]
