import random
from datetime import timedelta

from registerkit.jobs import ledger as jobs
from registerkit.model import LEDGER, LEDGER_CHANGES, LEDGER_HISTORY
from registerkit.plans import ledger as rules
from registerkit.queries import ledger_sql
from tests.builders import (
    NOW,
    populate_store,
    ledger_row,
    table,
    collect_tuples,
    write_parquet_tables,
)
from tests.compare import assert_same_rows, run_sql


def random_statements(count):
    """Generate random updates, with a few deletes in the second half of the log.

    The changes are skewed towards one delivery, and many violate the ledger rules.
    """
    rng = random.Random(8)
    return [
        {
            "change_id": i,
            "issued_at": NOW + timedelta(hours=rng.randint(-9, 9)),
            "change_kind": (
                "delete" if i > count // 2 and rng.random() < 0.03 else "update"
            ),
            "file_id": rng.choice([1001, 1001, 1001, 1002, 1003, 1004, 9999, None]),
            "file_status": rng.choice([*rules.STATUSES, "Updated", "updated", None]),
            "downloaded_name": rng.choice([None, None, None, "", "zip"]),
            "log_file_name": rng.choice([None, "log", "log"]),
        }
        for i in range(count)
    ]


def make_ledger_tables(spark, statements):
    ledger = [
        ledger_row(1001),
        ledger_row(1002, "Updated", name="zip", log="log"),
        *map(ledger_row, (1003, 1004, 1005)),
    ]
    return {
        LEDGER: table(spark, LEDGER, ledger),
        LEDGER_CHANGES: table(spark, LEDGER_CHANGES, statements),
    }


def test_incrementally_applied_change_log_matches_sequential_replay(
    spark, store, tmp_path, easily_hot
):
    statements = random_statements(400)
    tables = make_ledger_tables(spark, statements)
    tables_dir = write_parquet_tables(tmp_path / "tables", tables)
    populate_store(store, {LEDGER: tables[LEDGER]})
    jobs.apply_change_log(store, table(spark, LEDGER_CHANGES, statements[:150]))
    jobs.apply_change_log(store, tables[LEDGER_CHANGES])
    version_before_rerun = store.version
    jobs.apply_change_log(store, tables[LEDGER_CHANGES])

    assert store.version == version_before_rerun
    assert_same_rows(
        store[LEDGER], run_sql(ledger_sql.APPLY_LEDGER_CHANGES, tables_dir)
    )
    assert_same_rows(
        store[LEDGER_HISTORY], run_sql(ledger_sql.LEDGER_AUDIT_TRAIL, tables_dir)
    )
    expected_rejected = run_sql(ledger_sql.REFUSED_LEDGER_CHANGES, tables_dir)
    assert_same_rows(
        store[jobs.REJECTED_CHANGES].select(expected_rejected.column_names),
        expected_rejected,
    )
    assert len(set(expected_rejected["reason"].to_pylist())) == 4


def test_register_urls_accepts_each_url_once_and_applies_retention(spark, store):
    def register(urls, now):
        rows = [
            {"change_id": i, "issued_at": now, "update_url": url}
            for i, url in enumerate(urls)
        ]
        outcomes_df = jobs.register_urls(store, table(spark, LEDGER_CHANGES, rows), now)
        return [
            row[1:]
            for row in collect_tuples(outcomes_df, "change_id", "outcome", "file_id")
        ]

    initial_outcomes = register(
        ["http://b", "not a url", None, "http://a", "http://b"], NOW
    )
    assert initial_outcomes == [
        ("accepted", 1001),
        ("invalid", None),
        ("invalid", None),
        ("accepted", 1002),
        ("registered", None),
    ]
    after_expiry = NOW + timedelta(days=2000)
    assert register(["http://a", "http://c"], after_expiry) == [
        ("registered", None),
        ("accepted", 1003),
    ]
    assert register(["http://a", "http://c"], after_expiry) == [
        ("archived", None),
        ("registered", None),
    ]
    history_df = store[LEDGER_HISTORY].filter("file_id > 1001")
    assert collect_tuples(history_df, "file_id", "version_no", "file_status") == [
        (1002, 1, "Registered"),
        (1002, 2, "Archived"),
        (1003, 1, "Registered"),
    ]


def test_rows_exactly_at_retention_cutoff_are_not_archived(spark):
    cutoff = NOW - timedelta(days=1080)
    before_cutoff = cutoff - timedelta(microseconds=1)
    rows = [
        ledger_row(1, "Error", cutoff),
        ledger_row(2, "Registered", before_cutoff),
        ledger_row(3, "Archived", before_cutoff),
    ]
    expected = [rows[0], ledger_row(2, "Archived", NOW), rows[2]]
    assert_same_rows(
        rules.archive_expired(table(spark, LEDGER, rows), NOW),
        table(spark, LEDGER, expected),
    )
