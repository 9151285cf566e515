import pytest

from registerkit import model
from registerkit.jobs import setup, snapshots
from registerkit.jobs.compact import compact_tables, find_unused_folders
from registerkit.model import NUMBERS, QUARANTINE
from registerkit.sources.store import Store
from tests.builders import populate_store, number, table, collect_tuples, make_register
from tests.compare import assert_same_rows


def test_readers_have_snapshot_isolation_and_failed_transaction_commits_nothing(
    spark, store
):
    populate_store(store, {NUMBERS: table(spark, NUMBERS, [number(1, 1)])})
    reader = Store(spark, store.root)
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.write(append={NUMBERS: table(spark, NUMBERS, [number(2, 2)])})
        assert txn[NUMBERS].count() == 2
        raise ZeroDivisionError
    assert collect_tuples(Store(spark, store.root)[NUMBERS], "gid") == [(1,)]

    populate_store(store, {NUMBERS: table(spark, NUMBERS, [number(3, 3)])})
    assert collect_tuples(reader[NUMBERS], "gid") == [(1,)]
    assert (
        len(find_unused_folders(store, keep_versions=2)),
        len(find_unused_folders(store)),
    ) == (1, 2)
    with pytest.raises(FileExistsError):
        populate_store(reader, {NUMBERS: table(spark, NUMBERS, [])})
    reader.reload()
    assert collect_tuples(reader[NUMBERS], "gid") == [(3,)]


def test_create_store_populates_only_registry_and_fails_if_store_exists(
    spark, tmp_path
):
    store = setup.create_store(spark, str(tmp_path))
    row_counts = {
        name: count for name in model.STORE_SCHEMAS if (count := store[name].count())
    }
    assert row_counts == {model.REGISTRY: 10, model.REGISTRY_HISTORY: 10}
    with pytest.raises(FileExistsError):
        setup.create_store(spark, str(tmp_path))


def test_compaction_preserves_all_rows_of_partitioned_table(spark, store):
    rows = [
        {"file_id": 1001 + record_id % 2, "record_id": record_id}
        for record_id in range(3)
    ]
    for batch in ([], *([row] for row in rows)):
        with store.transaction() as txn:
            txn.write(append={QUARANTINE: table(spark, QUARANTINE, batch)})
    assert compact_tables(store, max_folders=3) == [QUARANTINE]
    assert compact_tables(store, max_folders=1) == []
    assert_same_rows(store[QUARANTINE], table(spark, QUARANTINE, rows))


def test_snapshot_is_self_contained_immutable_and_restores_exactly(
    spark, store, tmp_path
):
    tables = make_register(spark)
    snapshot = snapshots.snapshot_tables(
        populate_store(store, tables), str(tmp_path), 1001, "dups"
    )
    populate_store(store, {NUMBERS: table(spark, NUMBERS, [])})
    assert (
        snapshots.snapshot_tables(store, str(tmp_path), 1001, "dups").tables
        == snapshot.tables
    )

    restored = snapshots.restore_snapshot(
        Store(spark, str(tmp_path / "1001-dups")), str(tmp_path / "new")
    )
    for name, expected_df in tables.items():
        assert restored[name].schema == expected_df.schema
        assert all(
            folder.startswith(restored.root) for folder in restored.tables[name].folders
        )
        assert_same_rows(restored[name], expected_df)
    with pytest.raises(FileNotFoundError):
        snapshots.restore_snapshot(
            Store(spark, str(tmp_path / "none")), str(tmp_path / "other")
        )
