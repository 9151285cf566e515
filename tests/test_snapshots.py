"""Tests for snapshot verification and comparison. File corruption is simulated."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from registerkit import model
from registerkit.jobs import deduplicate, rollback, snapshots
from registerkit.jobs.compact import compact_tables
from registerkit.jobs.comparison import diff_registers
from registerkit.jobs.declare import declare_tables, get_register_specs
from registerkit.jobs.snapshots import CHECKSUMS, restore_snapshot, verify_snapshot
from registerkit.model import NUMBERS, QUARANTINE
from registerkit.sources import partitions
from registerkit.sources.store import Store
from tests.builders import number, table, collect_tuples, version


def append(store, rows, name=NUMBERS):
    with store.transaction() as txn:
        txn.write(append={name: table(store.spark, name, rows)})


@pytest.fixture
def back_up(store, tmp_path, monkeypatch):
    """Return a snapshot factory for a store with five gid ranges and a duplicate in the second."""
    monkeypatch.setattr(partitions, "GIDS_PER_RANGE", 25)
    append(store, [number(gid, gid) for gid in range(1, 100)] + [number(100, 30, 1002)])
    compact_tables(store, max_folders=0)

    def take_snapshot(stage, base=None, checksums=True):
        backup_dir = str(tmp_path / "backups")
        return snapshots.snapshot_tables(
            store, backup_dir, 1002, stage, base and base.root, checksums
        )

    return take_snapshot


def test_base_snapshot_corruption_is_detected_and_blocks_restore(
    spark, store, back_up, tmp_path
):
    append(store, [{"file_id": 1002, "reason": "no_id"}] * 2, QUARANTINE)
    first = back_up("first")
    append(store, [number(101, 101, 1003)])
    second = back_up("second", first)
    intact_results = [(NUMBERS, 101, 101, True), (QUARANTINE, 2, 2, True)]
    assert collect_tuples(verify_snapshot(second)) == intact_results
    assert CHECKSUMS not in restore_snapshot(second, str(tmp_path / "restored"))

    def verify_numbers_table():
        numbers_result, quarantine_result = collect_tuples(
            verify_snapshot(Store(spark, second.root))
        )
        assert quarantine_result == intact_results[1]
        return numbers_result[1:]

    (file,) = tmp_path.glob(f"backups/1002-first/tables/{NUMBERS}/*/*=2/*.parquet")
    original = pq.ParquetFile(file).read()
    file.with_name(f".{file.name}.crc").unlink()
    modified = pa.table(
        {
            **dict(zip(original.column_names, original.columns)),
            "postcode": ["9999ZZ"] * 25,
        }
    )
    pq.write_table(modified, file)
    assert verify_numbers_table() == (101, 101, False)
    file.write_bytes(file.read_bytes()[:-9])
    assert verify_numbers_table() == (101, 76, False)
    file.unlink()
    with pytest.raises(snapshots.CorruptSnapshotError, match=NUMBERS):
        restore_snapshot(Store(spark, second.root), str(tmp_path / "refused"))
    assert not Store(spark, str(tmp_path / "refused")).version
    file.parent.rmdir()
    assert verify_numbers_table() == (101, 76, False)


def test_scans_only_folders_without_base_checksum(store, back_up, monkeypatch):
    scanned_folders = []
    original_hashed = snapshots._hashed

    def spy_hashed(df, name, origin, folders):
        scanned_folders.extend(folders if name == NUMBERS else ())
        return original_hashed(df, name, origin, folders)

    monkeypatch.setattr(snapshots, "_hashed", spy_hashed)
    without_checksums = back_up("plain", checksums=False)
    first = back_up("first", without_checksums)
    deduplicate.deduplicate_register(store)
    compact_tables(store)
    second = back_up("second", first)
    assert list(map(partitions.gid_range_partitioning().of, scanned_folders)) == [
        0,
        1,
        2,
        3,
        4,
        1,
    ]
    assert collect_tuples(verify_snapshot(second)) == [
        (model.ARCHIVE, 1, 1, True),
        (NUMBERS, 99, 99, True),
    ]
    with pytest.raises(ValueError, match="checksums"):
        verify_snapshot(without_checksums)


def test_diff_matches_full_row_comparison(spark, store, back_up):
    steps = [
        lambda: deduplicate.deduplicate_delivery(store, 1002),
        lambda: rollback.roll_back_delivery(store, 1002),
        lambda: append(store, [number(100, 31, 1002)]),
        lambda: (deduplicate.deduplicate_register(store), compact_tables(store)),
        lambda: declare_tables(store, model.BUILDING_TABLES.values()),
        lambda: append(store, [version(1, 7)], model.BUILDINGS),
    ]
    versions = [Store(spark, store.root)]
    for step in steps:
        step()
        versions.append(Store(spark, store.root))

    def count_row_occurrences(store_version):
        names = [
            name for name in get_register_specs(store_version) if name in store_version
        ]
        return Counter(
            (name, *row) for name in names for row in store_version[name].collect()
        )

    for pair in [(0, 0), (0, 1), (1, 0), (1, 2), (0, 3), (3, 4), (1, 6), (6, 4)]:
        before, after = (versions[index] for index in pair)
        old_rows, new_rows = count_row_occurrences(before), count_row_occurrences(after)
        expected = [(*row[:3], "added") for row in new_rows - old_rows]
        expected += [(*row[:3], "removed") for row in old_rows - new_rows]
        assert collect_tuples(diff_registers(before, after)) == sorted(expected), pair


def test_diff_reads_shared_partitions_only_if_rows_were_removed(store, back_up):
    first = back_up("first", checksums=False)
    deduplicate.deduplicate_register(store)
    diff_df = diff_registers(first, back_up("second", first, checksums=False))
    scanned_partitions = {
        Path(file).parent.name
        for file in diff_df.inputFiles()
        if f"/{NUMBERS}/" in file
    }
    assert scanned_partitions == {"gid_div_25=1"} and collect_tuples(diff_df) == [
        (NUMBERS, 30, 1001, "removed")
    ]
