"""Tests for incremental snapshots: selecting a base and expiring old snapshots."""

import shutil
from pathlib import Path

import pytest

from registerkit import cli
from registerkit.jobs import snapshots
from registerkit.model import NUMBERS, STREETS
from registerkit.sources.store import Store
from tests.builders import populate_store, number, table, collect_tuples, version
from tests.test_incremental import append, count_rows_written_since


def copy_folder_excluding(source_dir, paths, target_dir):
    """Copy a directory without the given paths, to simulate deleting them."""
    excluded_paths = {Path(path.removeprefix("file:")) for path in paths}

    def get_ignored_names(parent, names):
        return [name for name in names if Path(parent, name) in excluded_paths]

    return shutil.copytree(source_dir, target_dir, ignore=get_ignored_names)


def test_snapshot_finds_base_and_survives_its_expiry(
    spark, store, tmp_path, monkeypatch, capsys
):
    backup_dir = tmp_path / "backups"

    def load_and_snapshot(file_id):
        append(store, [number(file_id, file_id, file_id)])
        populate_store(
            store, {STREETS: table(spark, STREETS, [version(file_id, 10, file_id)])}
        )
        base = snapshots.find_best_base_snapshot(store, str(backup_dir))
        return base, snapshots.snapshot_tables(
            store, str(backup_dir), file_id, "dups", base
        )

    # Deliveries need not be processed in ID order.
    bases, (first, second, third) = zip(*map(load_and_snapshot, [1003, 1001, 1002]))
    assert bases == (None, first.root, second.root)
    assert count_rows_written_since(third, second) == {NUMBERS: 1, STREETS: 1}
    (backup_dir / "1004-dups" / "tables").mkdir(parents=True)
    (backup_dir / "notes.txt").write_text("not a snapshot")
    assert len(snapshots.list_complete_snapshots(spark, str(backup_dir))) == 3
    for folder, name in [(backup_dir, "1004-dups"), (tmp_path, "store")]:
        with pytest.raises(FileNotFoundError, match=name):
            snapshots.list_expired_paths(spark, str(folder), [name])

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert cli.main(["expire", str(backup_dir), "1003-dups"]) == 0
    expired_paths = capsys.readouterr().out.splitlines()
    assert expired_paths == [f"{first.root}/versions", *first.folders(STREETS)]
    two_snapshots_dir = copy_folder_excluding(
        backup_dir, expired_paths, tmp_path / "fewer"
    )
    expired_paths = snapshots.list_expired_paths(
        spark, str(two_snapshots_dir), ["1001-dups"]
    )
    one_snapshot_dir = copy_folder_excluding(
        two_snapshots_dir, expired_paths, tmp_path / "last"
    )
    remaining_snapshot = Store(spark, str(one_snapshot_dir / "1002-dups"))
    for name in (NUMBERS, STREETS):
        assert collect_tuples(remaining_snapshot[name]) == collect_tuples(store[name])

    expired_paths = snapshots.list_expired_paths(
        spark, str(one_snapshot_dir), ["1002-dups"]
    )
    assert not list(
        copy_folder_excluding(one_snapshot_dir, expired_paths, tmp_path / "none").rglob(
            "*.parquet"
        )
    )
