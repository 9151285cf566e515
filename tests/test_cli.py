import zipfile

import pytest

from registerkit import cli, model
from registerkit.model import LEDGER, NUMBERS, STATISTICS
from registerkit.plans.geocoding import geocode_with_fallback
from registerkit.sources.store import Store
from tests.builders import (
    NOW,
    ledger_row,
    record,
    table,
    collect_tuples,
    make_register,
    write_parquet_tables,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, status=0):
        assert cli.main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


def test_process_loads_downloaded_zips_into_adopted_register(spark, run, tmp_path):
    pending_rows = [ledger_row(file_id) for file_id in (1002, 1003, 1004)]
    download_change = {
        "change_id": 1,
        "issued_at": NOW,
        "change_kind": "update",
        "file_id": 1002,
    }
    download_change.update(file_status="Downloaded", downloaded_name="delta.zip")
    tables = make_register(
        spark, **{LEDGER: pending_rows, model.LEDGER_CHANGES: [download_change]}
    )
    tables_dir = write_parquet_tables(tmp_path / "tables", tables)
    store_root = tmp_path / "store"
    for name in ("delta.zip", "1003.zip"):
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            archive.writestr(
                "a.xml", "<Woonplaats><identificatie>22</identificatie></Woonplaats>"
            )

    with pytest.raises(SystemExit):
        run("report", store_root)
    run("adopt", store_root, tables_dir)
    run("apply-changes", store_root, f"{tables_dir}/{model.LEDGER_CHANGES}.parquet")
    with pytest.raises(SystemExit):
        run("process", store_root, "--downloads", tmp_path / "mistyped")
    run(
        "process",
        store_root,
        "--downloads",
        tmp_path,
        "--no-refresh",
        "--all",
        status=1,
    )
    store = Store(spark, str(store_root))
    assert collect_tuples(store[model.LOAD_LOG]) == [
        (model.TOWNS, 3, 1002, "delta.zip/a.xml", 1),
        (model.TOWNS, 4, 1003, "1003.zip/a.xml", 1),
    ]
    assert collect_tuples(store[LEDGER].filter("file_status = 'Error'"), "file_id") == [
        (1004,)
    ]
