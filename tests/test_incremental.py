"""Tests that job I/O scales with the size of the delivery rather than the register."""

import json
import shutil
from pathlib import Path

import pytest

from registerkit import model
from registerkit.jobs import address_merge, deduplicate, deliveries, snapshots
from registerkit.jobs.address_merge import ADDRESS_ROWS
from registerkit.jobs.compact import (
    compact_and_analyze,
    compact_tables,
    find_unused_folders,
)
from registerkit.jobs.declare import declare_tables
from registerkit.model import ARCHIVE, NUMBERS, STATISTICS
from registerkit.operators import bloom
from registerkit.sources import partitions
from registerkit.sources.store import Store, removed_table
from tests.builders import (
    AS_OF,
    populate_store,
    ledger_row,
    number,
    record,
    table,
    collect_tuples,
    version,
    make_register,
)


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(partitions, "GIDS_PER_RANGE", 25)


@pytest.fixture
def numbers(spark):
    """Return a factory for one house number per gid in a range, with IDs from a SQL expression."""

    def make_numbers(gid_bounds, id_expr, file_id):
        template_df = table(spark, NUMBERS, [number(0, 0, file_id)]).drop(
            "gid", model.ID
        )
        return template_df.selectExpr(
            "*", f"explode(sequence{gid_bounds}) AS gid"
        ).selectExpr("*", id_expr)

    return make_numbers


def append(store, rows, name=NUMBERS):
    with store.transaction() as txn:
        txn.write(append={name: table(store.spark, name, rows)})


def get_range_partition_folders(store):
    """Map each gid range partition of the house number table to its folder."""
    partitioning = partitions.gid_range_partitioning()
    return {
        partitioning.of(f): f
        for f in store.folders(NUMBERS)
        if partitioning.of(f) is not None
    }


def count_rows_written_since(store, base_store):
    """Return per-table row counts for the folders added since ``base_store``."""
    added = {
        name: set(store.folders(name)) - set(base_store.folders(name))
        for name in store.tables
    }
    return {
        name: store.written(name, list(folders)).count()
        for name, folders in added.items()
        if folders
    }


def shuffle_row_counts(df):
    """Execute ``df`` and return the number of rows written by each shuffle."""

    def walk(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            yield from walk(
                node.plan() if "Stage" in node_type else node.executedPlan()
            )
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def test_manifest_entries_contain_only_schema_and_folders(spark, store, tmp_path):
    append(store, [number(1, 1), number(2, 1, 1002)])
    deduplicate.deduplicate_delivery(store)
    manifest = json.loads(max(tmp_path.glob("store/versions/*.json")).read_text())
    for entry in manifest["tables"].values():
        assert entry.keys() == {"schema", "folders"}
        assert all(
            Path(tmp_path, "store", folder).is_dir() for folder in entry["folders"]
        )


def test_existing_keys_are_filtered_before_shuffle(store, configure, numbers):
    with store.transaction() as txn:
        txn.write(
            append={NUMBERS: numbers((1, 50_000), f"gid % 49999 AS {model.ID}", 1001)}
        )
    deduplicate.deduplicate_register(store)
    with store.transaction() as txn:
        duplicate_id_expr = f"(gid - 50000) * 100 AS {model.ID}"
        txn.write(append={NUMBERS: numbers((50_001, 50_400), duplicate_id_expr, 1002)})

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    superseded_df = deduplicate.find_superseded_rows(
        store, [NUMBERS], model.BUSINESS_KEY, mark=50_000
    )
    assert 800 <= max(shuffle_row_counts(superseded_df)) < 1000
    assert collect_tuples(superseded_df, "gid") == [
        (gid,) for gid in range(100, 40_001, 100)
    ]


@pytest.mark.parametrize(
    ("wanted", "most_kept"), [(0, 0), (300, 500), (1200, 9000), (1300, None)]
)
def test_bounded_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, wanted, most_kept
):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 10)
    df = spark.range(20_000).selectExpr("id", "nullif(string(id % 7), '0') AS other")
    filtered_df = bloom.bloom_prefilter(
        df, df.filter(f"id < {wanted}"), ["id", "other"], wanted
    )
    assert filtered_df.filter(f"id < {wanted}").count() == wanted
    assert filtered_df is df if most_kept is None else filtered_df.count() <= most_kept


@pytest.mark.parametrize("unwanted", [0, 300, 1200, 1300])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, unwanted
):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 10)
    df = spark.range(6000).selectExpr(
        "nullif(string(id % 5), '0') AS other", "id % 3000 AS id"
    )
    excluded_df = df.filter(f"id < {unwanted // 2}").selectExpr(
        "int(id) AS id", "other"
    )
    expected_df = df.join(excluded_df, excluded_df.columns, "left_anti").select(
        *df.columns
    )
    assert collect_tuples(
        bloom.bloom_anti_join(df, excluded_df, unwanted)
    ) == collect_tuples(expected_df)


def test_large_tombstone_set_avoids_full_table_shuffle(
    store, configure, monkeypatch, numbers
):
    with store.transaction() as txn:
        txn.write(
            append={NUMBERS: numbers((1, 50_000), f"gid % 49000 AS {model.ID}", 1001)}
        )
    assert deduplicate.deduplicate_register(store) == 1000

    monkeypatch.setattr("registerkit.sources.store.FEW_REMOVED_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert max(shuffle_row_counts(store[NUMBERS].select("gid", "postcode"))) < 1200
    expected = [(gid,) for gid in range(1001, 50_001)]
    assert collect_tuples(store[NUMBERS], "gid") == expected
    assert (
        compact_tables(store) == [NUMBERS]
        and collect_tuples(store.written(NUMBERS), "gid") == expected
    )


def test_attached_table_preserves_partition_column(spark, store, tmp_path):
    df = table(spark, NUMBERS, [number(1, 1), number(2, 2), number(3, 1, 1002)])
    df.write.partitionBy("file_id").parquet(str(tmp_path / "by delivery"))
    with store.transaction() as txn:
        txn.attach(NUMBERS, str(tmp_path / "by delivery"))
    append(store, [number(4, 4, 1003)])
    assert deduplicate.deduplicate_register(store) == 1
    assert collect_tuples(store[NUMBERS], "gid", "file_id") == [
        (2, 1001),
        (3, 1002),
        (4, 1003),
    ]


def test_compaction_rewrites_only_changed_partitions(spark, store, small_ranges):
    append(store, [number(gid, gid, postcode=None) for gid in range(1, 50)])
    append(
        store, [number(gid, gid, huisletter="é" * (gid % 2)) for gid in range(50, 100)]
    )
    assert compact_and_analyze(store) == [NUMBERS] and list(
        get_range_partition_folders(store)
    ) == [0, 1, 2, 3]
    initial_folders = get_range_partition_folders(store)
    append(store, [number(100, 30, 1002)])
    deduplicate.deduplicate_register(store)
    reader = Store(spark, store.root)

    assert compact_and_analyze(store) == [NUMBERS] and compact_and_analyze(store) == []
    assert sorted(
        dict(initial_folders.items() & get_range_partition_folders(store).items())
    ) == [0, 2, 3]
    assert set(find_unused_folders(store)) & set(initial_folders.values()) == {
        initial_folders[1]
    }
    assert collect_tuples(store.written(NUMBERS)) == collect_tuples(
        reader[NUMBERS]
    ) and deduplicate.is_deduplicated(store)
    assert collect_tuples(store[ARCHIVE]) == collect_tuples(reader[ARCHIVE])
    column_stats = {
        row[:2]: row[2:] for row in collect_tuples(store[model.COLUMN_STATISTICS])
    }
    assert column_stats[NUMBERS, "postcode"] == (99, 48, 1, 6.0)
    assert column_stats[NUMBERS, "huisletter"] == (99, 49, 2, 0.5)
    assert column_stats[NUMBERS, "gid"] == (99, 0, 99, None)
    assert column_stats[model.TOWNS, "status"] == (0, 0, 0, None)
    assert (model.TOWNS, "geovlak") not in column_stats


def test_process_delta_compacts_on_request_and_rolls_back_on_later_failure(
    spark, store, monkeypatch
):
    def process(file_id, **options):
        raw_df = table(spark, model.DELTA_RECORDS, [record(1, file_id, number(0, 1))])
        options = deliveries.DeliveryOptions(compact=True, **options)
        return deliveries.process_delta(
            store, file_id, deliveries.json_source(raw_df), options
        )

    populate_store(
        store, {model.LEDGER: table(spark, model.LEDGER, map(ledger_row, [1002, 1003]))}
    )
    append(store, [number(1, 1)])
    assert process(1002) == deliveries.DeliveryOutcome(1002, removed_rows=1)
    stats_folders = store.folders(model.COLUMN_STATISTICS)
    monkeypatch.setattr(deliveries, "refresh_all", lambda *_: 1 / 0)
    assert isinstance(process(1003, refresh_at=AS_OF).error, ZeroDivisionError)
    assert (
        collect_tuples(store.written(NUMBERS), "gid")
        == collect_tuples(store[NUMBERS], "gid")
        == [(2,)]
    )
    assert stats_folders and store.folders(model.COLUMN_STATISTICS) == stats_folders


def test_merge_writes_only_changed_addresses(spark, store):
    dwellings = [version(gid, 500 + gid, hoofdadres=gid) for gid in (1, 2)]
    tables = make_register(
        spark, **{NUMBERS: [number(1, 1), number(2, 2)], model.DWELLINGS: dwellings}
    )
    address_merge.store_addresses(populate_store(store, tables), AS_OF)
    initial_version = store.version
    initial_folders = store.folders(ADDRESS_ROWS)
    append(store, [number(3, 1, 1002), number(4, 2, 1002, postcode="2000BB")])

    address_merge.merge_delivery(store, 1002)
    expected = [(1, "1000AA", initial_version), (2, "2000BB", store.version)]
    assert store.folders(ADDRESS_ROWS)[:1] == initial_folders
    assert (
        collect_tuples(store[ADDRESS_ROWS], "huisnummer", "postcode", "since_version")
        == expected
    )
    assert compact_tables(store, max_folders=2) == [ADDRESS_ROWS]
    assert removed_table(ADDRESS_ROWS) not in store
    assert (
        collect_tuples(store[ADDRESS_ROWS], "huisnummer", "postcode", "since_version")
        == expected
    )


def test_snapshot_copies_only_gid_ranges_missing_from_base(
    spark, tmp_path, small_ranges
):
    store = Store(spark, str(tmp_path / "the store"))
    backup_dir = tmp_path / "all backups"
    append(store, [number(gid, gid) for gid in range(1, 100)] + [number(100, 30, 1002)])
    compact_tables(store, max_folders=0)
    first = snapshots.snapshot_tables(store, str(backup_dir), 1002, "dups")
    deduplicate.deduplicate_delivery(store, 1002)
    second = snapshots.snapshot_tables(
        store, str(backup_dir), 1002, "de_duplicated", first.root
    )
    compact_tables(store)
    third = snapshots.snapshot_tables(store, str(backup_dir), 1003, "dups", second.root)

    assert count_rows_written_since(second, first).keys() == {
        removed_table(NUMBERS),
        ARCHIVE,
        STATISTICS,
    }
    assert count_rows_written_since(third, second) == {NUMBERS: 24}
    assert list(
        dict(
            get_range_partition_folders(third).items()
            - get_range_partition_folders(first).items()
        )
    ) == [1]
    assert [snapshot[NUMBERS].count() for snapshot in (first, second, third)] == [
        100,
        99,
        99,
    ]

    shutil.copytree(backup_dir, tmp_path / "elsewhere")
    relocated = Store(spark, str(tmp_path / "elsewhere" / "1003-dups"))
    assert all("/elsewhere/" in file for file in relocated[NUMBERS].inputFiles())
    restored = snapshots.restore_snapshot(relocated, str(tmp_path / "restored"))
    for name in (NUMBERS, ARCHIVE, STATISTICS):
        assert collect_tuples(restored[name]) == collect_tuples(store[name])


def test_snapshot_does_not_inherit_removed_or_replaced_rows_from_base(
    spark, store, tmp_path
):
    populate_store(store, make_register(spark))
    first = snapshots.snapshot_tables(
        store, str(tmp_path), 1001, "dups", str(tmp_path / "none")
    )
    with store.transaction() as txn:
        txn.write(append={removed_table(NUMBERS): store[NUMBERS].select("gid")})
        txn.write(replace={model.STREETS: store[model.STREETS].limit(0)})
    second = snapshots.snapshot_tables(store, str(tmp_path), 1002, "dups", first.root)
    for name in (NUMBERS, model.STREETS):
        assert name in second and second[name].isEmpty() and not first[name].isEmpty()
