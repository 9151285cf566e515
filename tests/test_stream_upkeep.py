"""Tests that file reads per micro-batch do not grow with the batch count or register size."""

import pyarrow.parquet as pq
import pytest

from registerkit.jobs import compact, deduplicate, reclaim
from registerkit.model import ARCHIVE, KEY_STATE, NUMBERS, REGISTER, SCHEMAS
from registerkit.sources.store import Store, removed_table
from registerkit.streaming import keys
from registerkit.streaming.deliveries import stream_versions
from tests.builders import populate_store, number, table, collect_tuples


@pytest.fixture
def stream(spark, store, tmp_path):
    """Return a function that streams house number rows into the store, one list per micro-batch."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batches(*batches):
        for rows in batches:
            file_name = f"{rows[0]['gid']:06d}.parquet"
            pq.write_table(table(spark, NUMBERS, rows).toArrow(), input_dir / file_name)
        reader = spark.readStream.schema(SCHEMAS[NUMBERS]).option(
            "maxFilesPerTrigger", 1
        )
        stream_versions(
            reader.parquet(str(input_dir)), store, NUMBERS
        ).awaitTermination()

    return run_batches


def test_folder_count_stays_bounded_over_fifty_batches(spark, store, stream, configure):
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.codegen.wholeStage": "false"}
    )
    populate_store(
        store,
        {NUMBERS: table(spark, NUMBERS, [number(gid, gid) for gid in range(1, 9001)])},
    )
    (large_folder,) = store.folders(NUMBERS)
    stream(
        *([number(9001 + batch, 1 + batch % 20, 1002 + batch)] for batch in range(50))
    )

    versions = [
        Store(spark, store.root, store.version - offset)
        for offset in reversed(range(50))
    ]
    max_folder_counts = [
        max(len(stored.folders) for stored in version.tables.values())
        for version in versions
    ]
    assert (
        max(max_folder_counts[10:])
        <= max(max_folder_counts[:10])
        <= compact.MAX_UNPARTITIONED_FOLDERS
    )
    assert large_folder in store.folders(NUMBERS)
    assert (store[NUMBERS].count(), store[ARCHIVE].count()) == (9000, 50)
    assert collect_tuples(store[NUMBERS].filter("gid > 9000"), "gid") == [
        (n,) for n in range(9031, 9051)
    ]


def test_batch_reads_only_buckets_for_its_keys(spark, store, stream, monkeypatch):
    monkeypatch.setattr(keys, "BUCKET_BYTES", 8000)
    stream([number(gid, gid) for gid in range(1, 3001)])
    buckets = store.folders(KEY_STATE)
    assert len(buckets) > 8

    duplicate_rows = [number(3001, 5, 1002)]
    incoming_df = keys.build_key_entries(
        table(spark, NUMBERS, duplicate_rows), REGISTER[NUMBERS]
    )
    matched_df = keys.lookup_key_entries(store, incoming_df)
    assert (
        collect_tuples(matched_df, "gid") == [(5,)]
        and len(matched_df.inputFiles()) == 1
    )
    stream(duplicate_rows)
    assert collect_tuples(store[ARCHIVE], "gid", "replaced_by") == [(5, 3001)]
    assert store.folders(KEY_STATE)[:-1] == buckets


def test_key_state_reflects_changes_by_other_jobs_between_batches(spark, store, stream):
    stream([number(1, 1), number(2, 2)])
    with store.transaction() as txn:
        txn.write(append={NUMBERS: table(spark, NUMBERS, [number(5, 1, 1003)])})
    deduplicate.deduplicate_register(store)
    compact.compact_and_analyze(store)
    stream([number(3, 1, 1002), number(6, 1, 1004)])
    archived = collect_tuples(store[ARCHIVE], "gid", "replaced_by", "file_id")
    assert archived == [(1, 3, 1002), (3, 5, 1003), (5, 6, 1004)]
    assert collect_tuples(store[NUMBERS], "gid") == [(2,), (6,)]


@pytest.mark.parametrize("upkeep", [compact.compact_tables, reclaim.reclaim_space])
def test_layout_only_maintenance_preserves_key_state(store, stream, upkeep):
    stream([number(1, 1), number(2, 2), number(5, 1, 1003)])
    state_folders = store.folders(KEY_STATE)
    assert NUMBERS in upkeep(store)
    stream([number(3, 1, 1002), number(6, 2, 1004)])
    assert store.folders(KEY_STATE)[:-1] == state_folders
    assert collect_tuples(store[ARCHIVE], "gid", "replaced_by") == [
        (1, 3),
        (2, 6),
        (3, 5),
    ]
    assert collect_tuples(store[NUMBERS], "gid") == [(5,), (6,)]


def test_stream_purges_removed_rows_and_deduplicates_them_on_replay(
    store, stream, monkeypatch
):
    monkeypatch.setattr(reclaim, "FEW_REMOVED_BYTES", 0)
    stream([number(gid, gid) for gid in range(1, 5001)])
    stream(
        [number(10_000 + n, n, 1002) for n in range(1, 801)],
        [number(11_000, 801, 1003)],
    )
    # The tombstone table has not doubled in size, so the last batch skipped the reclaim check.
    assert len(store.folders(removed_table(NUMBERS))) == 2
    assert store.written(NUMBERS).count() == 5801

    stream([number(20_000 + n, n, 1004) for n in range(1001, 2001)])
    assert (
        removed_table(NUMBERS) not in store and store.written(NUMBERS).count() == 5000
    )
    stream([number(7, 7), number(9000, 7)])
    archived = collect_tuples(
        store[ARCHIVE].filter("gid IN (7, 9000)"), "gid", "replaced_by"
    )
    assert archived == [(7, 9000), (9000, 10_007)] and store[NUMBERS].count() == 5000
