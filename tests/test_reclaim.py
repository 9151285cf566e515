"""Soft-deleted rows are purged once enough accumulate, without changing what jobs read."""

import pytest

from registerkit import model
from registerkit.jobs import deduplicate, deliveries, reclaim, snapshots
from registerkit.jobs.compact import compact_tables
from registerkit.model import ARCHIVE, NUMBERS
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
)
from tests.test_incremental import append, count_rows_written_since

REMOVED_TABLE = removed_table(NUMBERS)


@pytest.fixture
def ranged(spark, store, monkeypatch):
    """Return a store with house numbers 25 to 124 and matching gids, in four range partitions."""
    monkeypatch.setattr(partitions, "GIDS_PER_RANGE", 25)
    append(store, [number(gid, gid) for gid in range(25, 125)])
    compact_tables(store, max_folders=0)
    return store


def test_partitions_are_rewritten_only_after_enough_deletes_accumulate(spark, ranged):
    store = ranged
    written_counts = []
    purged_counts = []
    for month in range(3):
        removed_gids_df = (
            spark.range(25, 125).filter(f"id % 25 div 2 = {month}").toDF("gid")
        )
        with store.transaction() as txn:
            txn.write(append={REMOVED_TABLE: removed_gids_df})
        store_before = Store(spark, store.root)
        purged_counts.append(reclaim.reclaim_space(store).get(NUMBERS, 0))
        written_counts.append(
            count_rows_written_since(store, store_before).get(NUMBERS, 0)
        )
    assert (purged_counts, written_counts) == (
        [0, 0, 24],
        [0, 0, 76],
    ) and REMOVED_TABLE not in store
    assert collect_tuples(store[NUMBERS], "gid") == [
        (gid,) for gid in range(25, 125) if gid % 25 >= 6
    ]


def test_monthly_job_reclaims_large_removal_list_and_rolls_back_on_failure(
    spark, store, monkeypatch
):
    def process_delivery(file_id, **options):
        raw_df = table(spark, model.DELTA_RECORDS, [record(1, file_id, number(0, 1))])
        source = deliveries.json_source(raw_df)
        return deliveries.process_delta(
            store, file_id, source, deliveries.DeliveryOptions(**options)
        )

    populate_store(
        store, {model.LEDGER: table(spark, model.LEDGER, map(ledger_row, [1002, 1003]))}
    )
    append(store, [number(1, 1)])
    monkeypatch.setattr(reclaim, "FEW_REMOVED_BYTES", 0)
    assert (
        process_delivery(1002) == deliveries.DeliveryOutcome(1002, removed_rows=1)
        and REMOVED_TABLE not in store
    )
    monkeypatch.setattr(deliveries, "refresh_all", lambda *_: 1 / 0)
    assert isinstance(process_delivery(1003, refresh_at=AS_OF).error, ZeroDivisionError)
    assert (
        collect_tuples(store.written(NUMBERS), "gid")
        == collect_tuples(store[NUMBERS], "gid")
        == [(2,)]
    )


def test_reclaim_is_noop_on_empty_store_and_rejects_fraction_above_one(store):
    assert reclaim.reclaim_space(store) == {}
    with pytest.raises(ValueError, match="share"):
        reclaim.reclaim_space(store, 20)
