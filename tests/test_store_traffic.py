"""Tests that reading a stored table does not shuffle it, regardless of the broadcast threshold."""

import pytest

from registerkit.model import NUMBERS
from registerkit.session import get_broadcast_threshold
from registerkit.sources.store import removed_table
from tests.builders import populate_store, make_df, number, table, collect_tuples
from tests.shuffles import NO_BROADCAST_CONF, shuffle_row_counts


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("10MB", 10 << 20), ("256k", 256 << 10), ("70b", 70), ("-1", None)],
)
def test_broadcast_threshold_parses_size_units(spark, configure, setting, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert get_broadcast_threshold(spark) == limit


def test_tombstones_above_broadcast_threshold_do_not_shuffle_table(
    spark, store, configure
):
    populate_store(
        store,
        {NUMBERS: table(spark, NUMBERS, [number(gid, gid) for gid in range(3000)])},
    )
    with store.transaction() as txn:
        txn.write(
            append={removed_table(NUMBERS): make_df(spark, [(0,), (1,)], "gid long")}
        )
    configure(NO_BROADCAST_CONF)
    assert collect_tuples(store[NUMBERS], "gid") == [(gid,) for gid in range(2, 3000)]
    assert max(shuffle_row_counts(store[NUMBERS])) < 100
