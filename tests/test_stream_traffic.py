"""Tests that streaming jobs do not shuffle unaffected rows."""

from registerkit import model
from registerkit.streaming import keys
from tests.builders import populate_store, number, table, collect_tuples
from tests.shuffles import NO_BROADCAST_CONF, shuffle_row_counts

ROWS = 3000


def numbers(spark):
    return table(spark, model.NUMBERS, [number(gid, gid) for gid in range(1, ROWS + 1)])


def test_shuffles_only_affected_key_state_entries(spark, store, configure):
    entries_df = keys.build_key_entries(numbers(spark), model.REGISTER[model.NUMBERS])
    entries_df = keys.with_origins(entries_df, store[model.LOAD_LOG])
    revised_df = entries_df.filter("gid = 7").withColumn(
        "revision", entries_df.revision + 1
    )
    populate_store(store, {model.KEY_STATE: entries_df.union(revised_df)})
    configure(NO_BROADCAST_CONF)
    matched_df = keys.lookup_key_entries(store, entries_df.filter("gid IN (7, 8)"))
    assert collect_tuples(matched_df, "gid", "revision") == [(7, 1), (8, 0)]
    assert max(shuffle_row_counts(matched_df)) < 100
    latest_df = keys._drop_outdated_entries(store[model.KEY_STATE])
    assert collect_tuples(latest_df, "gid", "revision") == [
        (n, int(n == 7)) for n in range(1, ROWS + 1)
    ]
    assert max(shuffle_row_counts(latest_df)) < 100
