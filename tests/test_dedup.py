from hypothesis import given
from hypothesis import strategies as st

from registerkit.operators import dedup
from tests.builders import make_df, collect_tuples

HIGH_WATER_MARK = 10
GIDS_BY_KEY = {
    "a": [1],
    "b": [2, 3],
    "c": [4, 11],
    "d": [12, 13],
    "e": [5, 6, 14, 15],
    "f": [10, 16],
    None: [17, 18],
}


def copies(spark):
    return make_df(
        spark,
        [(gid, key) for key, gids in GIDS_BY_KEY.items() for gid in gids],
        "gid long, k string",
    )


def test_deduplicates_only_non_null_keys_with_rows_above_high_water_mark(spark):
    deduplicated_df, removed_df = dedup.deduplicate(
        copies(spark), ["k"], HIGH_WATER_MARK
    )
    assert collect_tuples(removed_df, "gid", "replaced_by") == [
        (4, 11),
        (5, 15),
        (6, 15),
        (10, 16),
        (12, 13),
        (14, 15),
    ]
    assert [gid for gid, _ in collect_tuples(deduplicated_df)] == [
        1,
        2,
        3,
        11,
        13,
        15,
        16,
        17,
        18,
    ]
    assert dedup.deduplicate(deduplicated_df, ["k"], HIGH_WATER_MARK)[1].isEmpty()


def test_within_batch_and_cross_batch_duplicate_keys_are_reported_once(spark):
    df = copies(spark)
    assert collect_tuples(dedup.find_batch_duplicates(df, ["k"], HIGH_WATER_MARK)) == [
        ("d", 13, 2),
        ("e", 15, 2),
    ]
    assert collect_tuples(
        dedup.find_cross_batch_duplicates(df, ["k"], HIGH_WATER_MARK), "k"
    ) == [("c",), ("e",), ("f",)]
    duplicate_keys_df = dedup.find_duplicate_keys(df, ["k"], HIGH_WATER_MARK)
    assert collect_tuples(duplicate_keys_df) == [
        ("c", 11, 1, 1),
        ("d", 13, 2, 0),
        ("e", 15, 2, 2),
        ("f", 16, 1, 1),
    ]
    stepwise = dedup.split_duplicates(df, duplicate_keys_df, ["k"])
    single_pass = dedup.deduplicate(df, ["k"], HIGH_WATER_MARK)
    assert collect_tuples(stepwise[1]) == collect_tuples(single_pass[1])


def test_payload_changes_distinguish_null_from_empty_string(spark):
    df = make_df(
        spark,
        [(1, 1, None, "a"), (2, 1, "", "A"), (3, 1, None, "a")],
        "gid long, k int, p string, q string",
    )
    assert collect_tuples(dedup.find_payload_changes(df, ["k"], ["p", "q"])) == [
        (1, 1, 3, ""),
        (2, 1, 3, "p,q"),
    ]


@given(
    keys=st.lists(
        st.tuples(st.sampled_from([1, 2, 3, None]), st.booleans()),
        min_size=30,
        max_size=60,
    ),
    first_new=st.integers(0, 3),
)
def test_single_pass_matches_deduplicating_after_each_delivery(
    spark, easily_hot, keys, first_new
):
    gid_step = 7
    rows = [((i + 1) * gid_step, i // 10, *key) for i, key in enumerate(keys)]
    df = make_df(spark, rows, "gid long, file_id long, a int, b boolean")
    high_water_mark = first_new * 10 * gid_step
    expected_rows, expected_replacements = [], []
    for row in rows:
        if row[0] > high_water_mark and None not in row:
            superseded = [old for old in expected_rows if old[2:] == row[2:]]
            expected_replacements += [(old[0], *row[:2]) for old in superseded]
            expected_rows = [old for old in expected_rows if old not in superseded]
        expected_rows.append(row)

    replacements_df = dedup.trace_replacements(df, ["a", "b"], high_water_mark)
    assert collect_tuples(
        replacements_df, "gid", "replaced_by", "replaced_in"
    ) == sorted(expected_replacements)
    assert (
        collect_tuples(dedup.deduplicate(df, ["a", "b"], high_water_mark)[0])
        == expected_rows
    )
    assert collect_tuples(dedup.drop_superseded_rows(df, ["a", "b"])) == collect_tuples(
        dedup.deduplicate(df, ["a", "b"])[0]
    )
