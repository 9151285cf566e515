import random
from datetime import datetime, timedelta

import pytest

from registerkit.operators import changes, ordered, quality, relational
from registerkit.operators.intervals import overlap_join
from registerkit.operators.numbering import assign_dense_ids
from tests.builders import NOW, make_df, collect_tuples


def test_dense_ids_follow_sort_order_across_partitions_with_nulls_last(
    spark, scattered
):
    words = [*(f"w{i % 37}" for i in range(300)), None, "É", "Z", "😀", "ｚ", ""]
    numbered_df, count = assign_dense_ids(
        make_df(spark, [(word,) for word in words], "w string").repartition(5),
        ["w"],
        start=11,
    )
    assert count == len(words)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_tuples(numbered_df) == list(
        enumerate([*sorted(word for word in words if word is not None), None], 11)
    )


def test_dense_ids_handle_empty_input(spark):
    numbered_df, count = assign_dense_ids(make_df(spark, [], "w string"), ["w"])
    assert (count, numbered_df.columns, numbered_df.count()) == (0, ["gid", "w"], 0)


@pytest.mark.parametrize(
    "hot_rows", [1, 100, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_neighbours_are_unaffected_by_hot_key_splitting(
    spark, scattered, monkeypatch, hot_rows
):
    monkeypatch.setattr(ordered, "HOT_ROWS", hot_rows)
    rng = random.Random(1)
    rows = [
        (rng.choice("hhhhab"), i, i if rng.random() < 0.1 else None)
        for i in range(-50, 250)
    ]
    df = make_df(spark, rows, "k string, t int, v int")
    neighbours_df = ordered.with_neighbours(
        df, ["k"], ["t"], before={"before": "v"}, after={"after": "v"}, position="place"
    )

    def build_expected_row(key, time):
        values = [v for k, _, v in rows if k == key and v is not None]
        before = max((v for v in values if v < time), default=None)
        after = min((v for v in values if v > time), default=None)
        return time, before, after, sum(k == key and t <= time for k, t, _ in rows)

    assert collect_tuples(neighbours_df, "t", "before", "after", "place") == [
        build_expected_row(key, time) for key, time, _ in rows
    ]


@pytest.mark.parametrize("periods_per_bucket", [4, 1000])
def test_overlap_join_matches_brute_force(spark, periods_per_bucket):
    rng = random.Random(9)
    # These timestamps span the daylight saving gap in the session time zone.
    timestamps = [
        None,
        *(datetime(2025, 3, 30) + timedelta(minutes=20 * i) for i in range(15)),
    ]
    left_rows, right_rows = (
        [
            (row_id, rng.choice([1, 1, 1, 1, 2, None]), *rng.choices(timestamps, k=2))
            for row_id in range(120)
        ]
        for _ in range(2)
    )
    period_schema = "k int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    joined_df = overlap_join(
        make_df(spark, left_rows, f"a int, {period_schema}"),
        make_df(spark, right_rows, f"b int, {period_schema}"),
        "k",
        periods_per_bucket,
    )
    intersections = [
        (a[0], b[0], max(a[2], b[2]), min(filter(None, (a[3], b[3])), default=None))
        for a in left_rows
        for b in right_rows
        if a[1] and a[1] == b[1] and a[2] and b[2]
    ]
    assert collect_tuples(joined_df, "a", "b", "valid_from", "valid_to") == [
        row for row in intersections if not row[3] or row[2] < row[3]
    ]


def test_columns_are_truncated_by_code_point_and_null_overrides_are_ignored(spark):
    df = make_df(spark, [("é😀xyz", None), ("a", "own")], "name string, other string")
    merged_df = relational.override_columns(df, {"name": "other"})
    conformed_df = relational.conform_columns(merged_df, {"name": 2}, {"name": "short"})
    assert (conformed_df.columns, collect_tuples(conformed_df)) == (
        ["short"],
        [("ow",), ("é😀",)],
    )


def test_distinct_on_append_and_upsert_use_null_safe_keys(spark):
    target_df = make_df(spark, [(None, "old"), (1, "old")], "k int, v string")
    source_df = make_df(spark, [(None, "new"), (2, "new")], "k int, v string")
    assert collect_tuples(relational.append_if_absent(target_df, source_df, ["k"])) == [
        (1, "old"),
        (2, "new"),
        (None, "old"),
    ]
    assert collect_tuples(relational.upsert(target_df, source_df, ["k"])) == [
        (1, "old"),
        (2, "new"),
        (None, "new"),
    ]
    union_df = relational.union_tagged({"x": target_df, "y": source_df}, "side")
    assert collect_tuples(
        relational.distinct_on(union_df, ["k"], ["v"]), "k", "side"
    ) == [
        (1, "x"),
        (2, "y"),
        (None, "y"),
    ]


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint, int"):
        relational.skew_join(
            make_df(spark, [], "k int"), make_df(spark, [], "k long"), ["k"]
        )


def test_quality_checks_ignore_nulls_except_in_unique_keys(spark):
    df = make_df(spark, [(1, 5), (1, -1), (None, None), (None, 20)], "k int, v int")
    violations_df = quality.check_rows(
        df, {"positive": "v > 0", "small": "v < 10", "keyed": "k IS NOT NULL"}
    )
    assert collect_tuples(violations_df, "rule_name", "v") == [
        ("keyed", 20),
        ("keyed", None),
        ("positive", -1),
        ("small", 20),
    ]
    assert collect_tuples(quality.check_unique(df, ["k"])) == [(1, 2), (None, 2)]
    assert collect_tuples(quality.check_references(df, df, {"k": "v"})) == [(1, 2)]


def test_partial_updates_distinguish_explicit_null_from_unchanged(spark):
    target_df = make_df(
        spark, [(1, "a", "b"), (2, "a", "b")], "k int, p string, q string"
    )
    change_log_df = make_df(
        spark,
        [
            (1, 1, "p", "first", None),
            (1, 2, "p", None, None),
            (2, 3, "q", None, "set"),
            (9, 4, "p", "x", None),
        ],
        "k int, t int, sets string, p string, q string",
    )
    merged_df = changes.apply_changes(
        target_df, change_log_df, ["k"], {"p": "sets = 'p'", "q": "sets = 'q'"}, "t"
    )
    assert collect_tuples(merged_df) == [(1, None, "b"), (2, "a", "set")]


def test_only_changed_rows_are_timestamped_and_audited(spark):
    old_ts = NOW - timedelta(days=2)
    explicit_ts = NOW - timedelta(days=1)
    schema = "k int, v string, modify_dt timestamp"
    old_df = make_df(
        spark,
        [(1, "same", old_ts), (2, None, old_ts), (3, "a", old_ts), (4, "gone", old_ts)],
        schema,
    )
    new_df = make_df(
        spark,
        [
            (1, "same", old_ts),
            (2, "set", old_ts),
            (3, "b", explicit_ts),
            (5, "new", None),
        ],
        schema,
    )
    updated_df = changes.update_modified_timestamp(old_df, new_df, ["k"], NOW)
    expected_seconds = [ts.timestamp() for ts in (old_ts, NOW, explicit_ts, NOW)]
    assert collect_tuples(updated_df, "k", "unix_seconds(modify_dt)") == list(
        zip([1, 2, 3, 5], expected_seconds)
    )
    audit_df = changes.build_audit_trail(old_df, updated_df, ["k"])
    assert collect_tuples(audit_df, "k", "v", "operation") == [
        (2, "set", "U"),
        (3, "b", "U"),
        (4, "gone", "D"),
        (5, "new", "I"),
    ]


def test_change_set_counts_duplicate_rows(spark):
    old_df, new_df = (
        make_df(spark, [(v,) for v in values], "v int")
        for values in ([1, 1, 1, 2, None], [1, 2, 3, None])
    )
    assert collect_tuples(changes.compute_change_set(old_df, new_df)) == [
        (1, "D", 2),
        (3, "I", 1),
    ]
