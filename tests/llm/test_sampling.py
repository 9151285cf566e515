"""Test bounded hash sampling against a full table sort."""

from pyspark.sql import functions as F

from registerkit.llm.sampling import hash_sample


def test_samples_lowest_hashes_regardless_of_partitioning(spark):
    expected = spark.range(5000).orderBy(F.xxhash64("id")).take(40)
    for num_partitions in (1, 13):
        df = spark.range(0, 5000, numPartitions=num_partitions)
        assert hash_sample(df, "id", 40).collect() == expected


def test_samples_duplicate_rows_only_once(spark):
    expected = spark.range(5000).orderBy(F.xxhash64("id")).take(40)
    duplicates_df = spark.range(2500).select(F.lit(expected[0].id))
    assert (
        hash_sample(spark.range(5000).union(duplicates_df), "id", 40).collect()
        == expected
    )


def test_returns_all_rows_when_input_is_smaller_than_sample_size(spark):
    df = spark.range(4).selectExpr("nullif(id, 0) AS id")
    assert {row.id for row in hash_sample(df, "id", 40).collect()} == {None, 1, 2, 3}
    assert hash_sample(df.limit(0), "id", 40).collect() == []
