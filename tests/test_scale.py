"""Scalability tests for query plans: pushdown, partition balance and skew handling."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from registerkit import session
from registerkit.functions.sql import per_table_value
from registerkit.model import DWELLINGS, NUMBERS, STREETS
from registerkit.operators import components, dedup, ordered
from registerkit.operators.intervals import overlap_join
from registerkit.operators.nearest import find_nearest_site
from registerkit.operators.numbering import assign_dense_ids
from registerkit.operators.relational import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    skew_join,
)
from registerkit.operators.search import translate_tokens
from registerkit.operators.spatial import join_points_to_boxes
from registerkit.plans import address_checks, geocoding
from registerkit.plans.addresses import addresses, geo_addresses
from registerkit.plans.inflation import address_inflation
from registerkit.plans.register import TAGGED_KEY, Register, get_version_keys
from registerkit.queries import checks, derived, duplicates, history, loading, lookups
from registerkit.sources.files import HadoopFileSystem
from registerkit.sources.tables import TableFolder
from tests.builders import AS_OF, make_register

ROWS = 300_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df):
    """Return the fraction of all rows in the largest partition of the final stage."""
    sizes = (
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(sizes.to_pylist()) / sum(sizes.to_pylist())


def get_skew_join_keys(df):
    """Execute ``df`` and return the keys of the joins in which AQE split skewed partitions."""
    df.toArrow()
    joins = re.findall(r"Join\(skew=true\) \[(.*?)\]", get_executed_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(joins)))


@pytest.fixture
def large(configure):
    """Configure Spark to plan small tables as if they were large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture
def hot(spark, large):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(1, ROWS, numPartitions=16).selectExpr(
        "id AS gid", "IF(id % 3 = 0, 0, id) AS k"
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(hot):
    counts_df = hot.groupBy("k").count()
    assert largest_partition_fraction(hot.join(counts_df, "k")) > 0.3
    assert largest_partition_fraction(skew_join(hot, counts_df, ["k"])) < 0.1


def test_previous_value_lookup_avoids_skew_on_hot_key(hot):
    assert (
        largest_partition_fraction(
            ordered.with_neighbours(hot, ["k"], ["gid"], before={"v": "gid"})
        )
        < 0.1
    )


def test_dense_ids_avoid_skew_on_duplicate_rows(hot):
    numbered_df, count = assign_dense_ids(hot.select("k"), ["k"])
    assert largest_partition_fraction(numbered_df) < 0.1
    assert numbered_df.selectExpr("count(DISTINCT gid)", "max(gid)").first() == (
        count,
        ROWS - 1,
    )


@pytest.mark.parametrize("count", [9000, ROWS])
def test_high_degree_vertex_edges_are_balanced_at_any_graph_size(hot, count):
    for seed in range(3):
        edges_df = hot.filter(f"gid <= {count}").selectExpr("k AS a", "-gid AS b")
        assert (
            largest_partition_fraction(
                components._partition_edges(edges_df, (), count, 64, seed)
            )
            < 0.06
        )


def test_small_boxes_in_dense_cell_avoid_all_pairs_comparison(spark):
    # A cross join would take 90 billion comparisons.
    points_df = spark.range(ROWS).selectExpr("id % 600 / 8 AS x", "id div 600 / 8 AS y")
    boxes_df = points_df.selectExpr(
        "x AS min_x", "y AS min_y", "x + 0.1 AS max_x", "y + 0.1 AS max_y"
    )
    assert join_points_to_boxes(points_df, boxes_df).count() == ROWS


def test_points_in_one_coarse_cell_are_balanced_across_partitions(spark, large):
    points_df = spark.range(ROWS, numPartitions=16).selectExpr(
        "id % 600 / 1 AS x", "id / 600 AS y"
    )
    bounds = "-1D AS min_x", "-1D AS min_y", "1e7 + id AS max_x", "1e7 AS max_y"
    boxes_df = spark.range(3).selectExpr(*bounds)
    assert largest_partition_fraction(join_points_to_boxes(points_df, boxes_df)) < 0.1


@pytest.fixture
def hot_street(spark, large):
    """Return a skewed register in which one street has a third of the house numbers."""

    def replicate_row(table_name, **exprs):
        ids_df = spark.range(60_000, numPartitions=16).selectExpr("id + 1 AS n")
        df = ids_df.join(F.broadcast(tables[table_name].limit(1)))
        exprs = {"gid": "n", "identificatie": "n", **exprs}
        return df.withColumns(
            {column: F.expr(sql) for column, sql in exprs.items()}
        ).drop("n")

    tables, point_expr = (
        make_register(spark),
        "named_struct('x', sqrt(n), 'y', cbrt(n), 'z', 0D)",
    )
    street_expr = "IF(n % 3 = 0, 1, n)"
    town_expr = "IF(n % 10 = 0, NULL, 2L)"
    tables |= {
        NUMBERS: replicate_row(
            NUMBERS,
            gerelateerdeopenbareruimte=street_expr,
            gerelateerdewoonplaats=town_expr,
        ),
        DWELLINGS: replicate_row(DWELLINGS, hoofdadres="n", geopunt=point_expr),
        STREETS: replicate_row(STREETS),
    }
    return Register(tables, AS_OF)


def test_geo_addresses_avoid_skew_on_hot_street(hot_street):
    assert largest_partition_fraction(geo_addresses(hot_street)) < 0.1


@pytest.mark.parametrize(
    "report",
    [
        address_inflation,
        address_checks.town_overrides,
        address_checks.dwellings_outside_town,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_use_skew_join_on_hot_street(report, hot_street, monkeypatch):
    monkeypatch.setattr(address_checks, "checkpoint", lambda df: df)
    assert "street_id" in get_skew_join_keys(report(hot_street))


@pytest.mark.parametrize("versions", [2, 200])
def test_overlap_join_avoids_skew_on_hot_key(spark, hot, versions):
    def make_period_exprs(day):
        start = f"timestamp_ntz'2020-01-01' + make_dt_interval(int({day}))"
        return f"{start} AS valid_from", f"{start} + INTERVAL 1 DAY AS valid_to"

    versions_df = spark.range(versions).selectExpr("0L AS k", *make_period_exprs("id"))
    versions_df = versions_df.union(
        hot.filter("k > 0").selectExpr("k", *make_period_exprs(0))
    )
    assert (
        largest_partition_fraction(
            overlap_join(hot.selectExpr("*", *make_period_exprs(0)), versions_df, "k")
        )
        < 0.1
    )


def test_token_translation_uses_skew_join_on_frequent_token(hot):
    tokens_df = hot.selectExpr("gid", "array(string(k), 'no' || gid) AS tokens")
    assert "token" in get_skew_join_keys(translate_tokens(tokens_df, F.upper))


def test_nearest_site_broadcasts_coarsest_grid_levels(spark, large):
    sites_df = spark.range(900).selectExpr(
        "id", "id % 30 * 100D AS x", "id div 30 * 100D AS y"
    )
    plan = get_executed_plan(find_nearest_site(sites_df, sites_df, ["id"]))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)


def test_deduplication_drops_duplicates_before_its_only_shuffle(hot):
    plan = get_executed_plan(dedup.drop_superseded_rows(hot, ["k"]))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_broadcast_is_used_only_within_row_limit(hot):
    assert "BroadcastHashJoin" in get_executed_plan(
        hot.join(broadcast_if_small(hot, MAX_BROADCAST_ROWS), "gid")
    )
    assert "Broadcast" not in get_executed_plan(
        hot.join(broadcast_if_small(hot, MAX_BROADCAST_ROWS + 1), "gid")
    )


def test_high_water_mark_filter_is_pushed_down_to_scan(spark, data_dir, large):
    keys_df = get_version_keys(TableFolder(spark, data_dir))
    plan = get_executed_plan(
        dedup.find_batch_duplicates(
            keys_df, TAGGED_KEY, per_table_value({NUMBERS: 12345})
        )
    )
    assert "GreaterThan(gid,12345)" in plan
    assert "huisnummer" not in plan


@pytest.mark.parametrize(
    "query", [loading.load_delta_records, loading.append_new_versions]
)
def test_load_queries_scan_only_above_high_water_mark(
    query, spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scans = re.findall(
        rf"FileScan.*/{NUMBERS}\.parquet.*", get_executed_plan(query(spark, data_dir))
    )
    assert scans and all("GreaterThan(gid," in scan for scan in scans)


def test_addresses_scan_large_tables_once_with_pushdown_and_column_pruning(
    spark, data_dir, large
):
    plan = get_executed_plan(addresses(Register(TableFolder(spark, data_dir), AS_OF)))
    assert (
        plan.count("/nummeraanduiding.parquet")
        == plan.count("/verblijfsobject.parquet")
        == 1
    )
    assert "LessThanOrEqual(begindatumtijdvakgeldigheid" in plan
    assert "documentnummer" not in plan


@pytest.mark.parametrize(
    "query",
    [
        checks.dangling_references,
        checks.dropped_address_links,
        checks.town_overrides,
        derived.address_search_labels,
        duplicates.duplicate_address_inflation,
        history.address_changes,
        history.address_stock_by_month,
        lookups.addresses_in_box,
        lookups.geocode_by_postcode,
        lookups.lookup_addresses_by_id,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_broadcasts_cartesian_products_single_partitions_and_python_udfs(
    query, spark, data_dir, large, monkeypatch
):
    monkeypatch.setattr(geocoding, "checkpoint", lambda df: df)
    assert not re.findall(
        "Broadcast|CartesianProduct|SinglePartition|Python",
        get_executed_plan(query(spark, data_dir)),
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert session.new_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = session.scratch_table(spark.range(3))
    with session.scratch_scope(spark):
        (scoped_file,) = session.scratch_table(
            spark.range(3, numPartitions=1)
        ).inputFiles()
    assert outer_df.count() == 3 and not HadoopFileSystem(spark, scoped_file).exists("")


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)


def test_dense_cell_is_split_without_aqe_skew_join(spark, large, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    points_df = spark.range(ROWS).selectExpr("id % 600 / 1 AS x", "id / 600 AS y")
    bounds = "-1D AS min_x", "-1D AS min_y", "1e7 + id AS max_x", "1e7 AS max_y"
    joined_df = join_points_to_boxes(points_df, spark.range(2).selectExpr(*bounds))
    assert joined_df.count() == 2 * ROWS
    assert largest_partition_fraction(joined_df) < 0.4
