"""Check every query against its reference SQL or other known properties of its result."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import StopWordsRemover

from registerkit.model import BUSINESS_KEY, KEYED_TABLES, KNOWN_TABLES, REGISTER
from registerkit.queries import catalogue, derived_sql, duplicates_sql, learned
from registerkit.queries.common_sql import LABEL_CTES, requests, statement, tokens
from registerkit.queries.common_sql import REGISTER_CTES as REGISTER_VIEWS
from tests.compare import assert_same_rows, run_sql
from tests.conftest import sample_folder
from tests.plain_archives import rows_in
from tests.plain_outlines import count_polygons_and_holes
from tests.plain_stemmer import stem

QUERIES = catalogue.all_queries()
# A SQL constant named after a query, in its sibling _sql module, defines the full expected result.
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if find_spec(module := f"{query.__module__}_sql")
    if (sql := getattr(import_module(module), name.upper(), None))
}


def parametrize_queries(*names):
    """Parametrize a test over the named queries, providing each query's output as ``result``."""
    return pytest.mark.parametrize("name", names)


@pytest.fixture(scope="module")
def running(request, spark, any_tables):
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""
    tests = [item for item in request.session.items if "running" in item.fixturenames]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name):
        return QUERIES[name](spark, any_tables).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(name, running):
    return running[name].result()


def index_by_table_and_delivery(table):
    return {(row["table_name"], row["file_id"]): row for row in table.to_pylist()}


@parametrize_queries(*REFERENCE_SQL)
def test_query_matches_reference_sql(name, result, any_tables):
    assert_same_rows(result, run_sql(REFERENCE_SQL[name], any_tables))


@parametrize_queries("deduplicate_delivery")
def test_archive_contains_superseded_rows_with_all_remaining_columns(
    result, any_tables
):
    superseded = run_sql(duplicates_sql.DISPLACED_BY_LATEST_DELIVERY, any_tables)
    assert_same_rows(result.drop("rest"), superseded)
    source_rows = {
        (name, row["gid"]): row
        for name in KEYED_TABLES
        for row in run_sql(f"FROM {name}", any_tables).to_pylist()
    }

    def to_json_value(value):
        return value.isoformat() if hasattr(value, "isoformat") else value

    for row in result.to_pylist():
        original = source_rows[row["table_name"], row["gid"]]
        expected = [
            (name, to_json_value(original[name]))
            for name in REGISTER[row["table_name"]].rest.names
        ]
        assert list(json.loads(row["rest"]).items()) == expected


@parametrize_queries("municipality_outlines", "province_outlines")
def test_dissolved_outlines_match_reference_measurements(name, result, any_tables):
    sql = getattr(derived_sql, name.replace("outlines", "measures").upper())
    assert_same_rows(
        result.drop(["polygon_count", "hole_count"]), run_sql(sql, any_tables)
    )
    keys = result.column_names[1:3]
    counts = count_polygons_and_holes(keys, any_tables)
    for row in result.to_pylist():
        expected = counts.get(tuple(row[key] for key in keys), (0, 0))
        assert (row["polygon_count"], row["hole_count"]) == expected


@parametrize_queries("load_delivery_archives")
def test_zipped_delivery_row_counts_match_reference_reader(result, any_tables):
    loaded = [row for row in result.to_pylist() if row["outcome"] == "loaded"]
    expected = Counter(
        (archive["file_id"], row["table_name"])
        for archive in run_sql("FROM delivery_archive", any_tables).to_pylist()
        for row in rows_in(archive["content"]) or ()
    )
    assert {
        (row["file_id"], row["table_name"]): row["row_count"] for row in loaded
    } == expected


@parametrize_queries("stream_declared_tables")
def test_streaming_archives_matches_batch_load_and_deduplication(result, any_tables):
    pending_sql = """SELECT file_id, list(content ORDER BY archive_id) AS contents
             FROM delivery_archive JOIN file_ledger USING (file_id)
             WHERE file_status IN ('Registered', 'Downloaded') GROUP BY ALL ORDER BY file_id"""
    table_sql = "SELECT '{0}' AS table_name, * FROM {0} ORDER BY gid"
    tables = {
        name: run_sql(table_sql.format(name), any_tables).to_pylist()
        for name in KNOWN_TABLES
    }
    for delivery in run_sql(pending_sql, any_tables).to_pylist():
        archives = list(map(rows_in, delivery["contents"]))
        for row in () if None in archives else sum(archives, []):
            rows = tables[row["table_name"]]
            gid = rows[-1]["gid"] + 1 if rows else 1
            rows.append({**row, "gid": gid, "file_id": delivery["file_id"]})

    def get_dedup_key(row):
        key = tuple(row[column] for column in BUSINESS_KEY)
        is_keyed = KNOWN_TABLES[row["table_name"]].key and None not in key
        return row["table_name"], key if is_keyed else row["gid"]

    latest_rows = {get_dedup_key(row): row for rows in tables.values() for row in rows}
    assert_same_rows(
        result, pa.Table.from_pylist(list(latest_rows.values()), result.schema)
    )


@parametrize_queries("stream_archive_receipts")
def test_streamed_archive_receipts_match_reference_reader(result, any_tables):
    archives_sql = """SELECT *, file_status IN ('Registered', 'Downloaded') AS due
                 FROM delivery_archive LEFT JOIN file_ledger USING (file_id)"""
    archives = run_sql(archives_sql, any_tables).to_pylist()
    corrupt_archives = [
        row for row in archives if row["due"] and rows_in(row["content"]) is None
    ]
    failed_file_ids = {row["file_id"] for row in corrupt_archives}
    for row in archives:
        load_outcome = "withheld" if row["file_id"] in failed_file_ids else "loaded"
        row["outcome"] = load_outcome if row["due"] else "not_pending"
    for row in corrupt_archives:
        row["outcome"] = "damaged"
    assert_same_rows(result, pa.Table.from_pylist(archives, result.schema))


@parametrize_queries("refresh_selected_tables")
def test_selected_refreshes_share_one_counter(result, any_tables):
    full_log = (
        run_sql(derived_sql.REFRESH_DERIVED_TABLES, any_tables)
        .sort_by("seq_no")
        .to_pylist()
    )
    tables = {row["mview_name"]: row for row in full_log}

    def make_log_entry(name, refresh_no):
        return {
            "mview_name": name,
            "refresh_no": refresh_no,
            "seq_no": tables[name]["seq_no"],
            "refresh_type": "M" if name == "adres" else "A",
            "operation": "U" if refresh_no else "I",
            "row_count": tables[name]["row_count"] if refresh_no else None,
        }

    refreshed = [
        *(name for name in tables if name != "adres"),
        "adres",
        "geo_postcode4",
    ]
    expected = [make_log_entry(name, 0) for name in tables]
    expected += [
        make_log_entry(name, refresh_no) for refresh_no, name in enumerate(refreshed, 1)
    ]
    assert_same_rows(result.drop("modify_dt"), pa.Table.from_pylist(expected))


@parametrize_queries("approx_distinct_keys")
def test_distinct_keys_are_estimated_within_three_percent(result, any_tables):
    exact = index_by_table_and_delivery(
        run_sql(duplicates_sql.EXACT_DISTINCT_KEYS, any_tables)
    )
    assert len(result) == len(exact)
    for key, expected in exact.items():
        row = index_by_table_and_delivery(result)[key]
        assert row["row_count"] == expected["row_count"]
        assert row["key_estimate"] == pytest.approx(expected["keys"], rel=0.03, abs=2)
        assert row["id_estimate"] == pytest.approx(expected["ids"], rel=0.03, abs=2)


@parametrize_queries("approx_delivery_lag")
def test_lag_quantile_rank_error_is_within_half_a_percent(result, any_tables):
    exact = index_by_table_and_delivery(
        run_sql(duplicates_sql.DELIVERY_LAGS, any_tables)
    )
    assert len(result) == len(exact)
    for key, expected in exact.items():
        row, lags = index_by_table_and_delivery(result)[key], expected["lags"]
        assert row["row_count"] == len(lags)
        assert (row["min_lag"], row["max_lag"]) == (min(lags), max(lags))
        for percentile in (50, 90, 99):
            lag = row[f"p{percentile}_lag"]
            assert lag in lags
            assert 100 * sum(other < lag for other in lags) <= (percentile + 0.5) * len(
                lags
            )
            assert 100 * sum(other <= lag for other in lags) >= (
                percentile - 0.5
            ) * len(lags)


@parametrize_queries("search_addresses_stemmed")
def test_stemmed_search_matches_brute_force(result, any_tables):
    stop_words = set(StopWordsRemover.loadDefaultStopWords("dutch"))

    def load_stems(key_column, text_column, table_name):
        select = f"SELECT {key_column} AS key, {tokens(text_column)} AS words FROM {table_name}"
        sql = statement(REGISTER_VIEWS, LABEL_CTES, requests("text"), select=select)
        return [
            (
                row["key"],
                {stem(word) for word in row["words"] or [] if word not in stop_words},
            )
            for row in run_sql(sql, any_tables).to_pylist()
        ]

    labels = load_stems("nummeraanduiding", "label", "labels")
    expected = {
        (request_id, number_id)
        for request_id, query_stems in load_stems(
            "request_id", "query_text", "requests"
        )
        for number_id, label_stems in labels
        if query_stems and query_stems <= label_stems
    }
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == sorted(expected)


def test_held_out_postcodes_are_inferred_from_their_own_street(spark, data_dir):
    latest_sql = "FROM numbers QUALIFY gid = max(gid) OVER (PARTITION BY identificatie)"
    numbers = {
        row["identificatie"]: row
        for row in run_sql(
            statement(REGISTER_VIEWS, select=latest_sql), data_dir
        ).to_pylist()
        if None not in (row["gerelateerdeopenbareruimte"], row["huisnummer"])
    }
    predictions = learned.infer_missing_postcodes(spark, data_dir).collect()
    training_postcodes = {}
    for number_id in numbers.keys() - {row.identificatie for row in predictions}:
        assert number_id % 10 != 0
        training_postcodes.setdefault(
            numbers[number_id]["gerelateerdeopenbareruimte"], set()
        ).add(numbers[number_id]["postcode"])
    for row in predictions:
        street_id = numbers[row.identificatie]["gerelateerdeopenbareruimte"]
        assert row.predicted_postcode in training_postcodes.get(street_id, {None})
    correct = [
        row.predicted_postcode == row.postcode for row in predictions if row.held_out
    ]
    assert sum(correct) >= 0.9 * len(correct) > 0


def test_held_out_requests_are_matched_to_their_confirmed_address(spark):
    data_dir = sample_folder("sf0.1")
    held_out_sql = """SELECT DISTINCT request_id, confirmed_number FROM address_request
                 WHERE confirmed_number % 5 = 0
                   AND confirmed_number IN (SELECT nummeraanduiding FROM address_rows)"""
    held_out = run_sql(
        statement(REGISTER_VIEWS, select=held_out_sql), data_dir
    ).to_pylist()
    predictions = {
        row.request_id: row
        for row in learned.match_addresses_learned(spark, data_dir).collect()
    }
    for row in predictions.values():
        assert (
            row.score is None if row.predicted_number is None else 0 <= row.score <= 1
        )
    assert all(predictions[req["request_id"]].held_out for req in held_out)
    correct = [
        predictions[req["request_id"]].predicted_number == req["confirmed_number"]
        for req in held_out
    ]
    assert len(correct) >= 100 and sum(correct) >= 0.85 * len(correct)


@pytest.mark.parametrize(
    ("name", "table", "column", "falsified"),
    [
        (
            "infer_missing_postcodes",
            "nummeraanduiding",
            "postcode",
            "if(identificatie % 10 = 0 AND postcode ~ '[0-9]{4}[A-Z]{2}', '9999ZZ', postcode)",
        ),
        (
            "match_addresses_learned",
            "address_request",
            "confirmed_number",
            "if(confirmed_number % 5 = 0, 5, confirmed_number)",
        ),
    ],
    ids=["postcodes", "matches"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    name, table, column, falsified, result, spark, any_tables, tmp_path
):
    for path in Path(any_tables).iterdir():
        if path.stem != table:
            (tmp_path / path.name).symlink_to(path)
    modified_table = run_sql(
        f"SELECT * REPLACE ({falsified} AS {column}) FROM {table}", any_tables
    )
    pq.write_table(modified_table, tmp_path / f"{table}.parquet")
    rerun_df = QUERIES[name](spark, str(tmp_path)).drop(column)
    assert_same_rows(rerun_df, result.select(rerun_df.columns))


def test_queries_can_be_listed_and_run_by_name(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(catalogue, "build_session", lambda: spark)
    catalogue.main([])
    assert capsys.readouterr().out.splitlines()[::2] == list(QUERIES)
    catalogue.main(["duplicate_report", data_dir, "--output", str(tmp_path / "report")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_same_rows(report_df, run_sql(REFERENCE_SQL["duplicate_report"], data_dir))
