"""Tests that deriving, merging and looking up addresses avoid unnecessary shuffles."""

import pytest
from pyspark.sql import functions as F

from registerkit import model
from registerkit.jobs import address_merge
from registerkit.plans import addresses, geocoding
from registerkit.plans.derived import DerivedTables
from registerkit.plans.register import Register
from registerkit.session import scratch_table
from tests.builders import (
    AS_OF,
    populate_store,
    make_df,
    number,
    table,
    collect_tuples,
    make_register,
)
from tests.shuffles import NO_BROADCAST_CONF, shuffle_row_counts, track_shuffles

NUM_HOUSES = 3000


@pytest.fixture
def city(spark, configure):
    """Build a large register where some addresses override their town with a known or unknown ID."""

    def replicate_rows(name, **column_exprs):
        df = spark.range(1, NUM_HOUSES + 1).join(F.broadcast(tables[name]))
        column_exprs = {"gid": "id", "identificatie": "id", **column_exprs}
        return df.withColumns(
            {column: F.expr(sql) for column, sql in column_exprs.items()}
        ).drop("id")

    configure(NO_BROADCAST_CONF)
    tables = make_register(spark)
    town_override = "get(array(21L, 0L, 99L), int(id % 9))"
    return tables | {
        model.NUMBERS: replicate_rows(
            model.NUMBERS, gerelateerdewoonplaats=town_override
        ),
        model.DWELLINGS: replicate_rows(model.DWELLINGS, hoofdadres="id"),
    }


def test_address_table_joins_all_place_names_in_one_shuffle(city):
    register = Register(city, AS_OF)
    baseline_df = addresses.addresses(register)
    derived_df = DerivedTables(register)["adres"]
    assert (
        shuffle_row_counts(derived_df).count(NUM_HOUSES)
        == shuffle_row_counts(baseline_df).count(NUM_HOUSES) - 1
    )
    assert collect_tuples(derived_df) == collect_tuples(baseline_df)


def test_merge_shuffles_only_rows_affected_by_delivery(spark, store, city, monkeypatch):
    address_merge.store_addresses(populate_store(store, city), AS_OF)
    delivery_df = table(
        spark, model.NUMBERS, [number(NUM_HOUSES + 1, 7, 1002, postcode="2000BB")]
    )
    with store.transaction() as txn:
        txn.write(append={model.NUMBERS: delivery_df})
    shuffle_counts = track_shuffles(
        monkeypatch, address_merge, "checkpoint", "scratch_table"
    )
    address_merge.merge_delivery(store, 1002)
    merged = collect_tuples(
        store[address_merge.ADDRESS_ROWS], "nummeraanduiding", "postcode"
    )
    assert merged == [
        (n, "2000BB" if n == 7 else "1000AA") for n in range(1, NUM_HOUSES + 1)
    ]
    assert max(shuffle_counts) < 100


def test_lookup_by_id_shuffles_only_requested_addresses(spark, city, monkeypatch):
    derived = {"adres": scratch_table(addresses.addresses(Register(city, AS_OF)))}
    requests = [
        (1, "id", 5, 5),
        (2, "id", 6, 7),
        (3, "id", None, None),
        (4, "id", None, 8),
    ]
    schema = "request_id long, request_kind string, object_id int, number_id int"
    shuffle_counts = track_shuffles(monkeypatch, geocoding, "checkpoint")
    result_df = geocoding.lookup_by_id(make_df(spark, requests, schema), derived)
    expected = [(1, 5), (2, 6), (2, 7), (3, None), (4, 8)]
    assert collect_tuples(result_df, "request_id", "nummeraanduiding") == expected
    assert max(shuffle_counts) < 100
