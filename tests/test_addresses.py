from datetime import datetime

from registerkit import model
from registerkit.jobs import address_merge
from registerkit.jobs.deduplicate import deduplicate_delivery
from registerkit.model import (
    BEGIN,
    SECONDARY_ADDRESSES,
    DWELLINGS,
    END,
    NUMBERS,
    PLOTS,
    STREETS,
    TOWNS,
)
from registerkit.plans import gazetteers
from registerkit.plans.addresses import (
    ADDRESS_COLUMNS,
    PLACE_NAME_COLUMNS,
    addresses,
    geo_addresses,
)
from registerkit.plans.history import compute_address_stock
from registerkit.plans.register import Register
from tests.builders import (
    AS_OF,
    area,
    box,
    populate_store,
    number,
    collect_tuples,
    version,
    make_register,
)
from tests.compare import assert_same_rows


def make_dwellings(*number_ids):
    return [
        version(gid, 500 + gid, hoofdadres=number_id)
        for gid, number_id in enumerate(number_ids, 1)
    ]


def test_existing_uses_inclusive_validity_bounds_and_latest_duplicate(spark):
    rows = [
        number(1, 1, **{END: AS_OF}),
        number(2, 1, **{BEGIN: AS_OF}),
        number(3, 2),
        number(4, 2, nummeraanduidingstatus="Naamgeving ingetrokken"),
        number(5, 3, nummeraanduidingstatus=None),
        number(6, 4, nummeraanduidingstatus="NAAMGEVING INGETROKKEN"),
        number(7, 5, **{model.INACTIVE: None}),
        number(8, 6, **{model.CORRECTION: None}),
        number(9, 6, **{model.CORRECTION: None}),
    ]
    existing_df = Register(make_register(spark, **{NUMBERS: rows}), AS_OF).existing(
        NUMBERS, "gid"
    )
    assert collect_tuples(existing_df) == [(1,), (2,), (6,), (8,), (9,)]


def test_addresses_and_geo_addresses_apply_different_filters(spark):
    tables = make_register(
        spark,
        **{
            NUMBERS: [
                number(1, 1, postcode=None),
                number(2, 2),
                number(3, 3, typeadresseerbaarobject="Ligplaats"),
            ],
            DWELLINGS: [],
            PLOTS: [
                version(1, 600, soort="LIG", hoofdadres=1, geovlak=[[box(0, 0, 2, 4)]])
            ],
            SECONDARY_ADDRESSES: [
                version(1, 600, nevenadres=2),
                version(2, 600, nevenadres=3),
                version(3, 600, nevenadres=3),
            ],
        },
    )
    register = Register(tables, AS_OF)
    actual = collect_tuples(addresses(register), "huisnummer", "nevenadres", "geopunt")
    assert actual == [(1, False, (1, 2, 0)), (3, True, (1, 2, 0)), (3, True, (1, 2, 0))]
    assert collect_tuples(geo_addresses(register), "huisnummer") == [(2,), (3,), (3,)]


def test_town_override_replaces_only_place_names_that_resolve(spark):
    tables = make_register(
        spark,
        **{
            NUMBERS: [
                number(gid, 20 + gid, gerelateerdewoonplaats=town_id)
                for gid, town_id in enumerate([None, 21, 22, 99], 1)
            ],
            DWELLINGS: make_dwellings(21, 22, 23, 24),
            TOWNS: [
                version(gid, 20 + gid, woonplaatsnaam=name)
                for gid, name in enumerate(["West", "Oost", "Los"])
            ],
            model.MUNICIPALITY_PROVINCES: [
                area(30, "Westland", 40, "Noord"),
                area(31, None, 41, "P" * 20),
            ],
        },
    )
    assert collect_tuples(
        addresses(Register(tables, AS_OF)), "huisnummer", *PLACE_NAME_COLUMNS
    ) == [
        (21, "West", "Westland", "Noord"),
        (22, "Oost", "Westland", "P" * 16),
        (23, "Los", "Westland", "Noord"),
        (24, "West", "Westland", "Noord"),
    ]


def test_multiple_as_of_timestamps_match_individual_queries(spark):
    timestamps = [datetime(year, 1, 1) for year in (2010, 2015, 2020)]
    valid_to = {END: timestamps[1]}
    valid_from = {BEGIN: timestamps[1]}
    tables = make_register(
        spark,
        **{
            NUMBERS: [
                number(1, 1, gerelateerdewoonplaats=21),
                number(2, 2, **valid_to),
            ],
            SECONDARY_ADDRESSES: [version(1, 500, nevenadres=2, **valid_from)],
            TOWNS: [
                version(1, 20, woonplaatsnaam="West"),
                version(2, 21, woonplaatsnaam="Oost", **valid_from, **valid_to),
            ],
        },
    )
    combined = addresses(Register(tables, timestamps)).toArrow()
    for bit, as_of in enumerate(timestamps):
        in_force = [bool(mask >> bit & 1) for mask in combined["in_force"].to_pylist()]
        assert_same_rows(
            combined.filter(in_force).drop("in_force"),
            addresses(Register(tables, as_of)),
        )


def test_address_stock_series_can_exceed_bitmask_width(spark):
    years = range(1990, 2060)
    stock_df = compute_address_stock(
        make_register(spark), [datetime(year, 1, 1) for year in years]
    )
    assert collect_tuples(stock_df, "year(as_of)", "number_count") == [
        (year, 1) for year in years[10:]
    ]


def test_geo_postcode4_returns_one_row_per_town_unless_per_prefix(spark):
    numbers = [number(1, 1, postcode="1011AA"), number(2, 2, postcode="1012AA")]
    register = Register(
        make_register(spark, **{NUMBERS: numbers, DWELLINGS: make_dwellings(1, 2)}),
        AS_OF,
    )
    postcodes_df = gazetteers.geo_postcode6(geo_addresses(register))
    assert collect_tuples(gazetteers.geo_postcode4(postcodes_df), "postcode") == [
        ("1011",)
    ]
    assert collect_tuples(
        gazetteers.geo_postcode4(postcodes_df, per_prefix=True), "postcode"
    ) == [
        ("1011",),
        ("1012",),
    ]


def test_incremental_merge_matches_full_rebuild(spark, store):
    tables = make_register(
        spark,
        **{
            NUMBERS: [
                *[number(1, 1), number(2, 2), number(3, 3), number(4, 4)],
                *[
                    number(5, 5, gerelateerdewoonplaats=21),
                    number(6, 6, gerelateerdeopenbareruimte=11),
                ],
            ],
            DWELLINGS: [
                *make_dwellings(1, 3, 5, 6),
                version(9, 501, 1002, hoofdadres=2),
            ],
            SECONDARY_ADDRESSES: [version(1, 503, 1002, nevenadres=4)],
            STREETS: [
                version(1, 10, openbareruimtenaam="Dam", gerelateerdewoonplaats=20),
                version(2, 11, openbareruimtenaam="Dijk", gerelateerdewoonplaats=21),
            ],
            TOWNS: [
                version(1, 20, woonplaatsnaam="West"),
                version(2, 21, woonplaatsnaam="Oost"),
                version(3, 21, 1002, status="Woonplaats ingetrokken"),
            ],
        },
    )
    previous_tables = {
        name: df.filter("file_id < 1002") if name in model.REGISTER else df
        for name, df in tables.items()
    }
    address_merge.store_addresses(populate_store(store, tables), AS_OF, previous_tables)
    expected = addresses(Register(tables, AS_OF)).select(*ADDRESS_COLUMNS).toArrow()
    assert deduplicate_delivery(store, 1002) == 2
    for _ in range(2):
        address_merge.merge_delivery(store, 1002)
        assert_same_rows(
            store[address_merge.ADDRESS_ROWS].drop("since_version"), expected
        )
    changes = collect_tuples(
        store[address_merge.ADDRESS_CHANGE_SETS], "huisnummer", "operation"
    )
    assert changes == [(1, "D"), (2, "I"), (4, "I"), (5, "D"), (5, "I"), (6, "D")]
