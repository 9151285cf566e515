"""Refreshes of an unchanged register reuse the large join that feeds the address tables."""

from datetime import datetime
from unittest.mock import Mock

from registerkit.jobs import refresh
from registerkit.model import NUMBERS
from registerkit.plans.derived import DERIVATIONS, INTERMEDIATES, NUMBERED_LINKS
from tests.builders import (
    AS_OF,
    populate_store,
    number,
    table,
    collect_tuples,
    make_register,
)


def test_links_are_recomputed_only_when_as_of_or_register_changes(
    spark, store, monkeypatch
):
    join_spy = Mock(side_effect=INTERMEDIATES[NUMBERED_LINKS])
    monkeypatch.setitem(INTERMEDIATES, NUMBERED_LINKS, join_spy)

    def refresh_addresses(as_of):
        refresh.refresh_table(store, "adres", as_of)
        return collect_tuples(store["adres"], "postcode"), join_spy.call_count

    refresh.register_tables(
        populate_store(store, make_register(spark)), DERIVATIONS.keys() - {"geo_adres"}
    )
    refresh.refresh_all(store, AS_OF)
    assert refresh_addresses(AS_OF) == ([("1000AA",)], 1)
    assert refresh_addresses(datetime(1990, 1, 1)) == ([], 2)
    with store.transaction() as txn:
        txn.write(
            append={NUMBERS: table(spark, NUMBERS, [number(2, 1, postcode="2000BB")])}
        )
    assert refresh_addresses(AS_OF) == ([("2000BB",)], 3)
