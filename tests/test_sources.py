"""Tests for reading deliveries. The corrupt records and files are synthetic."""

import io
import zipfile
from datetime import date, datetime

import pytest

from registerkit import model
from registerkit.jobs.deliveries import (
    DeliveryRejectedError,
    download_source,
    process_next_delivery,
)
from registerkit.model import BEGIN, NUMBERS, REGISTER
from tests.builders import (
    EDGE_CASE_STRINGS,
    populate_store,
    ledger_row,
    number,
    record,
    table,
    collect_tuples,
    version,
)

INVALID_JSON_CASES = [
    ("Nummeraanduiding", '{"identificatie":1}', "unknown_table"),
    ("pand", "", "unknown_table"),
    *[
        (NUMBERS, payload, "malformed")
        for payload in (
            *[
                "",
                " ",
                "null",
                "1",
                '[{"identificatie":1}]',
                '{"identificatie":1',
                "{'identificatie':1}",
            ],
            *[
                '{"identificatie":1} x',
                '{"identificatie":1}{}',
                '{"identificatie":1},2',
                '{"identificatie":1}]',
            ],
        )
    ],
    *[
        (NUMBERS, payload, "no_id")
        for payload in ("{}", '{"identificatie":null}', '{"Identificatie":1}')
    ],
    (NUMBERS, '{"identificatie":1,"meta":{"a":1,"a":2}}', None),
    (NUMBERS, '{"identificatie":"een","identificatie":1}', None),
    (NUMBERS, '{"identificatie":1,"identificatie":null}', "no_id"),
    (NUMBERS, '{"huisnummer":"twee"}', "bad_value"),
    (NUMBERS, '{"identificatie":9223372036854775808}', "bad_value"),
    (
        NUMBERS,
        ' {"geopunt":"of another table","extra":[1,{}],"huisnummer":null,"identificatie":1}\n',
        None,
    ),
]
VALUES = {
    (NUMBERS, "huisnummer"): (
        ["-0", "2147483647"],
        ['"1"', "1.0", "1e2", "true", "2147483648", "[1]"],
    ),
    (NUMBERS, "officieel"): (["false"], ["0", '"true"']),
    (NUMBERS, "postcode"): (['""', '"null"'], ["1234", "{}", "true"]),
    (NUMBERS, "documentdatum"): (
        ['"2024-02-29"', '"1500-01-01"'],
        [
            '"2023-02-29"',
            '"2024-2-9"',
            '"2024-01-01T00:00:00"',
            '"0000-01-01"',
            '"2024-01-01\\n"',
            "20240101",
        ],
    ),
    (NUMBERS, BEGIN): (
        ['"2025-03-30T02:30:00"', '"2024-01-01T23:59:59.000001"'],
        [
            '"2024-01-01"',
            '"2024-01-01 00:00:00"',
            '"2024-01-01T24:00:00"',
            '"2024-01-01T00:00:00Z"',
        ],
    ),
    (model.DWELLINGS, "geopunt"): (
        ['{"y":2,"x":1e3}', '{"x":1.5,"y":2,"z":null,"m":"?"}'],
        [
            '{"x":"1","y":2}',
            '{"x":1}',
            '{"x":1,"y":2,"z":true}',
            '{"x":1e999,"y":2}',
            "[1,2]",
        ],
    ),
    (model.TOWNS, "geovlak"): (
        ["[]", "[[[]]]", '[[[{"x":1,"y":2}]]]'],
        [
            "[null]",
            "[[null]]",
            "[[[null]]]",
            '[[{"x":1,"y":2}]]',
            "[[[[1,2]]]]",
            '"POLYGON"',
        ],
    ),
}


def make_edge_case_numbers(file_id, first_gid=1):
    values = {
        BEGIN: datetime(2025, 3, 30, 2, 30, 0, 120),
        "documentdatum": date(1901, 2, 3),
        "huisnummer": 1,
    }
    return [
        number(
            gid,
            9_999_999_999_999_999 - gid,
            file_id,
            documentnummer=text,
            huisletter=text,
            **values,
        )
        for gid, text in enumerate(EDGE_CASE_STRINGS, first_gid)
    ]


PLOT_XML = """<?xml version="1.0"?><x:all xmlns:x="urn:x" xmlns:o="urn:o" xmlns:gml="urn:gml">
<o:Ligplaats>
  <o:gerelateerdeAdressen>
    <o:hoofdadres><o:identificatie>0001200000000001</o:identificatie></o:hoofdadres>
    <o:nevenadres><o:identificatie>2</o:identificatie></o:nevenadres>
    <o:nevenadres><o:identificatie>3</o:identificatie></o:nevenadres>
  </o:gerelateerdeAdressen>
  <o:identificatie>9999020000000001</o:identificatie>
  <o:aanduidingRecordInactief>N</o:aanduidingRecordInactief>
  <o:ligplaatsStatus>Plaats aangewezen</o:ligplaatsStatus>
  <o:ligplaatsGeometrie><gml:Polygon srsName="urn:grid"><gml:exterior><gml:LinearRing>
    <gml:posList srsDimension="3" count="4">0 0 0 4.5 0 0
      0 3 0 0 0 0</gml:posList>
  </gml:LinearRing></gml:exterior></gml:Polygon></o:ligplaatsGeometrie>
  <o:tijdvakgeldigheid>
    <o:begindatumTijdvakGeldigheid>2010102013141550</o:begindatumTijdvakGeldigheid>
  </o:tijdvakgeldigheid>
</o:Ligplaats></x:all>"""
INVALID_XML = """<all><Pand><identificatie>1</identificatie></Pand>
<Woonplaats><identificatie>1</identificatie>
  <aanduidingRecordInactief>?</aanduidingRecordInactief></Woonplaats>
<Woonplaats><woonplaatsNaam>Nameless</woonplaatsNaam></Woonplaats>
<!-- <Woonplaats><identificatie>2</identificatie></Woonplaats> -->
<Brug><identificatie>3</identificatie></Brug></all>"""


def make_zip(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for extension, content in members.items():
            archive.writestr(f"member.{extension}", content)
    return buffer.getvalue()


def test_monthly_job_rejects_truncated_download(spark, store, tmp_path):
    (tmp_path / "a.ZIP").write_bytes(make_zip(xml=PLOT_XML[:-3]))
    populate_store(
        store,
        {model.LEDGER: table(spark, model.LEDGER, [ledger_row(1002, name="a.ZIP")])},
    )
    outcome = process_next_delivery(store, download_source(store, str(tmp_path)))
    assert (
        isinstance(outcome.error, DeliveryRejectedError)
        and store[model.PLOTS].isEmpty()
    )
    assert collect_tuples(store[model.LEDGER], "file_status") == [("Error",)]
    assert collect_tuples(store[model.QUARANTINE], "source_part") == [
        ("a.ZIP/member.xml",)
    ]
