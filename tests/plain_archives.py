"""Reference parser for zipped deliveries, used to compute the expected rows."""

import io
import re
import zipfile
from datetime import datetime
from xml.etree import ElementTree

from registerkit import model

TABLES = {
    **{
        name: name.lower()
        for name in ("Nummeraanduiding", "Verblijfsobject", "OpenbareRuimte")
    },
    **{"Woonplaats": model.TOWNS, "Pand": model.BUILDINGS},
    **{"Ligplaats": model.PLOTS, "Standplaats": model.PLOTS},
}


def rows_in(content):
    """Return an archive's rows in order with a subset of columns, or None if it is corrupt."""
    try:
        entries = sorted(records(content), key=lambda entry: entry[0])
    except (zipfile.BadZipFile, ElementTree.ParseError):
        return None
    return [row for _, record in entries for row in parse_record_rows(record)]


def records(content, path_prefix=""):
    if content[-22:-18] != b"PK\x05\x06":
        raise zipfile.BadZipFile("it does not end in its directory")
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for name in archive.namelist():
            if name.endswith(".zip"):
                yield from records(archive.read(name), f"{path_prefix}{name}/")
            elif name.endswith(".xml"):
                elements = ElementTree.fromstring(archive.read(name)).iterfind(
                    ".//{*}producten/*"
                )
                yield from ((path_prefix + name, record) for record in elements)


def parse_record_rows(record):
    def get_values(path, convert=int):
        return [
            convert(node.text)
            for node in record.iterfind("{*}" + path.replace("/", "/{*}"))
        ]

    def get_value(path, convert=int):
        return next(iter(get_values(path, convert)), None)

    def parse_timestamp(text):
        return datetime.strptime(text, "%Y%m%d%H%M%S%f")

    table = TABLES.get(local_name(record))
    if (
        not table
        or record.find("{*}identificatie") is None
        or not all(map(fits, record.iter()))
    ):
        return
    common_fields = {
        model.ID: get_value("identificatie"),
        model.INACTIVE: get_value("aanduidingRecordInactief", "J".__eq__),
        model.CORRECTION: get_value("aanduidingRecordCorrectie"),
        model.BEGIN: get_value(
            "tijdvakgeldigheid/begindatumTijdvakGeldigheid", parse_timestamp
        ),
        model.END: get_value(
            "tijdvakgeldigheid/einddatumTijdvakGeldigheid", parse_timestamp
        ),
    }
    main_address_id = get_value("gerelateerdeAdressen/hoofdadres/identificatie")
    yield {
        "table_name": table,
        **common_fields,
        "hoofdadres": main_address_id,
        "bouwjaar": get_value("bouwjaar"),
    }
    for address_id in get_values("gerelateerdeAdressen/nevenadres/identificatie"):
        yield {
            "table_name": model.SECONDARY_ADDRESSES,
            **common_fields,
            "nevenadres": address_id,
        }
    for building_id in get_values("gerelateerdPand/identificatie"):
        yield {
            "table_name": model.BUILDING_LINKS,
            **common_fields,
            "gerelateerdpand": building_id,
        }


def fits(element):
    name = local_name(element)
    text = element.text or ""
    if name in ("identificatie", "aanduidingRecordCorrectie", "huisnummer", "bouwjaar"):
        bits = 63 if name == "identificatie" else 31
        return re.fullmatch(r"-?\d+", text) and abs(int(text)) < 2**bits
    if name in ("aanduidingRecordInactief", "officieel", "inOnderzoek"):
        return text in ("J", "N")
    if name == "documentdatum" or name.endswith("datumTijdvakGeldigheid"):
        try:
            datetime.strptime(text[:14].ljust(14, "0"), "%Y%m%d%H%M%S")
        except ValueError:
            return False
        return len(text) == (8 if name == "documentdatum" else 16)
    return True


def local_name(element):
    return element.tag.rpartition("}")[2]
