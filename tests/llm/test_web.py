"""Test URL filters and WARC derivatives. Sites, pages and corrupt files are synthetic."""

import gzip
import json
import random
import zlib
from email import message_from_bytes
from html.parser import HTMLParser

import pytest

from registerkit.llm import warc
from registerkit.llm.derivatives import build_derivatives
from registerkit.llm.markup import Page, stream_page_text, parse_page
from registerkit.llm.urls import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    match_rules,
    build_rule_table,
)
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import find_connected_components

PAGES_SCHEMA = "page_id long, url string, html string"
RULES = {
    "bad.test/": BLOCK,
    "bad.test/help/": ALLOW,
    "good.test/": ALLOW,
    "test/ads/pop": BLOCK,
}


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("registerkit.llm.urls.BROADCAST_RULE_BYTES", broadcast_bytes)
    expected = {
        "https://WWW.Bad.Test/x?to=http://good.test/": "bad.test/",
        "http://a.b.bad.test/help/me#top": "bad.test/help/",
        "http://bad.test/Help/": "bad.test/",
        "http://good.test/ads/popup": "test/ads/pop",
        "http://notbad.test/": None,
        "http://bad.test.example/": None,
        "http://bad.test?/": None,
        "bad.test/": None,
    }
    urls_df = make_df(spark, [(url,) for url in expected] * 2, "url string")
    assert (
        dict(
            collect_tuples(
                match_rules(urls_df, build_rule_table(spark, RULES)), "url", "rule"
            )
        )
        == expected
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (1, "http://mirror.test/a", "<LINK href='//bad.test/a' rel=canonical>", BLOCK),
        (
            2,
            "https://mirror.test/x/b",
            '<meta http-equiv="Refresh" content="0; URL=../a">',
            BLOCK,
        ),
        (3, "https://MIRROR.test:443/a?utm_source=feed#top", None, BLOCK),
        (4, "http://hop.test/0", "", BLOCK),
        (
            5,
            "http://good.test/",
            '<link rel="canonical" href="http://bad.test/a">',
            ALLOW,
        ),
        (
            6,
            "http://mirror.test/a?page=2",
            "<!-- <link rel=canonical href=/a> -->",
            ALLOW,
        ),
        (7, "http://loop.test/", '<link rel="canonical" href="http://[broken">', ALLOW),
        (8, None, '<link rel="canonical" href="http://bad.test/a">', ALLOW),
        (9, "no url", "<p>" * 200_000, ALLOW),
        *[(None, "http://bad.test/", None, BLOCK)] * 2,
    ]
    hops = [
        (f"http://hop.test/{hop}", f"http://hop.test/{hop + 1}") for hop in range(30)
    ]
    hops += [
        ("http://bad.test/far", "http://hop.test/30"),
        ("no url", "http://bad.test/"),
    ]
    hops += [
        ("http://loop.test", "http://loop.test/2"),
        ("http://loop.test/2", "http://loop.test"),
    ]
    pages_df = make_df(spark, [page[:3] for page in pages], PAGES_SCHEMA)
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS rule")
    redirects_df = make_df(spark, [*hops, (None, None)], "source string, target string")
    result_df = apply_url_rules(pages_df, build_rule_table(spark, RULES), redirects_df)
    rows = collect_tuples(
        result_df, "page_id", "verdict", "host", "path", "rule", "blocked_by"
    )
    assert [row[:2] for row in rows] == [(page[0], page[3]) for page in pages]
    assert rows[3][2:] == ("hop.test", "/0", None, "http://bad.test/far")
    assert rows[7][2:] == rows[8][2:] == ("", "", None, None)


def test_allow_takes_precedence_among_equal_length_rules(spark):
    urls_df = make_df(spark, [("http://a.test/bc",)], "url string")
    for actions in ((ALLOW, BLOCK), (BLOCK, ALLOW)):
        rules = build_rule_table(spark, dict(zip(["a.test/", "test/bc"], actions)))
        assert collect_tuples(match_rules(urls_df, rules), "action") == [(ALLOW,)]


def test_block_propagation_matches_connected_components_on_random_graph(spark):
    rng = random.Random(0)
    hosts = rng.choices(["bad", "good", "other"], [1, 3, 20], k=400)
    urls = [f"http://{host}.test/{page_id}" for page_id, host in enumerate(hosts)]
    edges = [tuple(rng.sample(range(len(urls)), 2)) for _ in range(190)]
    canonical_links = dict(edges[:90])
    html = {
        a: f'<link rel="canonical" href="{urls[b]}">'
        for a, b in canonical_links.items()
    }
    pages_df = make_df(
        spark,
        [(page_id, url, html.get(page_id)) for page_id, url in enumerate(urls)],
        PAGES_SCHEMA,
    )
    redirects_df = make_df(
        spark,
        [(urls[a], urls[b]) for a, b in edges[90:]],
        "source string, target string",
    )

    component_ids = {page_id: page_id for page_id in range(len(urls))}
    component_ids |= find_connected_components([*canonical_links.items(), *edges[90:]])
    blocked = {
        component_ids[page_id] for page_id, host in enumerate(hosts) if host == "bad"
    }
    assert collect_tuples(
        apply_url_rules(pages_df, build_rule_table(spark, RULES), redirects_df),
        "page_id",
        "verdict",
    ) == [
        (
            page_id,
            BLOCK if component_ids[page_id] in blocked and host != "good" else ALLOW,
        )
        for page_id, host in enumerate(hosts)
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        apply_url_rules(
            make_df(spark, [], PAGES_SCHEMA), build_rule_table(spark, {})
        ).collect()
        == []
    )


def test_parse_page_extracts_visible_text_and_links():
    page = parse_page(
        """<!DOCTYPE html><title>A &amp; B</title><meta name=robots content="a>b">
        <script>var x = "</p>";</script><style>p {}</style><p>One <b>bold</b>
        word, 1 < 2<br><A HREF='/x?a=1&amp;b'>the <i>link</i></a><!-- hidden --><img src=y.png>"""
    )
    assert (page.title, page.text) == ("A & B", "A & B\nOne bold word, 1 < 2\nthe link")
    assert page.metas == [{"name": "robots", "content": "a>b"}]
    assert page.links == [
        {"path": "A@/href", "url": "/x?a=1&b", "text": "the link"},
        {"path": "IMG@/src", "url": "y.png"},
    ]


@pytest.mark.parametrize("opening", ["<", "<a ", '<a x="', "<!--", "<script>", "<!"])
def test_unclosed_markup_is_parsed_in_one_pass(opening):
    assert parse_page(f"text {opening * 100_000}").text.startswith("text")


def test_streaming_parse_is_independent_of_chunk_boundaries():
    parts = [
        "<p>",
        "</div>",
        "<title>",
        "<b>",
        "<a href=x>",
        "</a>",
        "<meta a=b>",
        "<!--",
        "-->",
    ]
    parts += ["<script>", "</script>", "word", " ", "\n", "&amp;", "<", ">", "<!x"]
    rng = random.Random(0)
    for _ in range(2000):
        markup, chunk_size, page = (
            "".join(rng.choices(parts, k=40)),
            rng.randint(1, 30),
            Page(),
        )
        chunks = (markup[i : i + chunk_size] for i in range(0, len(markup), chunk_size))
        page.text = "".join(stream_page_text(chunks, page))
        assert page == parse_page(markup)


def response(name, headers, body, **fields):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2031-01-02T03:04:05Z",
        "WARC-Target-URI": f"http://site.test/{name}",
        "WARC-Payload-Digest": warc.digest(body),
        **fields,
    }
    return warc.build_record(
        fields, f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    )


GZIPPED_HTML = gzip.compress(b"<p>packed</p>")
RESPONSES = [
    response(
        "latin",
        "Content-Type: text/html; charset=latin-1\r\nX: 1\r\nX: 2",
        b"<h1>caf\xe9",
    ),
    response(
        "chunks",
        "content-encoding: gzip\r\nTransfer-Encoding: chunked",
        b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n"
        % (GZIPPED_HTML[:5], len(GZIPPED_HTML) - 5, GZIPPED_HTML[5:]),
    ),
    response(
        "plain", "Content-Type: text/plain", b"a <b>\r\n\r\nWARC/1.1\r\n" * 50_000
    ),
    response("empty", "Content-Type: text/html; charset=nonsense", b""),
    response(
        "image",
        "Content-Type: image/png",
        b"\x89PNG",
        **{"WARC-Payload-Digest": "sha1:A"},
    ),
    response("garbled", "Content-Encoding: gzip", b"not packed"),
    response("request", "Host: site.test", b"", **{"WARC-Type": "request"}),
]


def test_derivatives_reference_source_and_preserve_headers_and_digests(spark):
    edge_cases = [RESPONSES[0], None, b"", RESPONSES[0][:-3]]
    rows = [(record, "clash") for record in RESPONSES + edge_cases]
    records_df = make_df(spark, rows, "record binary, problem string")
    actual = build_derivatives(records_df).collect()
    parse_errors = sorted(row.problem for row in actual if row.record is None)
    assert parse_errors == ["not a WARC record", "the record is cut off"]
    derived = {
        (row.target_uri.split("/")[-1], row.warc_type): row
        for row in actual
        if row.record
    }
    assert (
        len({row.record for row in actual if row.record})
        == len(derived)
        == len(actual) - 4
    )
    records = {key: warc.Message(row.record) for key, row in derived.items()}
    assert {
        name: record.body
        for (name, warc_type), record in records.items()
        if warc_type == "conversion"
    } == {
        "latin": "café".encode(),
        "chunks": b"packed",
        "plain": b"a <b>\r\n\r\nWARC/1.1\r\n" * 50_000,
        "empty": b"",
    }
    for (name, _), record in records.items():
        assert record.get("WARC-Refers-To") == f"<urn:test:{name}>"
        assert record.get("WARC-Date") == "2031-01-02T03:04:05Z"
        assert record.declared_length() == len(record.body)
        assert warc.digest_matches(record.get("WARC-Block-Digest"), record.body)
    assert [key[0] for key, row in derived.items() if not row.source_intact] == [
        "image"
    ]
    assert [key[0] for key, row in derived.items() if row.problem] == ["garbled"]

    metadata = records["latin", "metadata"]
    source = warc.Message(RESPONSES[0])
    assert (
        metadata.get("WARC-Concurrent-To") == derived["latin", "conversion"].record_id
    )
    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == source.fields
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert (http["Headers"]["X"], http["Entity-Digest"]) == (
        "1, 2",
        warc.digest(b"<h1>caf\xe9"),
    )
    assert build_derivatives(records_df.limit(0)).collect() == []


def build_derivatives_from_records(spark, records, **options):
    records_df = make_df(spark, [(record,) for record in records], "record binary")
    return build_derivatives(records_df, **options)


def test_payloads_are_fully_converted_or_flagged_as_truncated(spark):
    text = b"A short note\n" + b"".join(
        b"line %d\n" % number for number in range(200_000)
    )
    gzipped = gzip.compress(text)
    chunked_header = "Transfer-Encoding: chunked"
    complete_cases = {
        "joined": (chunked_header, text, text),
        "number first": (chunked_header, b"0\nreasons", b"0\nreasons"),
        "members": ("Content-Encoding: gzip", gzipped + gzipped + b"\0\0", text + text),
        "zlib": ("Content-Encoding: deflate", zlib.compress(text), text),
        "bare": ("Content-Encoding: deflate", zlib.compress(text, wbits=-15), text),
        "twice": ("Content-Encoding: gzip, gzip", gzip.compress(gzipped), text),
    }
    truncated_cases = {
        "cut": ("Content-Encoding: gzip", gzipped[: len(gzipped) // 2], text),
        "cut chunks": (chunked_header, b"7\r\nA short\r\n", text),
    }
    cases = complete_cases | truncated_cases
    records = [
        response(n, f"Content-Type: text/plain\r\n{c[0]}", c[1])
        for n, c in cases.items()
    ]
    actual = (
        build_derivatives_from_records(spark, records)
        .filter("warc_type = 'conversion'")
        .collect()
    )
    assert len(actual) == len(cases)
    for row in actual:
        name = row.target_uri.split("/")[-1]
        record = warc.Message(row.record)
        assert record.body and cases[name][2].startswith(record.body)
        truncation_flags = bool(row.problem), bool(record.get("WARC-Truncated"))
        assert (record.body != cases[name][2], *truncation_flags) == (
            name in truncated_cases,
        ) * 3


def test_large_decompressed_payload_is_split_into_continuation_records(spark):
    headers = "Content-Type: text/plain\r\nContent-Encoding: gzip"
    record = response("huge", headers, gzip.compress("é ".encode() * (1 << 20)) * 44)
    result_df = build_derivatives_from_records(spark, [record])
    rows = result_df.selectExpr(
        "problem", "substring(record, 1, 900) AS head"
    ).collect()
    first, *continuations, metadata = (warc.Message(row.head) for row in rows)
    assert not any(row.problem for row in rows)
    segment_numbers = [
        int(segment.get("WARC-Segment-Number")) for segment in (first, *continuations)
    ]
    assert segment_numbers == list(range(1, len(rows))) and len(continuations) > 4
    origin_ids = {segment.get("WARC-Segment-Origin-ID") for segment in continuations}
    assert (
        origin_ids
        == {first.get("WARC-Record-ID")}
        == {metadata.get("WARC-Concurrent-To")}
    )
    total_length = sum(segment.declared_length() for segment in (first, *continuations))
    assert (
        total_length
        == int(continuations[-1].get("WARC-Segment-Total-Length"))
        == 132 << 20
    )


class VisibleTextParser(HTMLParser):
    """Extract text outside script and style elements using the standard library parser."""

    def __init__(self, markup):
        super().__init__()
        self.text = ""
        self.feed(markup)
        self.close()

    def handle_data(self, data):
        self.text += "" if self.cdata_elem in ("script", "style") else data


def test_sample_page_conversions_match_stdlib_parsers(spark, data_dir):
    pages = dict(
        collect_tuples(
            spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id", "html"
        )
    )
    records = [
        response(key, "Server: test", html.encode()) for key, html in pages.items()
    ]
    actual = {}
    for row in (
        build_derivatives_from_records(spark, records)
        .filter("warc_type = 'conversion'")
        .collect()
    ):
        message = message_from_bytes(row.record.removeprefix(b"WARC/1.1\r\n"))
        body = message.get_payload(decode=True)
        assert len(body) == int(message["Content-Length"])
        actual[message["WARC-Refers-To"]] = "".join(body.decode().split())
    assert actual == {
        f"<urn:test:{key}>": "".join(VisibleTextParser(html).text.split())
        for key, html in pages.items()
    }


def test_digest_of_empty_input_matches_known_value():
    assert warc.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize("compression", ["gzip", "none"])
@pytest.mark.parametrize(
    "streamed", [True, False], ids=["opened by tasks", "fetched by Spark"]
)
def test_records_round_trip_byte_for_byte(
    spark, tmp_path, monkeypatch, compression, streamed
):
    monkeypatch.setattr(warc, "can_open", lambda _: streamed)
    records_df = make_df(
        spark, [(record,) for record in [*RESPONSES, None]], "record binary"
    )
    warc.write_warc(records_df.repartition(2), str(tmp_path / "out"), compression)
    assert collect_tuples(
        warc.read_warc(spark, str(tmp_path / "out")), "record"
    ) == collect_tuples(records_df.dropna())


def test_truncated_file_returns_complete_records_and_error_row(spark, tmp_path):
    members = [gzip.compress(record + b"\r\n\r\n") for record in RESPONSES[:2]]
    (tmp_path / "a.warc.gz").write_bytes(members[0] + members[1][:-40])
    valid_row, error_row = (
        warc.read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    )
    assert (valid_row.record, valid_row.problem, error_row.record) == (
        RESPONSES[0],
        None,
        None,
    )
    assert error_row.problem and error_row.offset == len(RESPONSES[0]) + 4


def test_empty_directory_and_empty_file_return_no_records(spark, tmp_path):
    assert warc.read_warc(spark, str(tmp_path)).collect() == []
    (tmp_path / "an empty file.warc").write_bytes(b"")
    assert warc.read_warc(spark, str(tmp_path)).collect() == []


def test_streams_file_larger_than_2_gib(spark, tmp_path):
    with open(tmp_path / "sparse.warc", "wb") as file:
        file.write(RESPONSES[0] + b"\r\n\r\nno record\r\n\r\n")
        file.truncate(2**31 + 1)
    actual = collect_tuples(warc.read_warc(spark, str(tmp_path)), "record", "problem")
    assert actual == [(RESPONSES[0], None), (None, "not a WARC record")]
