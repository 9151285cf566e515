"""A lenient, single-pass HTML parser that extracts text, title, meta tags and links."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

# Elements that start or end a line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section table td th
    title tr ul""".split()
)
# Maps each linking element to its URL attribute.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}

# An unclosed comment, script or style extends to the end of the page, as in a browser.
_NON_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1[^<>]*>|\Z)|[!?][^<>]*>)",
    re.I | re.S,
)
_TAG = re.compile(
    r"""<(/?[a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+"[^"<]*"|=\s*+'[^'<]*'|=)*+)>"""
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass
class Page:
    """A parsed HTML page. ``text`` has one line per block element, with the title first."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse any string as HTML, treating anything that is not a tag as text."""
    page = Page()
    page.text = "".join(stream_page_text([markup], page))
    return page


def stream_page_text(chunks: Iterable[str], page: Page) -> Iterator[str]:
    """Yield text from a stream of HTML chunks, storing the title, meta tags and links in ``page``.

    Chunk boundaries do not affect the result. Only one block needs to be in memory at a time.
    """
    open_anchor, separator = None, ""
    for segment in _split_at_block_tags(chunks):
        leading_text, *tokens = _TAG.split(
            _NON_CONTENT.sub("", segment).replace("\n", " ")
        )
        fragments = [leading_text]
        for tag, attributes, trailing_text in zip(
            map(str.lower, tokens[::3]), tokens[1::3], tokens[2::3]
        ):
            if tag.removeprefix("/") in _BLOCK_TAGS:
                fragments.append("\n")
                if tag == "title" and page.title is None:
                    page.title = _normalize_text(trailing_text)
            elif tag == "meta":
                page.metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                page.links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
                open_anchor = (
                    (page.links[-1], "", len(fragments)) if tag == "a" else open_anchor
                )
            elif tag == "/a" and open_anchor:
                link, anchor_text, start = open_anchor
                link["text"], open_anchor = (
                    _normalize_text(anchor_text + "".join(fragments[start:])),
                    None,
                )
            fragments.append(trailing_text)
        if open_anchor:
            link, anchor_text, start = open_anchor
            open_anchor = link, anchor_text + "".join(fragments[start:]), 0
        if text := "\n".join(
            filter(
                None, map(_normalize_text, filter(None, "".join(fragments).split("\n")))
            )
        ):
            yield separator + text
            separator = "\n"


def _split_at_block_tags(chunks: Iterable[str]) -> Iterator[str]:
    """Rechunk the HTML so that it is split only immediately before block tags."""
    buffer, scanned_length = "", 0
    for chunk in chunks:
        # After a scan finds no split point, wait for the buffer to double before rescanning.
        if len(buffer) > 2 * scanned_length:
            split_pos = _last_block_tag(buffer)
            yield buffer[:split_pos]
            buffer, scanned_length = buffer[split_pos:], len(buffer) - split_pos
        buffer += chunk
    yield buffer


def _last_block_tag(markup: str) -> int:
    bounds = [
        0,
        *(pos for match in _NON_CONTENT.finditer(markup) for pos in match.span()),
        len(markup),
    ]
    tags = (
        tag
        for span in zip(bounds[::2], bounds[1::2])
        for tag in _TAG.finditer(markup, *span)
    )
    return max(
        (t.start() for t in tags if t[1].lower().removeprefix("/") in _BLOCK_TAGS),
        default=0,
    )


def _normalize_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(text)
    }
