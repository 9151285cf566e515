"""Column expressions for address labels, search tokens, postcodes and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Anchored with \z because $ would also accept a trailing newline.
POSTCODE_PATTERN = r"^[0-9]{4}[A-Z]{2}\z"
URL_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[A-Za-z0-9.-]+(:[0-9]+)?([/?#][!-~]*)?\z"


def address_label(
    street: Column | str,
    number: Column | str,
    letter: Column | str,
    suffix: Column | str,
    town: Column | str,
) -> Column:
    """Format a single-line address, or return null if the street, number or town is null.

    If both letter and suffix are missing, the number is followed by two spaces.
    """
    space = F.lit(" ")
    full_suffix = F.trim(F.concat_ws(" ", letter, suffix))
    return F.concat(street, space, number, space, full_suffix, space, town)


def tokens(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def token_set(words: Column | str) -> Column:
    """Deduplicate and sort an array of tokens, so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(words))


def search_tokens(label: Column | str) -> Column:
    """Return sorted distinct tokens as ``array<struct<token, positions>>`` (1-based positions)."""

    def with_positions(words: Column) -> Column:
        positions = F.sequence(F.lit(1), F.size(words))
        return F.transform(
            token_set(words),
            lambda word: F.named_struct(
                F.lit("token"),
                word,
                F.lit("positions"),
                F.filter(
                    positions, lambda position: F.element_at(words, position) == word
                ),
            ),
        )

    # Wrap in a single-element array so the regex is evaluated only once per label.
    return F.get(F.transform(F.array(tokens(label)), with_positions), 0)


def format_search_tokens(column: str) -> Column:
    """Format search tokens as a string, e.g. ``7:3 kade:2 oude:1,5``."""
    entry_sql = "concat(entry.token, ':', array_join(entry.positions, ','))"
    return F.expr(f"array_join(transform({column}, entry -> {entry_sql}), ' ')")


def postcode_prefix(postcode: Column | str, length: int = 4) -> Column:
    """Return the postcode area prefix; postcodes shorter than ``length`` are unchanged."""
    return F.substring(postcode, 1, length)


def postcode_key(postcode: Column | str) -> Column:
    """Normalize a postcode for comparison: uppercase, spaces removed, and null if empty."""
    return F.nullif(F.upper(F.replace(postcode, F.lit(" "))), F.lit(""))


def is_postcode(postcode: Column | str) -> Column:
    """Test for exactly four digits followed by two uppercase letters; null for null input."""
    return F.regexp_like(postcode, F.lit(POSTCODE_PATTERN))


def is_url(url: Column | str) -> Column:
    """Test whether the entire value is an absolute URL with a host; false for null input."""
    return F.coalesce(F.regexp_like(url, F.lit(URL_PATTERN)), F.lit(False))
