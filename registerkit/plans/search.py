"""Bulk free-text address search: exact, fuzzy (one typo) or stemmed."""

from __future__ import annotations

from functools import partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.functions.sql import string_literals
from registerkit.functions.stemming import dutch_stem
from registerkit.functions.text import token_set, tokens
from registerkit.model import Tables
from registerkit.operators.search import TokenIndex, translate_tokens
from registerkit.plans.geocoding import select_requests_by_kind
from registerkit.session import checkpoint, run_concurrently

# Allow a typo in names, but not in numbers or short words, where one edit changes the meaning.
FUZZY_MATCH_ELIGIBLE = r"length(token) >= 5 AND NOT token RLIKE r'\p{N}'"


def tokenize(column: str) -> Column:
    """Return the distinct tokens of a text column."""
    return token_set(tokens(column))


def labels(derived: Tables) -> DataFrame:
    """Return the distinct ``(nummeraanduiding, label)`` pairs in the address table."""
    return derived["adres"].select("nummeraanduiding", "label").distinct()


def documents(derived: Tables) -> DataFrame:
    """Return ``(nummeraanduiding, tokens)`` per label, reusing a published table's tokens."""
    if "textsearchable_adres" in (addresses := derived["adres"]).columns:
        stored_tokens = addresses.selectExpr(
            "nummeraanduiding", "textsearchable_adres.token AS tokens"
        )
        return stored_tokens.filter("tokens IS NOT NULL").distinct()
    non_null_labels = labels({"adres": addresses}).filter("label IS NOT NULL")
    return non_null_labels.select("nummeraanduiding", tokenize("label").alias("tokens"))


def search_addresses(requests: DataFrame, derived: Tables) -> DataFrame:
    """Return ``(request_id, nummeraanduiding)`` where a label contains every request token."""
    return _pairs(documents(derived), _queries(requests))


def stemmed_search(requests: DataFrame, derived: Tables) -> DataFrame:
    """Search like :func:`search_addresses` on Dutch stems, ignoring accents and stop words."""
    stop_words = StopWordsRemover.loadDefaultStopWords("dutch")

    def stem(word: str) -> Column:
        return F.when(
            F.expr(f"{word} NOT IN ({string_literals(*stop_words)})"), dutch_stem(word)
        )

    return _pairs(
        translate_tokens(documents(derived), stem),
        translate_tokens(_queries(requests), stem),
    )


def fuzzy_search(requests: DataFrame, derived: Tables) -> DataFrame:
    """Return all matches with at most one typo, each with its minimum number of ``edits``."""
    index = TokenIndex(documents(derived))
    matches = index.containing(
        expand_spelling_variants(
            index, checkpoint(_queries(requests)), FUZZY_MATCH_ELIGIBLE
        )
    )
    return matches.groupBy("request_id", "nummeraanduiding").agg(
        F.expr("min(edits) AS edits")
    )


def expand_spelling_variants(
    index: TokenIndex, queries: DataFrame, token_predicate: str
) -> DataFrame:
    """Union the original queries (``edits`` 0) with their spelling variants (``edits`` 1)."""
    variants = index.respell(queries, token_predicate).selectExpr("*", "1 AS edits")
    return checkpoint(queries.selectExpr("*", "0 AS edits").unionByName(variants))


def _queries(requests: DataFrame) -> DataFrame:
    text_requests = select_requests_by_kind(requests, "text", "query_text")
    return text_requests.select("request_id", tokenize("query_text").alias("tokens"))


def _pairs(address_tokens: DataFrame, queries: DataFrame) -> DataFrame:
    index, queries = run_concurrently(
        queries.sparkSession,
        partial(TokenIndex, address_tokens, reused=False),
        partial(checkpoint, queries),
    )
    return index.containing(queries).select("request_id", "nummeraanduiding").distinct()
