"""Batch text search using joins. Queries and documents each have a sorted set of ``tokens``."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.functions.text import token_set
from registerkit.operators.bloom import bloom_prefilter
from registerkit.operators.relational import skew_join, with_column_evaluated_once
from registerkit.session import checkpoint, scratch_table

# Above this document frequency, a token is not selective enough to be the only join key.
COMMON_TOKEN = 128
# Fixed-width hash key for a token set of any size.
_SET_KEY = "unhex(left(sha2(array_join(tokens, ' '), 256), 32))"


class TokenIndex:
    """Search index with per-token document frequencies, which are checkpointed if ``reused``."""

    def __init__(
        self,
        documents: DataFrame,
        common_token: int = COMMON_TOKEN,
        reused: bool = True,
    ):
        self.documents = checkpoint(documents)
        token_counts = (
            self.documents.selectExpr("explode(tokens) AS token")
            .groupBy("token")
            .agg(F.expr("count(*) AS frequency"))
        )
        self.frequencies = checkpoint(token_counts) if reused else token_counts
        self._common_token = common_token

    @cached_property
    def most_respelled_tokens(self) -> int:
        """Maximum token count of a query that can still match after one spelling correction.

        This is the largest document's token count plus one, because the corrected token may
        already be in the query.
        """
        return self.documents.selectExpr(
            "coalesce(max(array_size(tokens)), 0) + 1"
        ).first()[0]

    @cached_property
    def longest_token(self) -> int:
        """Length of the longest indexed token, in characters."""
        return self.frequencies.selectExpr("coalesce(max(length(token)), 0)").first()[0]

    def containing(self, queries: DataFrame) -> DataFrame:
        """Join each query to the documents containing all its tokens. Empty queries never match.

        The result has the columns of both sides, with ``tokens`` taken from the document. Token
        sets are deduplicated, then joined on their rarest token, or on the two rarest if that one
        is common. This avoids fan-out on tokens such as house number 1 or a large city. Bloom
        filters drop almost all postings that no query joins on before the shuffle.
        """
        keyed = queries.selectExpr("*", f"{_SET_KEY} AS _query")
        probes = scratch_table(self._probes(keyed))
        probe_count = probes.count()
        join_keys = ["_paired", "_first", "_second"]
        document_tokens = self.documents.selectExpr("*", "explode(tokens) AS _first")
        first_tokens = document_tokens.selectExpr(
            "*", "explode(array(false, true)) AS _paired"
        )
        postings = bloom_prefilter(
            first_tokens, probes, join_keys[:2], probe_count
        ).selectExpr("*", "explode(IF(_paired, tokens, array(_first))) AS _second")
        matches = (
            skew_join(
                bloom_prefilter(postings, probes, join_keys, probe_count),
                probes,
                join_keys,
            )
            .filter("size(array_except(_wanted, tokens)) = 0")
            .select("_query", *self.documents.columns)
        )
        return keyed.drop("tokens").join(matches, "_query").drop("_query")

    def respell(self, queries: DataFrame, token_predicate: str) -> DataFrame:
        """Generate query variants with one token replaced by an indexed token one edit away.

        ``token_predicate`` is a SQL condition on the ``token`` to replace. The number of candidates
        grows with the index, so most variants that cannot match are pruned: those whose new token
        never co-occurs in a document with the query's longest other eligible token.
        """
        keyed = queries.selectExpr("*", f"{_SET_KEY} AS _query").filter(
            f"size(tokens) <= {self.most_respelled_tokens}"
        )
        eligible_sql = f"filter(tokens, token -> {token_predicate}) AS _names"
        others_sql = "transform(array_remove(_names, token), name -> (length(name) AS n, name AS name))"
        query_tokens = (
            keyed.selectExpr("_query", eligible_sql)
            .distinct()
            .selectExpr("*", "explode(_names) AS token")
            .selectExpr(
                "_query", "token", f"array_max({others_sql}).name AS _companion"
            )
        )
        corrections = self.one_edit_away(query_tokens.select("token")).selectExpr(
            "*", f"exists(array(indexed), token -> {token_predicate}) AS _is_name"
        )
        pair_hash = (
            "IF(_is_name AND _companion IS NOT NULL, xxhash64(indexed, _companion), 0L)"
        )
        candidates = with_column_evaluated_once(
            skew_join(query_tokens, corrections, ["token"]), "_pair", F.expr(pair_hash)
        )
        indexed_pairs = self._pairs_of(eligible_sql)
        replacements = bloom_prefilter(
            candidates, indexed_pairs, ["_pair"], indexed_pairs.count()
        )
        corrected_tokens = token_set(
            F.expr("array_append(array_remove(tokens, token), indexed)")
        )
        return (
            keyed.join(replacements, "_query")
            .withColumn("tokens", corrected_tokens)
            .select(*queries.columns)
        )

    def one_edit_away(self, words: DataFrame) -> DataFrame:
        """Return the ``(token, indexed)`` pairs at Levenshtein distance 1.

        Uses symmetric deletion: such tokens are equal after deleting at most one character from
        each, so joining on their deletion variants avoids comparing all pairs.
        """
        indexed_tokens = self.frequencies.selectExpr("token AS indexed")
        query_tokens = words.filter(
            f"length(token) <= {self.longest_token + 1}"
        ).distinct()
        candidates = _hash_deletion_variants(query_tokens, "token").join(
            _hash_deletion_variants(indexed_tokens, "indexed"), "_form"
        )
        matches = candidates.filter("levenshtein(token, indexed, 1) = 1")
        return matches.select("token", "indexed").distinct()

    def _pairs_of(self, names: str) -> DataFrame:
        """Return ``_pair`` hashes of ``_names`` that co-occur in a document, plus 0 for no pair."""
        first_tokens = (
            self.documents.selectExpr(names)
            .distinct()
            .selectExpr("*", "explode(_names) AS a")
        )
        pairs = first_tokens.selectExpr("a", "explode(_names) AS b").selectExpr(
            "xxhash64(a, b) AS _pair"
        )
        return scratch_table(pairs.union(pairs.sparkSession.range(1)).distinct())

    def _probes(self, keyed: DataFrame) -> DataFrame:
        """Return the join keys and the tokens to verify for each distinct query that can match."""
        token_sets = keyed.select("tokens").distinct()
        query_tokens = with_column_evaluated_once(
            token_sets, "_query", F.expr(_SET_KEY)
        ).selectExpr("_query", "explode(tokens) AS token")
        tokens_by_frequency = "sort_array(collect_list(struct(coalesce(frequency, 0) AS frequency, token)))"
        ranked = (
            skew_join(query_tokens, self.frequencies, ["token"], "left")
            .groupBy("_query")
            .agg(F.expr(f"{tokens_by_frequency} AS ranked"))
            .filter("ranked[0].frequency > 0")
        )
        needs_pair = f"ranked[0].frequency > {self._common_token}"
        return ranked.selectExpr(
            "_query",
            f"{needs_pair} AS _paired",
            "ranked[0].token AS _first",
            f"ranked[IF({needs_pair} AND size(ranked) > 1, 1, 0)].token AS _second",
            "slice(ranked.token, 2, size(ranked)) AS _wanted",
        )


def translate_tokens(df: DataFrame, translate: Callable[[str], Column]) -> DataFrame:
    """Apply ``translate`` to each element of ``tokens``, dropping null results.

    The translation runs once per distinct token, as there are far fewer of those than rows. Rows
    with no remaining tokens are dropped.
    """
    other_columns = [name for name in df.columns if name != "tokens"]
    keyed = checkpoint(df.selectExpr("*", f"{_SET_KEY} AS _set"))
    exploded = keyed.selectExpr(*other_columns, "_set", "explode(tokens) AS token")
    lookup = with_column_evaluated_once(
        exploded.select("token").distinct(), "_new", translate("token")
    )
    translated = exploded.join(
        scratch_table(lookup.filter("_new IS NOT NULL")), "token"
    )
    aggregated = translated.groupBy(*other_columns, "_set").agg(
        F.expr("sort_array(collect_set(_new)) AS tokens")
    )
    return aggregated.drop("_set")


def _hash_deletion_variants(words: DataFrame, column: str) -> DataFrame:
    """Explode each word into hashes of the word itself and of its single-character deletions."""
    positions = words.selectExpr(
        column, f"explode(sequence(0, length({column}))) AS _gap"
    )
    return positions.selectExpr(
        column,
        f"xxhash64(concat(left({column}, _gap), substr({column}, _gap + 2))) AS _form",
    )
