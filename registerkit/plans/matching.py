"""Match each free-text request to one address, using a model trained on confirmed requests.

Candidates come from searching for the request as typed or with one spelling correction, falling
back to dropping one token. A logistic regression then learns the penalty for each of these query
relaxations and for each label token that is missing from the request.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.model import Tables
from registerkit.operators.relational import distinct_on, skew_join
from registerkit.operators.search import TokenIndex
from registerkit.plans.search import documents, tokenize, expand_spelling_variants
from registerkit.session import checkpoint

_SPELLING_CORRECTION_ELIGIBLE = r"length(token) >= 3 AND NOT token RLIKE r'\p{N}'"
_IS_NUMBER = r"word RLIKE r'\p{N}'"

# Features that can penalize a candidate. All are 0 for an unambiguous exact match.
_MISMATCH_FEATURES = (
    "edits",
    "words_dropped",
    "numbers_dropped",
    "extra_names",
    "extra_numbers",
    "extra_letters",
)
_FEATURES = (*_MISMATCH_FEATURES, "rivals", "behind_best", "tied_best")


def match_addresses(
    requests: DataFrame, confirmed: DataFrame, derived: Tables
) -> DataFrame:
    """Return ``(request_id, predicted_number, score)`` for each ``(request_id, query_text)``.

    ``confirmed`` holds the training labels as ``(request_id, confirmed_number)``. The score is the
    estimated probability that the prediction is correct; both are null if nothing matches.
    """
    queries = checkpoint(
        requests.select("request_id", tokenize("query_text").alias("tokens"))
    )
    matches = checkpoint(candidates(TokenIndex(documents(derived)), queries))
    scored = matches.withColumn(
        "score", F.expr(_fit_model(matches.join(confirmed, "request_id")))
    )
    best_matches = distinct_on(
        scored, ["request_id"], ["score DESC", "predicted_number"]
    )
    return queries.join(best_matches, "request_id", "left").select(
        "request_id", "predicted_number", "score"
    )


def candidates(index: TokenIndex, queries: DataFrame) -> DataFrame:
    """Return ``request_id``, ``predicted_number`` and features for each candidate group."""
    full_queries = queries.selectExpr("*", "0 AS words_dropped", "0 AS numbers_dropped")
    full_matches = checkpoint(_find_candidate_matches(index, full_queries))
    relaxed_queries = (
        queries.join(full_matches, "request_id", "left_anti")
        .filter(f"size(tokens) BETWEEN 2 AND {index.most_respelled_tokens + 1}")
        .selectExpr("*", "explode(tokens) AS word")
        .selectExpr(
            "request_id",
            "array_remove(tokens, word) AS tokens",
            f"int(NOT {_IS_NUMBER}) AS words_dropped",
            f"int({_IS_NUMBER}) AS numbers_dropped",
        )
    )
    mismatch_count = " + ".join(_MISMATCH_FEATURES)
    return (
        full_matches.unionByName(
            _find_candidate_matches(index, checkpoint(relaxed_queries))
        )
        .selectExpr(
            "*",
            f"{mismatch_count} - min({mismatch_count}) OVER (PARTITION BY request_id) AS behind_best",
        )
        .selectExpr(
            "*",
            "int(count_if(behind_best = 0) OVER (PARTITION BY request_id) > 1) AS tied_best",
        )
    )


def _find_candidate_matches(index: TokenIndex, queries: DataFrame) -> DataFrame:
    """Find matching labels and group those with identical features into one row.

    The model cannot distinguish such labels, so ``rivals`` records the log-scaled group size.
    Aggregating per distinct spelling, before joining back to the requests, avoids a fan-out
    when many requests each match every address in a city.
    """
    variants = expand_spelling_variants(index, queries, _SPELLING_CORRECTION_ELIGIBLE)
    hits = index.containing(
        variants.selectExpr("tokens", "tokens AS wanted").distinct()
    )

    def count_extra_tokens(predicate: str) -> str:
        return f"size(filter(array_except(tokens, wanted), word -> {predicate}))"

    candidate_groups = hits.groupBy(
        F.expr("wanted AS tokens"),
        F.expr(
            f"{count_extra_tokens(f'NOT {_IS_NUMBER} AND length(word) > 2')} AS extra_names"
        ),
        F.expr(f"{count_extra_tokens(_IS_NUMBER)} AS extra_numbers"),
        F.expr(
            f"{count_extra_tokens(f'NOT {_IS_NUMBER} AND length(word) <= 2')} AS extra_letters"
        ),
    ).agg(
        F.expr("min(nummeraanduiding) AS predicted_number"),
        F.expr("ceil(log2(count(*))) AS rivals"),
    )
    return skew_join(variants, candidate_groups, ["tokens"]).drop("tokens")


def _fit_model(examples: DataFrame) -> str:
    """Train on the distinct feature rows, weighted by their counts; return the model as SQL."""
    features_expr = f"CAST(array({', '.join(_FEATURES)}) AS array<double>)"
    weighted_examples = examples.groupBy(
        F.expr(f"{features_expr} AS features"),
        F.expr("double(predicted_number = confirmed_number) AS label"),
    ).count()
    # One pseudo-example per class acts as a prior and allows fitting with no confirmed requests.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(1D - id, {len(_FEATURES)}) AS features",
        "double(id) AS label",
        "1L AS count",
    )
    training_data = checkpoint(weighted_examples.union(prior)).withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        training_data
    )
    terms = [
        f"{float(weight)!r}D * {name}"
        for weight, name in zip(model.coefficients, _FEATURES)
    ]
    return f"round(1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)}))), 6)"
