"""Machine learning jobs. Each reserves a holdout set for evaluation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.functions.text import is_postcode
from registerkit.model import ID, REQUESTS
from registerkit.plans.geocoding import select_requests_by_kind
from registerkit.plans.matching import match_addresses
from registerkit.plans.postcodes import infer_postcodes, get_latest_house_numbers
from registerkit.queries.common import (
    AS_OF,
    build_derived_tables_as_of,
    load_register_as_of,
)
from registerkit.sources.tables import TableFolder


def infer_missing_postcodes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict postcodes for house numbers without a valid one, plus a 10% holdout of the rest."""
    house_numbers = (
        get_latest_house_numbers(load_register_as_of(spark, data_dir, as_of))
        .withColumn("known", is_postcode("postcode"))
        .withColumn("held_out", F.expr(f"known <=> true AND {ID} % 10 = 0"))
        .withColumn(
            "known_postcode", F.expr("IF(known AND NOT held_out, postcode, NULL)")
        )
    )
    return infer_postcodes(house_numbers).select(
        ID, "held_out", "postcode", "predicted_postcode"
    )


def match_addresses_learned(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Match free-text requests to addresses, training on confirmed matches with a 20% holdout."""
    requests = TableFolder(spark, data_dir)[REQUESTS]
    text_requests = select_requests_by_kind(
        requests, "text", "query_text", "confirmed_number"
    )
    text_requests = text_requests.withColumn(
        "held_out", F.expr("confirmed_number % 5 <=> 0")
    )
    training_requests = text_requests.filter(
        "confirmed_number IS NOT NULL AND NOT held_out"
    )
    matches = match_addresses(
        text_requests.select("request_id", "query_text"),
        training_requests.select("request_id", "confirmed_number"),
        build_derived_tables_as_of(spark, data_dir, as_of),
    )
    return text_requests.select("request_id", "held_out").join(matches, "request_id")
