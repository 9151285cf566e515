"""Geocode a stream of address requests against the published geocoding table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from registerkit.model import DOUBLE, INSTANT, LONG, struct
from registerkit.plans.geocoding import count_postcode_matches
from registerkit.sources.store import Store, Transaction
from registerkit.streaming.sink import write_to_store

ANSWERS_TABLE = "geocode_answer"
_ANSWER_SCHEMA = struct(
    request_id=LONG, received_at=INSTANT, match_count=LONG, x=DOUBLE, y=DOUBLE
)


def stream_geocoding(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append one result per request, using the geocoding table as published at processing time.

    Processed request IDs are kept in streaming state for deduplication. There is no watermark,
    because a retry can arrive at any time.
    """
    unique_requests = (
        requests.filter("request_kind = 'address'")
        .select("request_id", "received_at", "postcode", "huisnummer")
        .dropDuplicates(["request_id"])
    )

    def geocode_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.write(append={ANSWERS_TABLE: count_postcode_matches(batch, txn)})

    store.declare(ANSWERS_TABLE, _ANSWER_SCHEMA)
    return write_to_store(
        unique_requests,
        store,
        ANSWERS_TABLE,
        geocode_batch,
        every,
        stateful_mode="append",
    )
