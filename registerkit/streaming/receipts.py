"""Record the outcome of each archive a stream receives, so that none is skipped silently.

``loaded``       its valid records are in the register
``damaged``      it could not be extracted, and its delivery ended with status Error
``withheld``     it is intact, but another archive in its delivery is damaged
``late``         it arrived after its delivery was processed, so records may be missing
``not_pending``  its delivery was not pending in the ledger
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit import model
from registerkit.operators.relational import skew_join
from registerkit.sources.exchange import ARCHIVE_NAME
from registerkit.sources.records import DAMAGED

RECEIPTS_TABLE = "archive_receipt"
RECEIPT_SCHEMA = model.struct(
    archive_id=model.LONG, file_id=model.LONG, outcome=model.STRING
)
_ARCHIVE_KEY = ["archive_id", "file_id"]


def build_new_receipts(
    archives: DataFrame,
    due_deliveries: DataFrame,
    rejected: DataFrame,
    existing_receipts: DataFrame,
) -> DataFrame:
    """Return ``(archive_id, file_id, outcome)`` for a batch after extracting ``due_deliveries``.

    ``rejected`` holds the quarantined records of those deliveries. An archive that is already in
    ``existing_receipts`` gets a new receipt only if it was extracted in this batch. Archive
    contents are never read.
    """
    received = archives.select(*_ARCHIVE_KEY).distinct()
    damaged = rejected.filter(f"reason = '{DAMAGED}'").selectExpr(
        "file_id", "substring_index(source_part, '/', 1) AS name", "'damaged' AS own"
    )
    failed_deliveries = damaged.selectExpr("file_id", "'withheld' AS shared").distinct()
    extracted = skew_join(
        received, due_deliveries.join(failed_deliveries, "file_id", "left"), ["file_id"]
    )
    extracted = extracted.withColumn("name", F.expr(ARCHIVE_NAME))
    extracted = extracted.join(damaged, ["file_id", "name"], "left")

    processed_deliveries = existing_receipts.filter(
        "outcome != 'not_pending'"
    ).selectExpr("file_id", "'late' AS shared")
    skipped = received.join(existing_receipts, _ARCHIVE_KEY, "left_anti")
    skipped = skew_join(skipped, due_deliveries, ["file_id"], "left_anti")
    skipped = skew_join(skipped, processed_deliveries.distinct(), ["file_id"], "left")
    return extracted.selectExpr(
        *_ARCHIVE_KEY, "coalesce(own, shared, 'loaded') AS outcome"
    ).union(skipped.selectExpr(*_ARCHIVE_KEY, "coalesce(shared, 'not_pending')"))
