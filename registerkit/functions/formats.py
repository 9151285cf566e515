"""Value formatting for reports and the archive, independent of the session time zone."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType


def pack_json(schema: StructType) -> Column:
    """Serialize the schema's columns as a JSON object, preserving field order and nulls.

    Timestamps use the delivery format: six fractional digits, or none for a whole second.
    """
    field_exprs = []
    for field in schema:
        expr = field.name
        if isinstance(field.dataType, TimestampNTZType):
            text = f"replace(string({expr}), ' ', 'T')"
            expr = f"IF(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
        field_exprs.append(f"{expr} AS {field.name}")
    return F.to_json(
        F.expr(f"struct({', '.join(field_exprs)})"), {"ignoreNullFields": "false"}
    )


def unpack_json(packed: Column | str, schema: StructType) -> Column:
    """Parse the output of :func:`pack_json` into a struct. Malformed JSON fails the job."""
    return F.from_json(packed, schema, {"mode": "FAILFAST"})


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``09-Feb/2025 14:05``."""
    # date_format uses the session time zone, which shifts times that fall in a DST gap.
    utc_time = to_utc_timestamp_ntz(timestamp)
    date_str = F.date_format(F.to_date(utc_time), "dd-MMM/yyyy")
    return F.format_string(
        "%s %02d:%02d", date_str, F.hour(utc_time), F.minute(utc_time)
    )


def abbreviate(text: Column | str, width: int, keep: Literal["start", "end"]) -> Column:
    """Truncate text to ``width`` characters and add an ellipsis on the truncated side.

    With ``keep="end"``, text of exactly ``width`` characters also gets an ellipsis.
    """
    ellipsis, length = F.lit("..."), F.length(text)
    if keep == "start":
        prefix = F.left(text, F.lit(width))
        return F.when(length > width, F.concat(prefix, ellipsis)).otherwise(prefix)
    suffix = F.right(text, F.lit(width))
    return F.when(length >= width, F.concat(ellipsis, suffix)).otherwise(suffix)
