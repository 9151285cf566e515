"""Single-pass column profiling for a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from registerkit.functions.sql import string_literals
from registerkit.operators.relational import pad_missing_groups

# 2**14 HyperLogLog registers give a standard error of 0.8% at 8 kB per sketch.
_SKETCH_BITS = 14
# Pre-aggregate sketches into this many groups so that no single task has to merge them all.
_NUM_GROUPS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``(column_name, row_count, null_count, distinct_estimate, mean_length)`` per column.

    Non-atomic columns such as structs and arrays are skipped. Empty strings count as values and
    nulls do not. Mean length is in code points, and is null unless the column contains strings.
    An empty table yields zero counts.
    """
    atomic_fields = [
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    ]

    def column_stats_sql(name: str, is_string: bool) -> str:
        quoted_name = "`" + name.replace("`", "``") + "`"
        return f"""named_struct(
            'column_name', {string_literals(name)},
            'present', count({quoted_name}),
            'sketch', hll_sketch_agg(nvl2({quoted_name}, xxhash64({quoted_name}), NULL), {_SKETCH_BITS}),
            'length', {f"sum(length({quoted_name}))" if is_string else "bigint(NULL)"})"""

    stats_sql = ", ".join(
        column_stats_sql(f.name, isinstance(f.dataType, StringType))
        for f in atomic_fields
    )
    partial_stats = (
        df.withColumn("_group", F.spark_partition_id() % _NUM_GROUPS)
        .groupBy("_group")
        .agg(F.expr("count(*) AS total"), F.expr(f"array({stats_sql}) AS summaries"))
        .selectExpr("total", "inline(summaries)")
    )
    return (
        pad_missing_groups(
            partial_stats, "column_name", [field.name for field in atomic_fields]
        )
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(total), 0) AS row_count"),
            F.expr("coalesce(sum(total - present), 0) AS null_count"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(sketch, true)) AS distinct_estimate"
            ),
            F.expr("try_divide(sum(length), sum(present)) AS mean_length"),
        )
    )
