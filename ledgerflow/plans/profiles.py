"""Column profiling to catch data quality issues before marts are built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import Field, Table

# HyperLogLog sketches use 2^14 registers, for a standard error below 1%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute row, null and approximate distinct counts, min, max and max length per column.

    Min and max are returned as strings. This takes a single scan, and each task emits one
    fixed-size partial aggregate.
    """
    profiles = df.select(
        F.expr(
            f"array({', '.join(map(_build_profile_expr, table.fields))}) AS profiles"
        )
    )
    return profiles.selectExpr(f"'{table.name}' AS table_name", "inline(profiles)")


def _build_profile_expr(field: Field) -> str:
    name = field.name
    hash_expr = f"IF({name} IS NULL, NULL, xxhash64({name}))"
    return f"""struct(
        '{name}' AS column_name,
        count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS})) AS distinct_values,
        {_cast_to_string(f"min({name})", field)} AS min_value,
        {_cast_to_string(f"max({name})", field)} AS max_value,
        int({f"max(length({name}))" if field.type == "string" else "NULL"}) AS max_length)"""


def _cast_to_string(expr: str, field: Field) -> str:
    if field.type.startswith("timestamp"):
        # Pad the plain string cast so that the result does not depend on the session time zone.
        return f"rpad(rpad(string({expr}), greatest(length(string({expr})), 20), '.'), 26, '0')"
    if field.type.startswith("decimal"):
        return f"format_number({expr}, '0.00000000')"
    return f"string({expr})"
