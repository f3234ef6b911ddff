"""Data profiling for tables."""

from pyspark.sql import DataFrame

from lakewarden.functions.sql import literal_list, quote


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based ``ordinal`` and non-null count, using a single scan."""
    count_exprs = ", ".join(f"count({quote(name)})" for name in df.columns)
    return (
        df.selectExpr(f"CAST(array({count_exprs}) AS array<bigint>) AS counts")
        .selectExpr("posexplode(counts) AS (position, filled_rows)")
        .selectExpr(
            f"string(array({literal_list(df.columns)})[position]) AS column_name",
            "position + 1 AS ordinal",
            "filled_rows",
        )
    )
