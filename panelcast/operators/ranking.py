"""Top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``. The ordering must have no ties.

    Each task keeps only its local top rows, so the window ranks at most ``n`` rows.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
