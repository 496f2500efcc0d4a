"""Row filters used by the analysis queries and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.dates import parse_date


def filter_product(df: DataFrame, product_id: int | None) -> DataFrame:
    """Rows of one product; None keeps all."""
    return df if product_id is None else df.where(F.col("product_id") == F.lit(int(product_id)))


def filter_nonzero_sales(sale: DataFrame, count: str = "sale_count") -> DataFrame:
    """Drop days with no sale; NULL counts drop too."""
    return sale.where(F.col(count).isNotNull() & (F.col(count) != 0))


def filter_scope(df: DataFrame, product_id: int | None = None, branch_id: int | None = None,
                 dw: int | None = None) -> DataFrame:
    """Optional product, store and weekday filters; None means all.

    Only the given arguments become predicates, so each reaches the Parquet
    scan as a pushed filter and an absent one costs nothing.
    """
    out = df
    for column, value in (("product_id", product_id), ("branch_id", branch_id), ("dw", dw)):
        if value is not None:
            out = out.where(F.col(column) == F.lit(int(value)))
    return out


def filter_date_range(df: DataFrame, column: str, start: object = None, end: object = None) -> DataFrame:
    """Rows dated ``start`` to ``end``, both included; None leaves that end open."""
    first, last = parse_date(start), parse_date(end)
    out = df
    if first is not None:
        out = out.where(F.col(column) >= F.lit(first))
    if last is not None:
        out = out.where(F.col(column) <= F.lit(last))
    return out
