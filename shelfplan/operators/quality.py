"""Column profile of the stored tables: rows, nulls and distinct values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """One row per column, also of an empty table: row count, null count and exact distinct non-null count.

    The table is unpivoted to (column, value) pairs and reduced to distinct
    pairs with their multiplicity, so every column's distinct count comes out
    of one shuffle instead of one distinct aggregation per column.
    """
    def text(field) -> F.Column:
        value = F.col(field.name)
        if field.dataType.typeName() == "timestamp":
            value = F.unix_micros(value)  # zone-free, so distinct instants stay distinct
        return value.cast("string")

    as_text = [F.struct(F.lit(f.name).alias("c"), text(f).alias("v")) for f in df.schema.fields]
    cells = df.select(F.explode(F.array(*as_text)).alias("_cell")).select("_cell.c", "_cell.v")
    distinct_cells = cells.groupBy("c", "v").agg(F.count(F.lit(1)).alias("_n"))
    per_column = distinct_cells.groupBy("c").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count(F.col("v")).alias("distinct_count"),
    )
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("rows", "null_count", "distinct_count")]
    return names.join(per_column, F.col("column_name") == F.col("c"), "left").select(
        F.lit(table_name).alias("table_name"), "column_name", *counts)


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(name, df) for name, df in tables.items()])
