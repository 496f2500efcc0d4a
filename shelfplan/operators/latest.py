"""Keeping the valid row per natural key.

Fact rows can arrive twice (exact repeats) or be corrected by a later load.
The valid row of a key is the one with the latest load time; ties go to the
largest count with nulls lowest, then to the remaining columns, so the choice
is deterministic.  Rows are partitioned by product and store, not by the whole
key, so that what follows per pair (totals, windows over days) needs no second
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.schemas import FACTS
from shelfplan.sources.tables import spread_by

PAIR = ("product_id", "branch_id")


def latest_rows(df: DataFrame, key: Sequence[str], version: str, count: str, by: Sequence[str] = PAIR) -> DataFrame:
    rest = [c for c in df.columns if c not in set(key) | {version, count}]
    order = [F.col(version).desc_nulls_last(), F.col(count).desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in rest]
    if set(by) < set(key):
        df = spread_by(df, *by)
    window = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(window)).where(F.col("_pick") == 1).drop("_pick")


def valid_rows(df: DataFrame, table: str, keep: Sequence[str] | None = None, by: Sequence[str] = PAIR) -> DataFrame:
    """Valid rows of fact ``table`` (sale, remain, sales_plan or load_plan).

    With ``keep``, only the key, load time, count and the ``keep`` columns are
    read, so a query that does not show the other columns does not scan them.
    The rows come partitioned by the key columns ``by``; with only the product, a join
    with the catalogue moves none of them again.
    """
    key, version, count = FACTS[table]
    if keep is not None:
        df = df.select(*key, version, count, *[c for c in keep if c not in set(key) | {version, count}])
    return latest_rows(df, key, version, count, by)


def valid_sale(sale: DataFrame) -> DataFrame:
    return valid_rows(sale, "sale")


def valid_remain(remain: DataFrame) -> DataFrame:
    return valid_rows(remain, "remain")


def kept_snapshots(remain: DataFrame) -> DataFrame:
    """Valid snapshots with a known count."""
    return valid_remain(remain).where(F.col("remain_count").isNotNull())


def valid_sales_plan(sales_plan: DataFrame) -> DataFrame:
    return valid_rows(sales_plan, "sales_plan")


def valid_load_plan(load_plan: DataFrame) -> DataFrame:
    return valid_rows(load_plan, "load_plan")
