"""Loading raw feeds into clean, deduplicated fact tables.

A raw row is quarantined, with the rules it breaks, when its product or store
is unknown or its count is unusable.  Of the good rows each key keeps its
latest load.  Clean and quarantined rows go to tables partitioned by date; a
load merges into what is stored for the dates it touches, so feeding the same
rows again, or restarting a stopped load, leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfplan import schemas
from shelfplan.functions.dates import iso_weekday
from shelfplan.operators import latest
from shelfplan.sources import store


def _reasons(feed: DataFrame, product: DataFrame, branch: DataFrame, count_rules: list[tuple[str, object]]) -> DataFrame:
    known_products = product.select("product_id").distinct().withColumn("_known_p", F.lit(True))
    known_branches = branch.select("branch_id").distinct().withColumn("_known_b", F.lit(True))
    tagged = feed.join(known_products, "product_id", "left").join(known_branches, "branch_id", "left")
    rules = [F.when(F.col("_known_p").isNull(), F.lit("unknown_product")),
             F.when(F.col("_known_b").isNull(), F.lit("unknown_branch"))]
    rules += [F.when(condition, F.lit(name)) for name, condition in count_rules]
    reason = F.concat_ws(";", *rules)
    return tagged.withColumn("reason", F.when(reason != "", reason)).drop("_known_p", "_known_b")


def split_sales_feed(feed: DataFrame, product: DataFrame, branch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) sale rows; clean rows carry the ISO weekday in ``dw``."""
    tagged = _reasons(feed, product, branch, [("null_count", F.col("sale_count").isNull())])
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    clean = latest.valid_sale(good.withColumn("dw", iso_weekday(F.col("sale_date"))))
    bad = tagged.where(F.col("reason").isNotNull()).select(*schemas.SALE.fieldNames(), "reason")
    return clean.select(*schemas.SALE.fieldNames()), bad


def split_stock_feed(feed: DataFrame, product: DataFrame, branch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) remain rows; counts must be known and not negative."""
    rules = [("null_count", F.col("remain_count").isNull()), ("negative_count", F.col("remain_count") < 0)]
    tagged = _reasons(feed, product, branch, rules)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    clean = latest.valid_remain(good)
    bad = tagged.where(F.col("reason").isNotNull()).select(*schemas.REMAIN.fieldNames(), "reason")
    return clean.select(*schemas.REMAIN.fieldNames()), bad


def _with_reason(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("reason", StringType(), True)])


def merge_latest(spark: SparkSession, path: str, rows: DataFrame, table: str) -> DataFrame:
    """Upsert ``rows`` into the date-partitioned fact table at ``path``, latest load per key; returns a copy of them."""
    store.finish_overwrites(spark, path, schemas.SCHEMAS[table], schemas.FACTS[table][0][-1])
    staged = store.stage(rows.select(*schemas.SCHEMAS[table].fieldNames()), spark, f"{table}-merge")
    merge_stored(spark, path, staged, table)
    return staged


def merge_stored(spark: SparkSession, path: str, rows: DataFrame, table: str) -> None:
    """``merge_latest`` for rows that are read from files as they are, and so need no copy.

    Only the dates present in ``rows`` are read and rewritten; the others are
    left as they are.  Merging the same rows twice changes nothing.
    """
    schema = schemas.SCHEMAS[table]
    key, _, _ = schemas.FACTS[table]
    date_col = key[-1]
    store.finish_overwrites(spark, path, schema, date_col)
    rows = rows.select(*schema.fieldNames())
    dates = [r[0] for r in rows.select(date_col).distinct().collect()]  # dates touched by this load
    if not dates:
        return
    merged = rows
    if store.store_exists(spark, path):
        stored = store.read_store(spark, path, schema, date_col).where(F.col(date_col).isin(dates))
        merged = stored.unionByName(rows)
    store.write_partitions(spark, latest.valid_rows(merged, table), path, date_col, schema, dates)


def append_distinct(spark: SparkSession, path: str, rows: DataFrame, schema: StructType, date_col: str) -> None:
    """Add ``rows`` to a date-partitioned table, keeping each distinct row once."""
    store.finish_overwrites(spark, path, schema, date_col)
    staged = store.stage(rows.select(*schema.fieldNames()), spark, "quarantine")
    dates = [r[0] for r in staged.select(date_col).distinct().collect()]
    if not dates:
        return
    merged = staged
    if store.store_exists(spark, path):
        merged = store.read_store(spark, path, schema, date_col).where(F.col(date_col).isin(dates)).unionByName(staged)
    store.write_partitions(spark, merged.distinct(), path, date_col, schema, dates)


def ingest_sales_feed(spark: SparkSession, feed: DataFrame, product: DataFrame, branch: DataFrame,
                      clean_path: str, quarantine_path: str) -> DataFrame:
    """Load a raw sale feed into the clean table and the quarantine; returns this load's clean rows."""
    clean, bad = split_sales_feed(feed, product, branch)
    append_distinct(spark, quarantine_path, bad, _with_reason(schemas.SALE), "sale_date")
    return merge_latest(spark, clean_path, clean, "sale")


def ingest_stock_snapshots(spark: SparkSession, feed: DataFrame, product: DataFrame, branch: DataFrame,
                           clean_path: str, quarantine_path: str) -> DataFrame:
    """Load a raw remain feed into the clean table and the quarantine; returns this load's clean rows."""
    clean, bad = split_stock_feed(feed, product, branch)
    append_distinct(spark, quarantine_path, bad, _with_reason(schemas.REMAIN), "remain_date")
    return merge_latest(spark, clean_path, clean, "remain")
