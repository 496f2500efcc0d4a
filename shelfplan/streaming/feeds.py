"""Structured Streaming jobs over feeds of Parquet files arriving in load order.

Each job reads its feed with the declared schema, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` with writes that are
idempotent per batch: a batch replayed after a stop rewrites the same rows,
so a restart neither loses nor doubles anything.

* ``sales_ingest_stream``: upsert each batch into a clean, date-partitioned
  sale table, latest load per key.
* ``weekday_stats_stream``: keep sales statistics per product, store and ISO weekday.
* ``stock_estimate_stream``: keep the stock at the end of ``as_of`` per product and store.
* ``daily_units_stream``: accept rows that arrive before their day's grace
  period ends, keep the latest per key, and emit a day's units per product
  once the feed has moved past its grace period.

The last three append each batch's rows to a log, one folder per batch, and pick the
valid row of a key when they read it, so a late row rewrites nothing.  The two that keep
values per product and store recompute them for the pairs in the batch, from all their
logged rows.  A batch reads the log once: feed such a stream in few large batches.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from shelfplan import schemas
from shelfplan.functions.dates import MICROS_PER_DAY, parse_date, utc_date
from shelfplan.operators import latest
from shelfplan.operators.stats import sales_summary
from shelfplan.operators.stock import stock_on_hand
from shelfplan.plans.ingest import merge_stored
from shelfplan.sources import store

PAIR = ["product_id", "branch_id"]


def read_feed(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of a fact table's files in ``folder``, read with the declared schema."""
    reader = spark.readStream.schema(schemas.SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _log_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write the rows of one batch to the log at ``path`` and read them back."""
    folder = f"{path}/batch_id={int(batch_id)}"
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _refresh_pairs(path: str, compute: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Log each batch, and log what ``compute`` makes of all rows of the pairs in it.

    A pair without a result gets one row of nulls, which replaces its earlier result.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = _log_batch(batch, f"{path}/rows", batch_id).select(*PAIR).distinct()
        # Hashing the few pairs spares a sort of the whole log.
        history = _read_log(spark, f"{path}/rows", batch.schema).join(pairs.hint("shuffle_hash"), PAIR, "left_semi")
        _log_batch(pairs.join(compute(history), PAIR, "left"), f"{path}/results", batch_id)

    return update


def _current_results(spark: SparkSession, path: str) -> DataFrame:
    """Each pair's results from the latest batch that held the pair."""
    newest = F.max("batch_id").over(Window.partitionBy(*PAIR))
    results = spark.read.parquet(f"{path}/results").withColumn("_newest", newest)
    return results.where(F.col("batch_id") == F.col("_newest")).drop("batch_id", "_newest")


# ---------------------------------------------------------------- sales ingest


def sales_ingest_stream(spark: SparkSession, feed_dir: str, sink_path: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Upsert every batch of the sale feed into the clean table at ``sink_path``."""
    stream = read_feed(spark, feed_dir, "sale", files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_stored(spark, sink_path, batch, "sale")

    return _run(stream.writeStream.foreachBatch(upsert), checkpoint, available_now)


# ------------------------------------------------------------- weekday stats


def weekday_stats_stream(spark: SparkSession, feed_dir: str, path: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Keep statistics of the valid daily sales per product, store and ISO weekday under ``path``."""
    stream = read_feed(spark, feed_dir, "sale", files_per_batch)
    refresh = _refresh_pairs(path, lambda sale: sales_summary(latest.valid_sale(sale)))
    return _run(stream.writeStream.foreachBatch(refresh), checkpoint, available_now)


def weekday_stats_result(spark: SparkSession, path: str) -> DataFrame:
    return _current_results(spark, path).where(F.col("sale_days").isNotNull()).select(
        *PAIR, "dw", "sale_days", "total_count", "avg_dw_count", "min_dw_count", "max_dw_count")


# ------------------------------------------------------------ stock estimate


def since_last_snapshot(rows: DataFrame, through: _dt.date) -> DataFrame:
    """The rows up to ``through`` that decide the stock on that day: each pair's, from its last snapshot on.

    A pair without a snapshot keeps all its rows, and so does one with an unknown count on or
    after the day of its last known one, since only its valid rows tell which snapshot is the last.
    """
    rows = rows.where(F.col("day") <= F.lit(through))
    known = F.col("count").isNotNull()
    last = rows.where(F.col("feed") == "remain").groupBy(*PAIR).agg(
        F.max(F.when(known, F.col("day"))).alias("since"), F.max(F.when(~known, F.col("day"))).alias("unknown"))
    last = last.where("unknown is null or unknown < since").drop("unknown")
    return rows.join(last.hint("shuffle_hash"), PAIR, "left").where("since is null or day >= since").drop("since")


def stock_estimate_stream(spark: SparkSession, remain_dir: str, sale_dir: str, path: str, checkpoint: str,
                          as_of: object, files_per_batch: int | None = None, available_now: bool = True):
    """Keep the stock at the end of ``as_of`` per pair under ``path`` while snapshots and sales stream in."""
    day = parse_date(as_of)

    def facts(table: str, dir_: str) -> DataFrame:
        key, loaded, count = schemas.FACTS[table]
        return read_feed(spark, dir_, table, files_per_batch).select(
            F.lit(table).alias("feed"), *PAIR, F.col(key[-1]).alias("day"), F.col(count).alias("count"), loaded)

    def valid(rows: DataFrame, table: str) -> DataFrame:
        key, loaded, count = schemas.FACTS[table]
        own = rows.where(F.col("feed") == table)
        return latest.valid_rows(own.select(*PAIR, F.col("day").alias(key[-1]), F.col("count").alias(count), loaded), table)

    def stock(rows: DataFrame) -> DataFrame:
        rows = since_last_snapshot(rows, day)
        kept = valid(rows, "remain").where(F.col("remain_count").isNotNull())
        return stock_on_hand(kept, valid(rows, "sale"), day)

    both = facts("remain", remain_dir).unionByName(facts("sale", sale_dir))
    return _run(both.writeStream.foreachBatch(_refresh_pairs(path, stock)), checkpoint, available_now)


def stock_estimate_result(spark: SparkSession, path: str) -> DataFrame:
    return _current_results(spark, path).where(F.col("stock_count").isNotNull()).select(
        *PAIR, "snapshot_date", "stock_count")


# -------------------------------------------------------- daily units, grace

DAILY_UNITS = StructType([
    StructField("product_id", LongType()), StructField("sale_date", DateType()),
    StructField("units", LongType()), StructField("stores", LongType()),
])


def accepted_rows(sale: DataFrame, grace_days: int) -> DataFrame:
    """Rows loaded before 00:00 UTC of sale_date + ``grace_days``."""
    deadline = (F.unix_date("sale_date").cast("long") + grace_days) * F.lit(MICROS_PER_DAY)
    return sale.where(F.unix_micros("loaded_at") < deadline)


def daily_units(valid_sale: DataFrame) -> DataFrame:
    """Units and stores per product and day; a valid row stands for one store."""
    return valid_sale.groupBy("product_id", "sale_date").agg(
        F.coalesce(F.sum(F.col("sale_count").cast("long")), F.lit(0).cast("long")).alias("units"),
        F.count("branch_id").alias("stores"),
    )


def _emit_days(spark: SparkSession, accepted_path: str, out_path: str, first: _dt.date | None,
               last: _dt.date) -> None:
    rows = _read_log(spark, accepted_path, schemas.SALE).where(F.col("sale_date") <= F.lit(last))
    if first is not None:
        rows = rows.where(F.col("sale_date") > F.lit(first))
    store.finish_overwrites(spark, out_path, DAILY_UNITS, "sale_date")
    store.write_partitions(spark, daily_units(latest.valid_sale(rows)), out_path, "sale_date", DAILY_UNITS)


def _closed_through(spark: SparkSession, progress: str) -> _dt.date | None:
    if not store.store_exists(spark, progress):
        return None
    row = spark.read.parquet(progress).agg(F.max("closed_through")).first()
    return row[0]


def daily_units_stream(spark: SparkSession, feed_dir: str, accepted_path: str, out_path: str, checkpoint: str,
                       grace_days: int = 3, files_per_batch: int | None = None, available_now: bool = True):
    """Stream daily units per product, closing each day once its grace period has passed.

    Each batch logs its accepted rows and then emits the
    days whose grace period ended before the latest load seen, that is every
    day d with d + grace_days <= the UTC date of the newest ``loaded_at``.
    Rows that arrive later than their grace period are dropped, corrections
    included, so a closed day never changes.
    """
    stream = read_feed(spark, feed_dir, "sale", files_per_batch)
    progress = f"{checkpoint}/closed_days"

    def process(batch: DataFrame, batch_id: int) -> None:
        newest_day = batch.agg(F.max(utc_date(F.col("loaded_at")))).first()[0]
        _log_batch(accepted_rows(batch, grace_days), accepted_path, batch_id)
        if newest_day is None:
            return
        last_closed = newest_day - _dt.timedelta(days=grace_days)
        before = _closed_through(spark, progress)
        if before is None or last_closed > before:
            _emit_days(spark, accepted_path, out_path, before, last_closed)
            spark.createDataFrame([(int(batch_id), last_closed)], "batch_id long, closed_through date").write.mode(
                "overwrite").parquet(f"{progress}/batch_id={int(batch_id)}")

    return _run(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def close_remaining_days(spark: SparkSession, accepted_path: str, out_path: str, checkpoint: str) -> None:
    """At the end of a feed, emit every day not yet closed."""
    before = _closed_through(spark, f"{checkpoint}/closed_days")
    if store.store_exists(spark, accepted_path):
        _emit_days(spark, accepted_path, out_path, before, _dt.date(9999, 12, 31))


def daily_units_result(spark: SparkSession, out_path: str) -> DataFrame:
    return store.read_store(spark, out_path, DAILY_UNITS, "sale_date").select(*DAILY_UNITS.fieldNames())
