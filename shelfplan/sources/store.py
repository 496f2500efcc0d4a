"""Date-partitioned Parquet tables that jobs rewrite in place.

Stored plans and clean fact tables are folders partitioned by their date
column (``sale_plan_date=2024-12-26/...``).  A job replaces the rows of the
dates it owns within its scope and keeps every other row:

1. read the stored rows of the affected dates and keep those outside the scope;
2. union the new rows and write the result once to the shared work folder
   (``spark.checkpoint.dir``), which cuts the lineage to the table being
   replaced; a column tells the new rows, which the job returns;
3. overwrite the affected date partitions from that copy with dynamic
   partition overwrite, so other dates are never touched;
4. give an affected date left without rows an empty partition, so the old
   rows do not survive an empty result.

An overwrite deletes a date's old files before the new ones are in place, so a
stop in between would lose them.  Step 3 therefore first records the copy and its
dates in the table's folder, and every job begins by finishing recorded overwrites
(``finish_overwrites``).  Re-running a job, or restarting it after a stop at any
point, then leaves the same table as one clean run.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfplan.session import work_dir
from shelfplan.sources.tables import SchemaMismatch

TASK_ROWS = 2_000_000


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def store_exists(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, path)


def read_store(spark: SparkSession, path: str, schema: StructType, date_col: str) -> DataFrame:
    """Read a partitioned table, checking its stored columns against the declared schema.

    The files are listed once; the stored schema must equal the declared one
    (the date comes from the folder names), and columns come in declared
    order.  A table that has never received a row reads as empty.
    """
    try:
        table = spark.read.parquet(path)
    except AnalysisException as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error) or "PATH_NOT_FOUND" in str(error):
            return _empty(spark, schema)
        raise
    have = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    want = {f.name: f.dataType.simpleString() for f in schema.fields}
    if set(have) != set(want) or any(have[k] != want[k] for k in want):
        raise SchemaMismatch(f"{path}: stored columns {have} differ from declared {want}")
    return table.select(*schema.fieldNames())


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _new_folder(spark: SparkSession, label: str) -> str:
    return f"{work_dir(spark)}/staging/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back."""
    folder = _new_folder(spark, label)
    df.write.mode("error").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _clustered_by_date(spark: SparkSession, rows: DataFrame, date_col: str) -> DataFrame:
    """Range-partition rows by date, then by a hash of product and store.

    Each task then holds a contiguous run of dates, so a date partition is
    written as one file or a few instead of one file per task, while a large
    date is still split over several tasks by the hash.  Adaptive execution merges the
    tasks of a small write; it goes by compressed size, and a task sorts its rows in memory,
    so a large write gets a task for every ``TASK_ROWS`` rows instead.
    """
    spread = [c for c in ("product_id", "branch_id") if c in rows.columns]
    keys = [F.col(date_col)] + ([F.xxhash64(*spread)] if spread else [])
    tasks = rows.count() // TASK_ROWS + 1  # from the footers of stored files
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartitionByRange(*keys)
    return rows.repartitionByRange(tasks, *keys)


def _file_system(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _write_note(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _file_system(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def _overwrite(spark: SparkSession, folder: str, path: str, date_col: str, schema: StructType, dates: list[_dt.date]) -> None:
    """Make the partitions ``dates`` of ``path`` hold exactly the rows of the staged copy in ``folder``."""
    rows = spark.read.schema(schema).parquet(folder)
    (
        _clustered_by_date(spark, rows.select(*schema.fieldNames()), date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )
    filled = {r[0] for r in rows.select(date_col).distinct().collect()}  # at most len(dates) values
    data_schema = StructType([f for f in schema.fields if f.name != date_col])
    for day in dates:
        if day not in filled and _fs_exists(spark, f"{path}/{date_col}={day.isoformat()}"):
            _empty(spark, data_schema).write.mode("overwrite").parquet(f"{path}/{date_col}={day.isoformat()}")


def _put_in_place(spark: SparkSession, folder: str, path: str, date_col: str, schema: StructType, dates: list[_dt.date]) -> None:
    """Overwrite ``dates`` of ``path`` from the copy in ``folder``, on record in the table's folder until it is complete."""
    record = f"{path}/_overwrite-{uuid.uuid4().hex}"
    _write_note(spark, record, json.dumps({"folder": folder, "dates": [day.isoformat() for day in dates]}))
    _overwrite(spark, folder, path, date_col, schema, dates)
    fs, hpath = _file_system(spark, record)
    fs.delete(hpath, False)


def write_partitions(spark: SparkSession, rows: DataFrame, path: str, date_col: str, schema: StructType,
                     dates: Iterable[_dt.date] = ()) -> None:
    """Make the partitions ``dates`` of ``path``, and those of every date in ``rows``, hold exactly ``rows``.

    The rows are first copied to the work folder; once they are in place, the copy is deleted.
    """
    folder = _new_folder(spark, "overwrite")
    rows.select(*schema.fieldNames()).write.mode("error").parquet(folder)
    copied = spark.read.schema(schema).parquet(folder).select(date_col).distinct().collect()  # one value per date
    dates = sorted(set(dates) | {r[0] for r in copied})
    if dates:
        _put_in_place(spark, folder, path, date_col, schema, dates)
    fs, hpath = _file_system(spark, folder)
    fs.delete(hpath, True)


def finish_overwrites(spark: SparkSession, path: str, schema: StructType, date_col: str) -> None:
    """Complete every overwrite of ``path`` that an earlier run recorded but did not finish.

    The record of that run stays; a second file beside it says that it is done.
    """
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return
    names = {status.getPath().getName() for status in fs.listStatus(hpath)}
    for name in sorted(n for n in names if n.startswith("_overwrite-") and f"_done{n}" not in names):
        stream = fs.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}"))
        text = bytes(stream.readAllBytes()).decode()
        stream.close()
        if text.endswith("}"):  # else the run stopped while writing the record, before it changed the table
            found = json.loads(text)
            _overwrite(spark, found["folder"], path, date_col, schema, [_dt.date.fromisoformat(day) for day in found["dates"]])
        _write_note(spark, f"{path}/_done{name}", "")


def replace_rows(spark: SparkSession, path: str, new_rows: DataFrame, schema: StructType, date_col: str,
                 dates: Iterable[_dt.date], scope: DataFrame | None = None, product_id: int | None = None,
                 branch_id: int | None = None) -> DataFrame:
    """Replace the stored rows of ``dates`` within a scope by ``new_rows``; keep all others.

    The scope is the rows of the given ``product_id`` and ``branch_id`` (None
    means all), narrowed further to the (product_id, branch_id) pairs of
    ``scope`` when given.  Returns the staged new rows.
    """
    dates = sorted(set(dates))
    finish_overwrites(spark, path, schema, date_col)
    final = new_rows.select(*schema.fieldNames(), F.lit(True).alias("_new"))
    if store_exists(spark, path):
        stored = read_store(spark, path, schema, date_col).where(F.col(date_col).isin(dates))
        in_scope = F.lit(True)
        if product_id is not None:
            in_scope = in_scope & (F.col("product_id") == F.lit(int(product_id)))
        if branch_id is not None:
            in_scope = in_scope & (F.col("branch_id") == F.lit(int(branch_id)))
        kept = stored.where(~in_scope)
        if scope is not None:
            pairs = scope.select("product_id", "branch_id").distinct()
            kept = kept.unionByName(stored.where(in_scope).join(pairs, ["product_id", "branch_id"], "left_anti"))
        final = final.unionByName(kept.withColumn("_new", F.lit(False)))
    folder = _new_folder(spark, "replace")
    final.write.mode("error").parquet(folder)
    written = spark.read.schema(final.schema).parquet(folder).where("_new").drop("_new")
    if not written.where(~F.col(date_col).isin(dates)).isEmpty():
        raise ValueError(f"new rows fall outside the dates {dates[0]}..{dates[-1]} of this run")
    _put_in_place(spark, folder, path, date_col, schema, dates)
    return written


def rewrite_all(spark: SparkSession, path: str, rows: DataFrame, schema: StructType, date_col: str) -> None:
    """Replace every date partition present in ``path`` or ``rows`` by ``rows``."""
    finish_overwrites(spark, path, schema, date_col)
    stored_dates = read_store(spark, path, schema, date_col).select(date_col).distinct().collect()
    write_partitions(spark, rows, path, date_col, schema, [r[0] for r in stored_dates])


def seed_store(spark: SparkSession, table: DataFrame, path: str, schema: StructType, date_col: str) -> None:
    """Write a flat table into the partitioned layout (first load of a store)."""
    rows = _clustered_by_date(spark, table.select(*schema.fieldNames()), date_col)
    rows.write.mode("error").partitionBy(date_col).parquet(path)
