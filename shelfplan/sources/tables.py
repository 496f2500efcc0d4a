"""Reading the replenishment tables with their declared schemas.

A table is a Parquet file or folder.  It is read with the schema declared in
``shelfplan.schemas``; the stored schema is checked first, so a file whose
columns or types differ from the declaration fails instead of being read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfplan.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, what: str = "table") -> None:
    """Raise SchemaMismatch unless names and types match in order (nullability aside)."""
    have, want = _shape(found), _shape(declared)
    if have != want:
        raise SchemaMismatch(f"{what}: stored columns {have} differ from declared {want}")


# Paths whose stored schema was already checked in this process, with the
# modification time seen then; a rewritten file is checked again.
_CHECKED: dict[tuple[str, str], int] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hpath).getModificationTime())


def read_declared(spark: SparkSession, path: str, schema: StructType, what: str = "table") -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored schema."""
    key = (path, schema.json())
    stamp = _modified(spark, path)
    if _CHECKED.get(key) != stamp:
        check_schema(spark.read.parquet(path).schema, schema, what)
        _CHECKED[key] = stamp
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; expected one of {sorted(SCHEMAS)}")
    return read_declared(spark, table_path(data_dir, name), SCHEMAS[name], name)


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


TASK_BYTES = 8 << 20  # stored bytes; about a million sale rows


def stored_bytes(df: DataFrame) -> int:
    """About how many bytes the files that ``df`` reads take, from the sizes of at most 64 of them."""
    files = sorted(df.inputFiles())
    some = files[::len(files) // 64 + 1]
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in some]
    sizes = [int(path.getFileSystem(conf).getFileStatus(path).getLen()) for path in paths]
    return sum(sizes) * len(files) // max(1, len(some))


def spread_by(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` partitioned by ``columns``, in tasks whose memory doesn't grow with the table.

    Adaptive execution merges partitions by their compressed size, and sale rows take some
    fifty times as much in memory.  A table with more than ``TASK_BYTES`` for each core
    therefore gets a fixed number of partitions: the session's, or four, sixteen, ... times as
    many.  Tables of like size get the same number, so joining them takes no further shuffle.
    """
    tasks = stored_bytes(df) / TASK_BYTES
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*columns)
    number = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while number < tasks:
        number *= 4
    return df.repartition(number, *columns)


def preview_rows(table: DataFrame, n: int = 8) -> DataFrame:
    """The first ``n`` rows in ascending order of all columns, nulls first."""
    return table.orderBy(*[table[c].asc_nulls_first() for c in table.columns]).limit(int(n))
