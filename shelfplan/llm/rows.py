"""Rows told apart whatever their ids."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.session import work_dir


def numbered(table: DataFrame, stored: bool = False) -> DataFrame:
    """(row_id, doc): each row of ``table`` as a struct with a text of its own, its file and place in it.

    Unless ``table`` is ``stored``, that is read straight from Parquet files, its rows are
    first stored in the work folder, since only a stored row keeps its place.
    """
    if not stored:
        folder = f"{work_dir(table.sparkSession)}/rows-{uuid.uuid4().hex}"
        table.write.parquet(folder)
        table = table.sparkSession.read.schema(table.schema).parquet(folder)
    meta = table.metadataColumn("_metadata")
    place = F.concat_ws(":", F.hex(F.xxhash64(meta["file_path"])), meta["row_index"])
    return table.select(place.alias("row_id"), F.struct(*[table[f"`{name}`"] for name in table.columns]).alias("doc"))
