"""Names that differ by a typing slip.

Of three pieces of a name, two slips leave at least one intact, moved by two characters at
most.  So names are joined on equal pieces instead of being compared all with all: each
name offers its three pieces, and looks for every piece that a name of its length or up to
two characters shorter could share with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfplan.functions.text import normalize_name

_EDITS = 2
_PIECES = _EDITS + 1


def _piece(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a piece of a name with ``length`` characters; the last pieces are longer."""
    size, longer = F.floor(length / _PIECES).cast("int"), _PIECES - length % _PIECES
    return size * number + F.greatest(F.lit(0), number - longer), size + (longer <= number).cast("int")


def _offered() -> Column:
    length = F.length("name")
    pieces = [(number, *_piece(length, number)) for number in range(_PIECES)]
    return F.array(*[F.struct(length.alias("length"), F.lit(number).alias("number"), F.substring("name", start + 1, size).alias("piece"))
                     for number, start, size in pieces])


def _sought() -> Column:
    """Pieces that a name ``shorter`` characters shorter may share with this one.

    The slips before a piece and those after it are two at most together, so a piece that
    follows i others moves by at most i, and by at most 2 - i counted from the end.
    """
    found = []
    for shorter in range(_EDITS + 1):
        length = F.length("name") - shorter
        for number in range(_PIECES):
            start, size = _piece(length, number)
            after = _EDITS - number
            for moved in range(max(-number, shorter - after), min(number, shorter + after) + 1):
                inside = (start + moved >= 0) & (start + moved + size <= F.length("name"))
                found.append(F.when(inside, F.struct(length.alias("length"), F.lit(number).alias("number"),
                                                     F.substring("name", start + moved + 1, size).alias("piece"))))
    return F.array_compact(F.array(*found))


def misspelt_names(tables: dict[str, DataFrame], least_length: int = 8) -> DataFrame:
    """(table_name, name_a, name_b, edits): names of one table that one or two changed characters turn into each other.

    Names are compared without case and runs of white space, and only if they hold the
    same digits in the same order, so that pack sizes stay apart.  Null names, and those
    shorter than ``least_length``, are left out; equal names count once.
    """
    names = reduce(DataFrame.unionByName, [
        table.select(F.lit(name).alias("table_name"), normalize_name(F.col("name")).alias("name")) for name, table in tables.items()])
    names = names.where(F.length("name") >= least_length).distinct().withColumn("digits", F.regexp_replace("name", "[^0-9]", ""))
    key = ["table_name", "digits", "length", "number", "piece"]
    offered = names.select("*", F.explode(_offered()).alias("p")).select("table_name", "digits", "p.*", F.col("name").alias("a"))
    sought = names.select("*", F.explode(_sought()).alias("p")).select("table_name", "digits", "p.*", F.col("name").alias("b"))
    edits = F.levenshtein("a", "b", _EDITS)
    return offered.join(sought, key).where("a <> b").withColumn("edits", edits).where("edits >= 0").select(
        "table_name", F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b"), "edits").distinct()
