"""Mixing sources to target weights, by weighted fair queueing.

Each source is a queue of its documents in shuffled order, and all queues are served
at once, each at a speed in proportion to its target.  A document's virtual finish
time is the number of its source's words up to its end, divided by the source's
target.  Sorted by that time, the documents are a mix in which every part has about
the target proportions.  Running totals over that one order tell where the words of
the whole budget are used up, and the mix ends there.

Everything is Spark's own functions.  The running totals of a source are taken over
4096 ranges of the shuffled order, and then inside each range, so a source that
holds most of the rows is spread over as many tasks as there are ranges.  Those of the
mix are taken over slices of virtual time, which hold about the same number of words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.llm.rows import numbered
from shelfplan.llm.words import WORD
from shelfplan.session import ensure_checkpoint_dir

_RANGES_BITS = 12
#: Slices of the virtual time from 0 to 1, in which the budget is used up.
_SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Sources in code-point order, null last, take the weights in turn.  They share
    ``budget`` times all words by weight; a target stops at ``repeats`` times its
    source's size, and the excess goes to the others by weight.  In order of
    capacity per weight, a source is full as long as sharing what is left by weight
    would give it more than its capacity.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    whole = Window.partitionBy()
    by_fill = Window.orderBy(F.col("capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    shared = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("capacity", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("words", F.sum("source_size").over(whole) * F.lit(float(budget)))
        .withColumn("full", F.sum("capacity").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("open", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("speed", (F.col("words") - F.coalesce("full", F.lit(0.0))) / F.col("open"))
        .withColumn("fits", F.col("speed") * F.col("weight") <= F.col("capacity"))
        .withColumn("level", F.first(F.when(F.col("fits"), F.col("speed")), ignorenulls=True).over(
            by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    target = F.least("capacity", F.coalesce(F.col("level") * F.col("weight"), F.col("capacity")))
    return shared.select("source", "source_size", target.alias("target"))


def _positions(docs: DataFrame) -> DataFrame:
    """Each row's size in words, and the words of its source before it in the shuffled order."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    content = F.xxhash64("text")
    order = F.when(F.col("doc_id").isNull(), content).otherwise(F.xxhash64("doc_id", F.lit("mix")))
    sized = docs.select("row_id", "doc_id", "source", size.alias("size"), content.alias("content"), order.alias("place")).withColumn(
        "range", F.shiftrightunsigned("place", 64 - _RANGES_BITS)).checkpoint()
    in_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")).select(
        F.col("source").alias("s"), F.col("range").alias("r"),
        F.coalesce(F.sum("range_size").over(in_source), F.lit(0)).alias("earlier"))
    in_range = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size", "content", "row_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (
        sized.withColumn("through", F.sum("size").over(in_range))
        .join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .select("row_id", "doc_id", "source", "size", (F.col("earlier") + F.col("through") - F.col("size")).alias("before"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float], budget: float = 1.0, repeats: int = 1) -> DataFrame:
    """One row per row of ``docs`` and repeat, in the order of the mix.

    Columns: row_id (a number for each row of ``docs``), doc_id, copy (from 0), size, source, source_size, target, finish (virtual
    time) and taken: the words of this copy that are in the mix.  That is all or
    none, except for the copy that a source is serving when the budget is used up,
    whose first words are taken.  The order depends only on ``doc_id``, so reruns
    agree; rows of the same ``doc_id`` stand together, each a document of its own, and
    those without an id are ordered by their text.  A document without words has size 0
    and takes nothing.
    """
    mix = _mix(docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row_id")), weights, budget, repeats)
    return _copies(mix).orderBy("finish", "source", "doc_id", "copy")


def _copies(mix: DataFrame) -> DataFrame:
    """One row per row and copy of ``mix``, whose parts come together again; partitioned by ``row_id``."""
    whole = [name for name in mix.columns if name not in ("done", "words", "taken")]
    return mix.repartition("row_id").groupBy(*whole).agg(F.sum("taken").alias("taken"))


def _mix(docs: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """The mix of ``docs``, whose rows have a ``row_id``, cut where the words of all targets are used up.

    Time 1 finds each source in the middle of a document.  That one has two rows: the
    words ``done`` by then, and the rest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _positions(docs).checkpoint()
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, budget, repeats).withColumnRenamed("source", "s").checkpoint()
    begin: Column = F.col("before") + F.col("copy") * F.col("source_size")
    due = F.floor("target") - begin
    # Sources without any words have no time of their own; their rows are spread over the whole mix.
    anywhere = F.shiftrightunsigned(F.xxhash64("row_id"), 11) / F.lit(float(1 << 53))
    parts = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("finish", F.when(F.col("target") > 0, (begin + F.col("size")) / F.col("target")).otherwise(0.0))
        .withColumn("end", F.explode(F.when((due > 0) & (due < F.col("size")), F.array(due, "size")).otherwise(F.array("size"))))
        .withColumn("words", F.when((due > 0) & (due < F.col("end")), F.col("end") - due).otherwise(F.col("end")))
        .withColumn("done", F.when(F.col("target") > 0, (begin + F.col("end")) / F.col("target")).otherwise(anywhere))
        .withColumn("slice", F.floor(F.col("done") * _SLICES)).drop("before", "end")
    )
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = parts.where(F.col("slice") <= _SLICES).groupBy("slice").agg(F.sum("words").alias("slice_words")).select(
        "slice", F.coalesce(F.sum("slice_words").over(earlier), F.lit(0)).alias("earlier"))
    total = targets.agg(F.coalesce(F.sum(F.floor("target")), F.lit(0))).first()[0]
    in_slice = Window.partitionBy("slice").orderBy("done", "source", "doc_id", "copy", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    left = F.lit(total) - F.col("earlier") - (F.sum("words").over(in_slice) - F.col("words"))
    return (
        parts.repartitionByRange("slice").join(F.broadcast(slices), "slice", "left")  # at most 4097 rows
        .withColumn("taken", F.greatest(F.lit(0), F.least("words", F.coalesce(left, F.lit(0))))).drop("slice", "earlier")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], budget: float = 1.0, repeats: int = 1,
                    stored: bool = False) -> DataFrame:
    """The documents of the mix in its order, with the columns of ``docs``.

    A document taken more than once has a row for each time.  One that the end of
    the budget cuts keeps its first words, with the white space before each.  Rows
    with a repeated or null ``doc_id`` are documents like any other.  ``stored`` says
    that ``docs`` is read straight from Parquet files, which saves a copy.
    """
    rows = numbered(docs, stored)
    mix = _mix(rows.select("row_id", "doc.doc_id", "doc.source", "doc.text"), weights, budget, repeats)
    taken = _copies(mix.where("taken > 0").select("row_id", "size", "taken", "finish", "copy"))
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # a word with the white space before it
    text = F.when(F.col("taken") < F.col("size"), F.array_join(F.slice(pieces, 1, F.col("taken").cast("int")), ""))
    return (
        rows.join(taken, "row_id").orderBy("finish", "doc.doc_id", "row_id", "copy")
        .select(F.col("doc").withField("text", text.otherwise(F.col("doc.text"))).alias("doc")).select("doc.*")
    )
