"""Near-duplicate documents by SimHash fingerprints and exact comparison in tiles.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  All pairs of
distinct fingerprints within a given number of bits are found exactly:

1. equal fingerprints become one class, whatever their number;
2. the classes are cut into tiles that share the population count of the upper and
   of the lower half of the fingerprint;
3. a pair of tiles is compared, by exclusive-or and bit counts over whole arrays,
   only if these counts allow a distance within the radius;
4. from each comparison come the links that hold its groups together, not all pairs,
   and connected components over them give the groups of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.llm.components import connected_components
from shelfplan.llm.rows import numbered
from shelfplan.llm.words import words
from shelfplan.session import ensure_checkpoint_dir

SEED = 42
#: Fingerprints in a tile: bounds the memory of a comparison, not what is compared.
TILE = 4096
_ROWS = 256


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of the text's word shingles; 0 for a text without words.

    Repeated shingles vote as often as they occur.  A text with fewer words than a
    shingle has one shingle, the whole sequence.
    """
    parts = words(text)
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[i:j], SEED) for i, j in zip(starts.tolist(), ends[shingle - 1:].tolist())], np.dtype("<u8"))
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint): the signed 64-bit fingerprint of each whole text; ids are whole numbers or texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=["doc_id", "fingerprint"])

    kind = "string" if dict(docs.dtypes)[id_col] == "string" else "long"
    rows = docs.select(F.col(id_col).cast(kind).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def spanning_links(i: np.ndarray, j: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the links (i, j) among ``size`` nodes connect."""
    label = np.arange(size)
    while True:
        a, b = label[i], label[j]
        if np.array_equal(a, b):
            break
        low = np.minimum(a, b)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
    child = np.flatnonzero(label != np.arange(size))
    return child, label[child]


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between positions of ``left`` followed by ``right`` that connect all pairs within ``radius`` bits."""
    i = j = np.empty(0, np.int64)
    for at in range(0, len(left), _ROWS):
        near = np.bitwise_count(left[at:at + _ROWS, None] ^ right[None, :]) <= radius
        if near.any():
            a, b = np.nonzero(near)
            i, j = spanning_links(np.concatenate((i, a + at)), np.concatenate((j, b + len(left))), len(left) + len(right))
    return i, j


def _tiles(classes: DataFrame) -> DataFrame:
    """One row per tile: the population counts of its halves, its number, its fingerprints and their documents."""
    halves = classes.select(
        "fingerprint", "doc_id",
        F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
    )
    parts = halves.groupBy("low", "high").agg(F.ceil(F.count("*") / TILE).alias("parts"))  # at most 33 x 33 rows
    return (
        halves.join(F.broadcast(parts), ["low", "high"])
        .groupBy("low", "high", F.pmod(F.xxhash64("fingerprint"), "parts").alias("tile"))
        .agg(F.sort_array(F.collect_list(F.struct("fingerprint", "doc_id"))).alias("rows"))
        .select("low", "high", "tile", F.col("rows.fingerprint").alias("prints"), F.col("rows.doc_id").alias("ids"))
    )


def near_links(classes: DataFrame, radius: int) -> DataFrame:
    """(a, b): links between documents that connect all fingerprints within ``radius`` bits of each other.

    ``classes`` holds distinct fingerprints, each with one document.
    """
    tiles = _tiles(classes).checkpoint()
    steps = [
        (x, y) for x in range(-radius, radius + 1) for y in range(-radius, radius + 1)
        if abs(x) + abs(y) <= radius and (x, y) >= (0, 0)
    ]
    step = F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in steps]))
    left = tiles.select("*", step.alias("step")).select(
        (F.col("low") + F.col("step.x")).alias("low"), (F.col("high") + F.col("step.y")).alias("high"),
        F.col("tile").alias("left_tile"), F.col("prints").alias("left"), F.col("ids").alias("left_ids"),
        ((F.col("step.x") == 0) & (F.col("step.y") == 0)).alias("same"),
    )
    pairs = (
        left.join(tiles, ["low", "high"]).where(~F.col("same") | (F.col("left_tile") <= F.col("tile")))
        .select("left", "left_ids", "prints", "ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                left, left_ids, right, right_ids = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                i, j = compare_tiles(left.view(np.uint64), right.view(np.uint64), radius)
                ids = np.concatenate((left_ids, right_ids))
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], names=["a", "b"])

    return pairs.repartition(F.xxhash64("left_ids", "ids")).mapInArrow(run, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document; only the two named columns are read.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest document id reachable by links, itself
    included.  Texts without words (null, empty or white space only) have
    fingerprint 0 and are linked like any other.  Repeated rows give repeated rows;
    a row with a null id keeps its fingerprint and takes the component of its equals.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").checkpoint()
    groups = connected_components(near_links(classes, radius))
    classes = classes.join(groups, classes.doc_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int, radius: int, stored: bool = False) -> DataFrame:
    """One row of each group of near duplicates, with the columns of ``docs``.

    That is the row with the smallest ``doc_id``; rows without an id come last, and
    ties are settled by a hash of the row.  Repeated ids don't link different texts.
    ``stored`` says that ``docs`` is read straight from Parquet files, which saves a copy.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = numbered(docs, stored)
    prints = fingerprints(rows.select("row_id", "doc.text"), shingle, "row_id").withColumnRenamed("doc_id", "row_id").checkpoint()
    classes = prints.select("fingerprint", F.col("fingerprint").alias("doc_id")).distinct().checkpoint()
    groups = connected_components(near_links(classes, radius))
    grouped = prints.join(groups, prints.fingerprint == groups.node, "left").select(
        "row_id", F.coalesce("component", "fingerprint").alias("component"))
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", F.xxhash64("doc"), "row_id")
    kept = (
        rows.select("row_id", order.alias("order")).join(grouped, "row_id")
        .groupBy("component").agg(F.min("order").alias("order")).select("order.row_id")
    )
    return rows.join(kept, "row_id", "left_semi").select("doc.*")
