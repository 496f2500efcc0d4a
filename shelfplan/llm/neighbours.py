"""Approximate nearest neighbours with a permutation index.

Each vector is represented by its nearest pivots in order.  Near vectors see the
pivots in similar order, so the footrule distance between two such orders ranks
candidates cheaply, and only the best share of them is compared exactly.

Angles to the pivots say nothing about a vector's length, on which the inner product
depends too.  So indexed vectors get one more component, which brings them all to the
length of the longest; the angle to a query then orders them as the inner product does.

The index is split by rows: each block has an inverted file with a list per pivot of
the vectors that have it among their nearest, and its place there.  All queries meet
all blocks, in blocks themselves, and the best of each block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.llm.vectors import by_length, comparable, unit

PIVOTS, NEAREST = 256, 64
#: Rows of a block of the index, and queries that meet it at once.
ROWS, QUERIES = 8192, 512


def lengths(x: np.ndarray) -> np.ndarray:
    """The lengths of the rows of ``x``; components of any size are safe."""
    largest = np.abs(x).max(axis=-1)
    return largest * np.sqrt(((x / largest[..., None]) ** 2).sum(axis=-1))


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Rows of ``x`` over ``longest``, with a component that brings each to length 1."""
    part = np.minimum(lengths(x) / longest, 1)[:, None]
    return np.hstack((unit(x) * part, np.sqrt(1 - part * part)))


class InvertedFile:
    """The distinct vectors of one block by pivot, each with the ids that have it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        self.vectors, owner = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(owner, kind="stable")
        self.ids, self.first = ids[order], np.searchsorted(owner[order], np.arange(len(self.vectors) + 1))
        self.pivots = pivots
        self.near = min(NEAREST, len(pivots))
        places = self.permutation(lifted(self.vectors, longest)).ravel()
        posts = np.argsort(places, kind="stable")
        self.owner = posts // self.near
        self.weight = (self.near - posts % self.near).astype(np.int32)
        self.start = np.searchsorted(places[posts], np.arange(len(pivots) + 1))

    def permutation(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first; queries lack the last component."""
        return np.argsort(-(vectors @ self.pivots[:, :vectors.shape[1]].T), axis=1, kind="stable")[:, :self.near]

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best after comparing the nearest ``share`` by footrule exactly.

        With pivots outside the nearest ones placed right after them, the footrule
        distance is a constant minus twice the sum, over shared pivots, of how far the
        later of both places is from the end; that sum is what the lists add up.
        """
        shared = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(order):
            part = slice(self.start[pivot], self.start[pivot + 1])
            shared[self.owner[part]] += np.minimum(self.weight[part], self.near - place)
        count = min(len(shared), max(50 * k, int(np.ceil(share * len(shared)))))
        found = np.flatnonzero(shared >= np.partition(shared, len(shared) - count)[len(shared) - count])  # with all ties
        scores = np.einsum("ij,j->i", self.vectors[found], query)
        if len(found) > k + 1:  # one of them may be the query alone
            best = scores >= np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]
            found, scores = found[best], scores[best]
        ids = np.concatenate([self.ids[self.first[i]:self.first[i + 1]] for i in found])
        scores = np.repeat(scores, self.first[found + 1] - self.first[found])
        other = ids != query_id
        ids, scores = ids[other], scores[other]
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def spread_out(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` rows of ``sample`` that don't point nearly the same way, so a crowded spot has one pivot."""
    directions, chosen = unit(sample), [0]
    for row in range(1, len(sample)):
        if len(chosen) < PIVOTS and (directions[chosen] @ directions[row]).max() < 0.8:
            chosen.append(row)
    return sample[chosen]


def _blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    blocks = vectors.count() // rows + 1
    packed = vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
    return packed.select("block", F.col("rows.vec_id").alias("ids"), F.flatten("rows.embedding").alias("values")), blocks


def _nearest_of_one_length(usable: DataFrame, asked: DataFrame, k: int, share: float) -> DataFrame:
    """The rows of ``nearest`` for vectors of one length."""
    sample = usable.select("embedding").distinct().orderBy(F.xxhash64("embedding"), "embedding").limit(4 * PIVOTS).collect()
    schema = "query_id long, vec_id long, score double"
    largest = F.array_max(F.transform("embedding", F.abs))
    length = largest * F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x / largest, F.lit(2.0))))
    longest = usable.agg(F.max(length)).first()[0]
    chosen = spread_out(np.array([row.embedding for row in sample]))
    pivots, width = lifted(chosen, longest), chosen.shape[1]
    asked = asked.where(F.size("embedding") == width)
    index, blocks = _blocks(usable, ROWS)
    asked, _ = _blocks(asked, QUERIES)
    asked = asked.select(F.col("ids").alias("asked"), F.col("values").alias("queries"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, file = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                block, ids, values, asked, queries = (column[row] for column in batch.columns)
                if block.as_py() != at:
                    at = block.as_py()
                    file = InvertedFile(ids.values.to_numpy(), values.values.to_numpy().reshape(-1, width), pivots, longest)
                x = queries.values.to_numpy().reshape(-1, width)
                out = []
                for query_id, query, order in zip(asked.values.to_numpy(), x, file.permutation(unit(x))):
                    found, scores = file.search(query_id, query, order, k, share)
                    out.append((np.full(len(found), query_id), found, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*out)],
                                                 names=["query_id", "vec_id", "score"])

    pairs = index.join(asked, "block").select("block", "ids", "values", "asked", "queries")
    found = pairs.repartition(F.xxhash64("block", "asked")).sortWithinPartitions("block").mapInArrow(run, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, share: float = 0.3) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` found with the largest inner product.

    Both tables have vec_id and embedding.  A query never finds rows of its own id, and
    only vectors of its own length; a query given several times has one result; ties go
    to the smaller id; fewer candidates give fewer rows.  Vectors that are null, zero, or
    hold null or non-finite components take no part.  Pivots come from the
    ``4 * PIVOTS`` distinct vectors with the smallest hash; all rows are indexed.
    """
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    usable, asked = (comparable(table).where("vec_id is not null").select(*columns) for table in (vectors, queries))
    found = [_nearest_of_one_length(part, asked.distinct(), k, share) for part in by_length(usable)]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found)
