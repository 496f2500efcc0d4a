"""Near-duplicate vectors by NN-descent: a neighbour graph refined through neighbours of neighbours.

1. Equal vectors of one label become one node that knows its number of copies.
2. First neighbours come from several random orders in which near vectors stand close
   together; every stretch of an order is compared within itself.
3. Each node then introduces its neighbours, and those it is a neighbour of, to each
   other; whoever finds someone nearer updates its list, until few lists change.
4. Pairs above the threshold are the links.  All nodes then go through new random orders,
   and a few hundred of them are compared with all others, again and again until that
   joins no two groups.  So the effort grows with what the search has missed.
5. A list too short for all of a node's links is saturated.  It is enlarged to the
   node's whole group, which is compared in tiles, so no link inside a group is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfplan.llm.components import connected_components
from shelfplan.llm.simhash import spanning_links
from shelfplan.llm.vectors import by_length, comparable, matrix, unit
from shelfplan.session import ensure_checkpoint_dir

LIST, STRETCH, ORDERS = 8, 512, 6
#: New orders at a time that must join no two groups before the search ends.
CHECKED = 12
_HOSTED, _TILE, _AUDITED = 48, 1024, 256
_EDGE = "id long, other long, near double"


def _edges(id_: np.ndarray, other: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(id_), pa.array(other), pa.array(near)], names=["id", "other", "near"])


def _best(near: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest entries of each row, without those left out as -2."""
    count = min(count, near.shape[1])
    column = np.argpartition(-near, count - 1, axis=1)[:, :count]
    row = np.repeat(np.arange(len(near)), count)
    kept = near[row, column.ravel()] > -2
    return row[kept], column.ravel()[kept]


def first_neighbours(nodes: DataFrame, seeds: Sequence[int], threshold: float) -> DataFrame:
    """Neighbours from one random order for each seed: by label, then by the sides of random planes that a vector is on.

    All orders are laid end to end and sorted together.  Besides each node's best of its
    stretch, there are links that hold together what is above the threshold there, however
    many that are.
    """
    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(2))
                for seed in seeds:
                    planes = np.random.default_rng(seed).normal(size=(x.shape[1], 16))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(np.full(len(x), seed)), pa.array((x @ planes > 0) @ (1 << np.arange(16)))],
                        names=["id", "label", "vector", "seed", "sides"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STRETCH):
                part = batch.slice(at, STRETCH)
                ids, labels, x = part.column(0).to_numpy(), part.column(1).to_numpy(), matrix(part.column(2))
                # Where one order ends and the next begins, a node can meet itself.
                near = np.where((labels[:, None] == labels) & (ids[:, None] != ids), x @ x.T, -2)
                i, j = _best(near, LIST)
                a, b = spanning_links(*np.nonzero(near >= threshold), len(ids))
                i, j = np.concatenate((i, a)), np.concatenate((j, b))
                yield _edges(ids[i], ids[j], np.maximum(near[i, j], np.where(np.arange(len(i)) >= len(i) - len(a), threshold, -2)))

    order = ["seed", "label", "sides", "id"]
    placed = nodes.select("id", "label", "vector").mapInArrow(sides, "id long, label long, vector array<double>, seed long, sides long")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("seed", "sides").mapInArrow(run, _EDGE)


def _between(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links (id, other) whose ends are in different groups."""
    ends = links.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct()
    for end in ("id", "other"):
        ends = ends.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    return ends.where(F.coalesce("id_group", "id") != F.coalesce("other_group", "other")).select("id", "other")


def _shortened(edges: DataFrame) -> DataFrame:
    """The nearest ``LIST`` neighbours of each node; ``fresh`` marks those that were new in every row of ``edges``."""
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("near"), "other"))
    pairs = edges.repartition("id").groupBy("id", "other").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
    return pairs.withColumn("place", place).where(F.col("place") <= LIST).drop("place")


def introduce(graph: DataFrame, nodes: DataFrame, seed: int) -> DataFrame:
    """Pairs nearer than the last on a node's list, found among the neighbours of each host; a pair can come several times.

    A host with very many neighbours seats them at several tables of about ``_HOSTED``,
    other ones each time.
    """
    last = graph.groupBy("id").agg(F.when(F.count("*") >= LIST, F.min("near")).otherwise(-2.0).alias("last"))
    guests = graph.select(F.col("id").alias("host"), F.col("other").alias("id")).unionByName(
        graph.select(F.col("other").alias("host"), "id"))
    tables = guests.groupBy("host").agg(F.ceil(F.count("*") / _HOSTED).alias("tables"))
    seated = (
        guests.join(tables, "host").join(nodes.select("id", "vector").join(last, "id", "left"), "id")
        .groupBy("host", F.pmod(F.xxhash64("id", F.lit(seed)), "tables").alias("table"))
        .agg(F.collect_list(F.struct("id", F.coalesce("last", F.lit(-2.0)).alias("last"), "vector")).alias("guests"))
        .select(F.col("guests.id").alias("ids"), F.col("guests.last").alias("last"), F.flatten("guests.vector").alias("values"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                ids, last, values = (column[row].values.to_numpy() for column in batch.columns)
                x = values.reshape(len(ids), -1)
                ids, first = np.unique(ids, return_index=True)  # a host and a guest may name each other
                if len(ids) > 1:
                    x, last = x[first], last[first]
                    near = x @ x.T
                    np.fill_diagonal(near, -2)
                    i, j = np.nonzero(near > last[:, None] + 1e-12)
                    out.append((ids[i], ids[j], near[i, j]))
            if out:
                yield _edges(*(np.concatenate(part) for part in zip(*out)))

    return seated.mapInArrow(run, _EDGE)


def _missed(nodes: DataFrame, groups: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Links (id, other) between different groups, from comparing the audited nodes, other ones for each seed, with all nodes."""
    placed = nodes.join(groups, nodes.id == groups.node, "left").select(
        "id", "label", "vector", F.coalesce("component", "id").alias("component"))
    chosen = placed.orderBy(F.xxhash64("id", F.lit(seed))).limit(_AUDITED).collect()
    if not chosen:
        return nodes.sparkSession.createDataFrame([], _EDGE)
    y = np.array([row.vector for row in chosen])
    ids, labels, components = (np.array([row[name] for row in chosen]) for name in ("id", "label", "component"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, label, component = (batch.column(i).to_numpy() for i in (0, 1, 3))
            near = matrix(batch.column(2), y.shape[1]) @ y.T
            i, j = np.nonzero((near >= threshold) & (label[:, None] == labels) & (component[:, None] != components))
            yield _edges(mine[i], ids[j], near[i, j])

    return placed.mapInArrow(run, _EDGE)


def _link_counts(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, links): the copies of all other nodes above the threshold, comparing each group in tiles."""
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    parts = members.groupBy("component").agg(F.ceil(F.count("*") / _TILE).alias("parts"))
    tiles = (
        nodes.join(members, nodes.id == members.node).join(parts, "component")
        .groupBy("component", F.pmod(F.xxhash64("id"), "parts").alias("part"), "parts")
        .agg(F.collect_list(F.struct("id", "copies", "vector")).alias("rows"))
        .select("component", "part", "parts", F.col("rows.id").alias("ids"), F.col("rows.copies").alias("copies"),
                F.flatten("rows.vector").alias("values")).checkpoint()
    )
    asking = tiles.select("component", F.col("ids").alias("asking"), F.col("values").alias("asked"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                mine, x, ids, copies, y = (column[row].values.to_numpy() for column in batch.columns)
                near = (x.reshape(len(mine), -1) @ y.reshape(len(ids), -1).T >= threshold) & (mine[:, None] != ids)
                out.append((mine, near @ copies))
            ids, links = (np.concatenate(part) for part in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["id", "links"])

    pairs = asking.join(tiles, ["component", "part"]).select("asking", "asked", "ids", "copies", "values")
    return pairs.mapInArrow(run, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def _near_of_one_length(usable: DataFrame, threshold: float, rounds: int) -> DataFrame:
    """The rows of ``near_vectors`` for comparable vectors of one length."""
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = unit(matrix(batch.column(3)))
                lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], names=["id", "label", "copies", "vector"])

    labels = F.xxhash64("label").alias("label")  # labels of any type, as numbers
    nodes = classes.select("id", labels, "copies", "embedding").mapInArrow(
        scaled, "id long, label long, copies long, vector array<double>").checkpoint()
    found = first_neighbours(nodes, range(ORDERS), threshold).checkpoint()
    links = found.where(F.col("near") >= threshold)
    graph = _shortened(found.withColumn("fresh", F.lit(True))).checkpoint()
    for turn in range(rounds):
        better = introduce(graph, nodes, turn).checkpoint()
        links = links.unionByName(better.where(F.col("near") >= threshold))
        graph = _shortened(graph.withColumn("fresh", F.lit(False)).unionByName(better.withColumn("fresh", F.lit(True)))).checkpoint()
        changed = graph.agg(F.count_if("fresh"), F.count("*")).first()
        if changed[0] <= 0.01 * changed[1]:
            break
    groups = connected_components(links, "id", "other").checkpoint()
    for again in count(1):
        orders = range(again * CHECKED, (again + 1) * CHECKED)
        found = first_neighbours(nodes, orders, threshold).where(F.col("near") >= threshold)
        joins = _between(found, groups).unionByName(_missed(nodes, groups, threshold, again).select("id", "other")).checkpoint()
        if joins.isEmpty():
            break
        groups = connected_components(groups.toDF("id", "other").unionByName(joins), "id", "other").checkpoint()
    counted = nodes.join(_link_counts(nodes, groups, threshold), "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return usable.join(classes.select(F.col("label").alias("l"), F.col("embedding").alias("e"), "id"),
                         (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e"))).select("vec_id", "id").join(counted, "id").select(
        "vec_id", "n_links", "component_id").distinct()


def near_vectors(vectors: DataFrame, threshold: float, rounds: int = 4) -> DataFrame:
    """(vec_id, n_links, component_id): the near duplicates of each vector among those of its label.

    Two vectors are linked if their labels are equal and not null, their lengths agree, and
    their cosine, in double precision, is at least ``threshold``.  ``component_id`` is the
    smallest id reachable by links.  A vector that can't be compared (see ``comparable``)
    or has no label has no links and is its own component.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = comparable(rows).where("label is not null and vec_id is not null")
    members = [_near_of_one_length(part, threshold, rounds) for part in by_length(usable)]
    if not members:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        rows.select("vec_id").join(reduce(DataFrame.unionByName, members), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )
