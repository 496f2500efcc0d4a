"""A trie of the turns that conversations begin with, built as a burst trie.

Each conversation is the sequence of its turns' ids.  Containers hold the sequences that
share a beginning, at first all in one.  A container with more turns than a task should
hold bursts: its sequences move on to containers one turn deeper, then two, four and so
on, so that even long shared beginnings burst in a few rounds.  The containers that remain
are sorted and swept into nodes, each within one task.  The beginnings above them, the
heads of the trie, add up what the containers below them report.

A turn's id has 20 bytes: a hash of role and text, and the number of words.  A sequence is
one binary value, which sorts turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfplan.llm.words import WORD
from shelfplan.session import ensure_checkpoint_dir

_TURN = 20
#: Turns in a container that one task sweeps.
CONTAINER = 1 << 17
_NOBODY = hashlib.sha256().hexdigest()
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_ARROW = pa.schema([(name, pa.int64()) for name in (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")] + [("ends_sha256", pa.string()), ("top", pa.binary())])


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the turn ids of each conversation in the order of ``turn``, null first.

    Turns of one number are ordered by their ids.  ``conversations`` may name more
    conversations, which then have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0")
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))
    rows = turns.select("conv_id", F.struct("turn", F.concat(content, words).alias("id")).alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    items = F.sort_array(F.collect_list("item"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(items["id"], "")).alias("path"))


def _digests(members: DataFrame) -> DataFrame:
    """(path_key, ends): SHA-256 of the ids (path_key, conv_id) of each key, ascending and comma-joined.

    A key may have any number of ids: ranges of them become text in many tasks, and the
    task that hashes a key reads those texts one after another.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[tuple[bytes, list[int]]] = []
            for key, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if not runs or runs[-1][0] != key:
                    runs.append((key, []))
                runs[-1][1].append(conv)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for key, _ in runs], pa.binary()), pa.array([ids[0] for _, ids in runs], pa.int64()),
                 pa.array([",".join(map(str, ids)) for _, ids in runs], pa.string())], names=["path_key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], names=["path_key", "ends"])

        current, state = None, None
        for batch in batches:
            for key, ids in zip(batch.column("path_key"), batch.column("ids")):
                if (key := key.as_py()) != current:
                    if state:
                        yield row()
                    current, state = key, hashlib.sha256(ids.as_py().encode())
                else:
                    state.update(b"," + ids.as_py().encode())
        if state:
            yield row()

    texts = members.repartitionByRange("path_key", "conv_id").sortWithinPartitions("path_key", "conv_id").mapInArrow(
        join, "path_key binary, first long, ids string")
    return texts.repartition("path_key").sortWithinPartitions("path_key", "first").mapInArrow(digest, "path_key binary, ends string")


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """(path, least, n, ends): each sequence once, with its smallest conversation, their number and their digest."""
    grouped = sequences.groupBy("path").agg(F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n"))
    grouped = grouped.withColumn("path_key", F.unhex(F.md5("path"))).checkpoint()
    shared = grouped.where("n > 1").select("path_key")
    members = sequences.select(F.unhex(F.md5("path")).alias("path_key"), "conv_id").join(shared, "path_key", "left_semi")
    single = F.sha2(F.col("least").cast("string"), 256)
    return grouped.join(_digests(members), "path_key", "left").select("path", "least", "n", F.coalesce("ends", single).alias("ends"))


def _depth(path: Column) -> Column:
    return F.call_function("div", F.octet_length(path), F.lit(_TURN)).cast("int")


def _start(path: Column, depth: Column | int) -> Column:
    """The first ``depth`` turns of ``path``."""
    return F.substring(path, F.lit(1), F.lit(depth) * _TURN if isinstance(depth, int) else depth * _TURN)


def _containers(sequences: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """``sequences`` with the ``depth`` of their container, and those that end above all containers."""
    settled, short = [], []
    depth, left = 0, sequences
    while True:
        short.append(left.where(_depth(F.col("path")) < depth))
        held = left.where(_depth(F.col("path")) >= depth).withColumn("head", F.md5(_start(F.col("path"), depth)))
        large = held.groupBy("head").agg(F.sum(_depth(F.col("path")) + 1).alias("turns"), F.count(F.lit(1)).alias("several"))
        large = large.where((F.col("turns") > limit) & (F.col("several") > 1)).select("head", F.lit(True).alias("bursts"))
        held = held.join(large, "head", "left").checkpoint()
        settled.append(held.where("bursts is null").select(*sequences.columns, "head", F.lit(depth).alias("depth")))
        left = held.where("bursts").select(*sequences.columns)
        if left.isEmpty():
            return reduce(DataFrame.unionByName, settled), reduce(DataFrame.unionByName, short)
        depth = max(1, 2 * depth)


@dataclass
class _Node:
    """A node whose subtree is still being swept; ``held`` are its finished children."""

    words: int
    least: int | None = None
    n: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = _NOBODY
    held: list[list] = field(default_factory=list)

    def add(self, least: int, n: int) -> None:
        self.least = least if self.least is None else min(least, self.least)
        self.n += n


def _close(node: _Node, depth: int, rows: list[list]) -> list:
    """Finish ``node``: add its children to ``rows``, and return its own row, which lacks the parent."""
    for child in node.held:
        child[2] = node.least
    rows += node.held
    return [node.least, depth, None, node.n, len(node.held), node.leaves or 1,
            node.saved + (node.n - 1) * node.words, node.ends, None]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the containers in a task, whose sequences come container by container and sorted."""
    rows: list[list] = []
    stack: list[_Node] = []
    current, path, top = None, b"", 0

    def shrink(depth: int) -> None:
        """Finish the nodes deeper than ``depth``."""
        while stack and top + len(stack) - 1 > depth:
            at = top + len(stack) - 1
            node = stack.pop()
            row = _close(node, at, rows)
            if stack:
                parent = stack[-1]
                parent.held.append(row)
                parent.add(node.least, node.n)
                parent.leaves += row[5]
                parent.saved += row[6]
            else:
                row[8] = path[:top * _TURN]
                rows.append(row)

    def out() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(column, type_) for column, type_ in zip(zip(*rows), _ARROW.types)], schema=_ARROW)
        rows.clear()
        return batch

    for batch in batches:
        for head, depth, new, least, n, ends in zip(*(column.to_pylist() for column in batch.columns)):
            if head != current:
                shrink(-1)
                current, top, common = head, depth, depth - 1
            else:
                common = top
                while new[common * _TURN:(common + 1) * _TURN] == path[common * _TURN:(common + 1) * _TURN] != b"":
                    common += 1
                shrink(common)
            path = new
            for at in range(common + 1, len(new) // _TURN + 1):
                stack.append(_Node(int.from_bytes(new[at * _TURN - 4:at * _TURN]) if at else 0))
            stack[-1].add(least, n)
            stack[-1].ends = ends
            if len(rows) >= 10_000:
                yield out()
    shrink(-1)
    if rows:
        yield out()


def _heads(tops: DataFrame, short: DataFrame) -> DataFrame:
    """The nodes above all containers, from the containers' ``tops`` and the sequences that end above them."""
    below = tops.select(F.col("top").alias("path"), F.col("conv_id").alias("least"), F.col("n_convs").alias("n"), F.col("n_leaves").alias("leaves"),
                        F.col("saved_tokens").alias("saved"), F.lit(None).cast("string").alias("ends"), (_depth(F.col("top")) - 1).alias("last"))
    ending = short.select("path", "least", "n", F.lit(0).alias("leaves"), F.lit(0).alias("saved"), "ends", _depth(F.col("path")).alias("last"))
    steps = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("depth")
    heads = (
        below.where("last >= 0").unionByName(ending).select("*", steps)
        .withColumn("ends", F.when(F.octet_length("path") == F.col("depth") * _TURN, F.col("ends")))
        .groupBy(_start(F.col("path"), F.col("depth")).alias("path"), "depth")
        .agg(F.min("least").alias("least"), F.sum("n").alias("n"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.max("ends").alias("ends"))
    ).checkpoint()
    parent = _start(F.col("path"), _depth(F.col("path")) - 1)
    children = below.select("path").unionByName(heads.select("path")).where("octet_length(path) > 0").groupBy(
        parent.alias("path")).agg(F.count(F.lit(1)).alias("children"))
    words = F.when(F.col("depth") > 0, F.conv(F.hex(F.substring("path", -4, 4)), 16, 10).cast("long")).otherwise(0)
    heads = heads.join(children, "path", "left").withColumns({
        "children": F.coalesce("children", F.lit(0)), "own": (F.col("n") - 1) * words}).checkpoint()
    inner = heads.select("path", "own", (F.col("children") == 0).cast("long").alias("leaf"), F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("at"))
    inner = inner.groupBy(_start(F.col("path"), F.col("at")).alias("path")).agg(F.sum("own").alias("inner_saved"), F.sum("leaf").alias("inner_leaves"))
    return heads.join(inner, "path").select(
        F.col("least").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("n").alias("n_convs"), F.col("children").alias("n_children"),
        (F.col("leaves") + F.col("inner_leaves")).alias("n_leaves"), (F.col("saved") + F.col("inner_saved")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(_NOBODY)).alias("ends_sha256"), F.col("path").alias("top"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, the smallest conversation that begins so; depth, its number of turns;
    parent_conv_id, that of the node one turn shorter; n_convs; n_children; n_leaves and
    saved_tokens, over the node and all below it: nodes without children, and the words
    that need not be processed again when conversations share them; ends_sha256, of the
    ids of the conversations that end here, ascending and comma-joined.

    Null roles and texts are empty; repeated turns count each time; turns without a
    ``conv_id`` belong to no conversation.  ``conversations`` may name conversations
    without turns.  No conversations give no nodes, not even the root.  The turn ids of one
    conversation, 20 bytes a turn, must fit in a task.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    sequences = turn_sequences(turns, conversations).checkpoint()
    held, short = _containers(_distinct_sequences(sequences).checkpoint(), container)
    ordered = held.select("head", "depth", "path", "least", "n", "ends").repartition("head").sortWithinPartitions("head", "path")
    nodes = ordered.mapInArrow(_sweep, _NODE + ", top binary").checkpoint()
    tops = nodes.where("top is not null")
    heads = _heads(tops, short)
    names = [name for name in nodes.columns if name not in ("parent_conv_id", "top")]
    upper = tops.select(*names, "top").unionByName(heads.select(*names, "top"))
    above = heads.select(F.col("top").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.octet_length("top") > 0, _start(F.col("top"), _depth(F.col("top")) - 1))
    joined = upper.withColumn("above", parent).join(above, "above", "left")
    columns = [name for name in nodes.columns if name != "top"]
    return nodes.where("top is null").select(*columns).unionByName(joined.select(*columns))
