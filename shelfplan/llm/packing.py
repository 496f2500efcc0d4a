"""Packing tokenised documents into sequences of one length, with as few sequences as possible.

Documents are spread by a hash of their id over tasks that hold about ``SHARD``
bytes of text each.  A task tokenises its documents and packs their pieces by best
fit, longest first, and then improves the result by local search: it empties the
least full sequence by moving pieces out, exchanging one for a shorter one, or one
for two shorter ones.  Each step raises the sum of squared fills.  Only the last
sequence of a task need be far from full.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfplan.llm.tokens import encoder

SHARD = 32 << 20
_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the bin that it fills best."""
    place, used = np.empty(len(sizes), np.int64), 0
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        at = bisect_left(rooms, size)
        if at == len(rooms):
            target, room = used, capacity
            used += 1
        else:
            room = rooms[at]
            target = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        place[item] = target
        if room := room - size:
            if room not in by_room:
                by_room[room] = []
                insort(rooms, room)
            by_room[room].append(target)
    return place


def _exchange(size: int, sizes: np.ndarray, place: np.ndarray, fill: np.ndarray, capacity: int,
              least: int) -> tuple[int, list[int]] | None:
    """Where an item of the least full bin can go, and the items to take back for it; None if nowhere."""
    room = capacity - fill
    room[(fill == 0) | (np.arange(len(fill)) == least)] = 0
    fits = np.flatnonzero(room >= size)
    if len(fits):
        return int(fits[room[fits].argmin()]), []
    gain = size - sizes
    gain[(gain <= 0) | (gain > room[place])] = 0
    if gain.any():
        item = int(gain.argmax())
        return int(place[item]), [item]
    small = np.flatnonzero((room[place] > 0) & (sizes < size))
    small = small[np.lexsort((sizes[small], place[small]))]
    best, found = 0, None
    for step in range(1, capacity):  # pairs of one bin that stand ``step`` apart
        a, b = small[:-step], small[step:]
        same = place[a] == place[b]
        if not same.any():
            break
        gain = np.where(same, size - sizes[a] - sizes[b], 0)
        gain[gain > room[place[a]]] = 0
        if gain.size and gain.max() > best:
            best, k = int(gain.max()), int(gain.argmax())
            found = int(place[a[k]]), [int(a[k]), int(b[k])]
    return found


def improve(sizes: np.ndarray, place: np.ndarray, capacity: int) -> np.ndarray:
    """Empty the least full bins by moves and exchanges, until no step helps or no fewer bins can hold all."""
    place = place.copy()
    fill = np.bincount(place, sizes).astype(np.int64)
    fewest = -(-int(sizes.sum()) // capacity)
    while np.count_nonzero(fill) > fewest:
        least = int(np.where(fill > 0, fill, capacity + 1).argmin())
        for item in sorted(np.flatnonzero(place == least).tolist(), key=lambda i: -sizes[i]):
            if step := _exchange(int(sizes[item]), sizes, place, fill, capacity, least):
                target, back = step
                moved = int(sizes[item] - sizes[back].sum())
                place[item], place[back] = target, least
                fill[target] += moved
                fill[least] -= moved
                break
        else:
            break
    return place


def pack(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item, numbered without gaps, and its offset there."""
    place = np.unique(improve(sizes, best_fit(sizes, capacity), capacity), return_inverse=True)[1]
    order = np.argsort(place, kind="stable")
    ends = np.cumsum(sizes[order])
    starts = ends - sizes[order]
    first = np.concatenate(([True], np.diff(place[order]) > 0)) if len(order) else np.zeros(0, bool)
    offset = np.empty(len(sizes), np.int64)
    offset[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
    return place, offset


def cut(length: int, capacity: int) -> list[int]:
    """Starts of the pieces of a document: all but the first have full length."""
    return [0, *range((length - 1) % capacity + 1, length, capacity)]


def pack_documents(docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id and offset in the sequence.

    A document is its text's token ids followed by ``end_id``; a null text counts as
    empty.  Only documents longer than ``capacity`` are cut.  ``ids`` holds
    little-endian 32-bit numbers.  ``vocabulary`` is the path of a rank file that the
    executors can open; by default the one in the folder that TOKENIZER_DIR names.
    Only doc_id and text are read; repeated rows are packed as often as they occur.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.uint32(end_id).tobytes()
        found = [(d.as_py(), encode(t.as_py()) + end) for batch in batches for d, t in zip(*batch.columns)]
        found.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))  # a task that runs again packs alike
        pieces = [
            (doc, n, start, ids[4 * start:4 * stop])
            for doc, ids in found for starts in [cut(len(ids) // 4, capacity)]
            for n, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids) // 4]))
        ]
        lengths = np.array([len(p[3]) // 4 for p in pieces], np.int64)
        place, offset = pack(lengths, capacity)
        place = place + (TaskContext.get().partitionId() << 32)
        for at in range(0, len(pieces), 4096):
            doc, n, start, ids = zip(*pieces[at:at + 4096])
            part = slice(at, at + 4096)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(n, pa.int32()), pa.array(start, pa.int64()), pa.array(lengths[part]),
                 pa.array(ids, pa.binary()), pa.array(place[part]), pa.array(offset[part])],
                names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return rows.repartition(int(total // SHARD) + 1, F.xxhash64("doc_id", "text")).mapInArrow(run, _SCHEMA)
