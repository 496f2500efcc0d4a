"""Token ids of documents in plain binary files, with keyed access through a minimal perfect hash.

A shard is two files: ``.ids`` holds nothing but the ids of its documents, one after
another in ascending order of their keys, as little-endian unsigned integers of 2 or 4
bytes; ``.index`` tells where the ids of a key are.  The index hashes the n keys of its
shard to the numbers 0 to n - 1 without a collision, so a lookup reads one slot.  The
slot also holds the key's fingerprint, so keys that are not in the shard are rejected.

The table of shards, stored as Parquet beside them, names the files that count.  A task
that runs again writes new files, and those of the lost attempt are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfplan.llm.tokens import encoder

#: Bytes of text in a shard.
SHARD = 32 << 20
_SHARDS = "shard int, file string, low long, high long, nulls long, documents long, ids long"
_FOUND = "doc_id long, start long, ids binary"
_DIRECT = np.uint32(1 << 31)
_TRIALS = 64


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Fingerprints of 64-bit keys; different keys never share one."""
    return _mixed(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _slots(prints: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    return (_mixed(prints ^ _mixed(pilots.astype(np.uint64) + np.uint64(1))) % np.uint64(size)).astype(np.int64)


def _buckets(prints: np.ndarray, size: int) -> np.ndarray:
    return ((prints >> np.uint64(20)) % np.uint64(size // 2 + 1)).astype(np.int64)


def perfect_hash(prints: np.ndarray) -> np.ndarray:
    """A pilot for each bucket of ``prints`` (distinct), such that ``places`` has no collision.

    Buckets of several keys come first, the largest ahead, each trying pilots until all
    its keys fall into free slots.  A key alone in its bucket takes a slot left over,
    which the pilot then names.
    """
    size = len(prints)
    bucket = _buckets(prints, size)
    counts = np.bincount(bucket, minlength=size // 2 + 1)
    members = np.argsort(bucket, kind="stable")
    ends = np.cumsum(counts)
    pilots, free = np.zeros(len(counts), np.uint32), np.ones(size, bool)
    order = np.argsort(-counts, kind="stable")
    for b in order[:np.count_nonzero(counts > 1)].tolist():
        own = prints[members[ends[b] - counts[b]:ends[b]], None]
        first = 0
        while True:
            slots = np.sort(_slots(own, np.arange(first, first + _TRIALS), size), axis=0)
            fits = np.flatnonzero(free[slots].all(axis=0) & (np.diff(slots, axis=0) > 0).all(axis=0))
            if len(fits):
                pilots[b] = first + fits[0]
                free[slots[:, fits[0]]] = False
                break
            first += _TRIALS
    pilots[np.flatnonzero(counts == 1)] = np.flatnonzero(free).astype(np.uint32) | _DIRECT
    return pilots


def places(prints: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """The slot of each fingerprint among ``size`` slots; those of unknown keys are arbitrary."""
    pilot = pilots[_buckets(prints, size)]
    return np.where(pilot & _DIRECT, pilot & ~_DIRECT, _slots(prints, pilot, size)).astype(np.int64)


def index_bytes(keys: np.ndarray, lengths: np.ndarray, nulls: int, width: int) -> bytes:
    """The index of a shard, from the keys of its documents in their order and their numbers of ids.

    ``nulls`` documents without a key come before the others and have no entry in ``keys``.
    """
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    prints = fingerprints(distinct)
    pilots = perfect_hash(prints)
    slots = np.zeros(len(distinct), [("print", "<u8"), ("document", "<u4"), ("copies", "<u4")])
    place = places(prints, pilots, len(distinct))
    slots["print"][place], slots["document"][place], slots["copies"][place] = prints, first + nulls, copies
    starts = np.concatenate(([0], np.cumsum(lengths))).astype("<u8")
    head = np.array([len(lengths), len(distinct), nulls, width], "<u8")
    return b"".join(part.tobytes() for part in (head, starts, slots, pilots.astype("<u4")))


class Shard:
    """One shard, open for reading."""

    def __init__(self, folder: str, file: str):
        files, path = FileSystem.from_uri(folder)
        with files.open_input_file(f"{path}/{file}.index") as source:
            data = source.read()
        documents, self.keys, self.nulls, self.width = np.frombuffer(data, "<u8", 4).tolist()
        self.starts = np.frombuffer(data, "<u8", documents + 1, 32)
        at = 32 + self.starts.nbytes
        self.slots = np.frombuffer(data, [("print", "<u8"), ("document", "<u4"), ("copies", "<u4")], self.keys, at)
        self.pilots = np.frombuffer(data, "<u4", -1, at + self.slots.nbytes)
        self.ids = files.open_input_file(f"{path}/{file}.ids")

    def documents(self, keys: pa.Array) -> Iterator[tuple[int | None, int]]:
        """(key, number of the document) of each document stored under one of ``keys``; a key may be null."""
        if keys.null_count:
            yield from ((None, document) for document in range(self.nulls))
        known = keys.drop_null().to_numpy(zero_copy_only=False)
        if not self.keys or not len(known):
            return
        prints = fingerprints(known)
        slots = self.slots[places(prints, self.pilots, self.keys)]
        hit = slots["print"] == prints
        for key, first, copies in zip(known[hit].tolist(), slots["document"][hit].tolist(), slots["copies"][hit].tolist()):
            yield from ((key, first + copy) for copy in range(copies))

    def read(self, document: int) -> bytes:
        """The ids of a document as little-endian 32-bit numbers."""
        start, end = self.starts[document:document + 2].tolist()
        return np.frombuffer(self.ids.read_at((end - start) * self.width, start * self.width), f"<u{self.width}").astype("<u4").tobytes()


def _write_shard(folder: str, shard: int, rows: Iterator[tuple[int | None, str]], end_id: int,
                 vocabulary: str | None) -> dict | None:
    """Write the documents of one task, which come in the order of their keys; None if there are none."""
    words, end = encoder(vocabulary), np.uint32(end_id).tobytes()
    width = 2 if max(words.encoding.n_vocab, end_id + 1) <= 1 << 16 else 4
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    file = f"{shard:06d}-{uuid.uuid4().hex}"
    keys, lengths, nulls = [], [], 0
    first = next(rows, None)
    if first is None:
        return None
    with files.open_output_stream(f"{path}/{file}.ids") as out:
        while first is not None:
            key, text = first
            ids = np.frombuffer(words.encode(text) + end, "<u4").astype(f"<u{width}")
            out.write(ids.tobytes())
            lengths.append(len(ids))
            if key is None:
                nulls += 1
            else:
                keys.append(key)
            first = next(rows, None)
    with files.open_output_stream(f"{path}/{file}.index") as out:
        out.write(index_bytes(np.array(keys, np.int64), np.array(lengths, np.int64), nulls, width))
    return {"shard": shard, "file": file, "low": keys[0] if keys else None, "high": keys[-1] if keys else None,
            "nulls": nulls, "documents": len(lengths), "ids": sum(lengths)}


def write_documents(docs: DataFrame, folder: str, end_id: int, vocabulary: str | None = None) -> None:
    """Tokenise every row (doc_id, text) of ``docs`` and write it to the new ``folder``, which all tasks can reach.

    A document is its text's ids followed by ``end_id``; a null text counts as empty.
    Documents come in ascending order of ``doc_id``, those without one first; rows of one
    ``doc_id`` are documents of their own, in the order of a hash of their text, and may
    spread over several shards.  A task writes a document as soon as it is tokenised, so it
    holds no more than the numbers that go into the index.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    spread = F.xxhash64("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = ((key.as_py(), text.as_py()) for batch in batches for key, text in zip(*batch.columns))
        written = _write_shard(folder, TaskContext.get().partitionId(), documents, end_id, vocabulary)
        if written:
            yield pa.RecordBatch.from_pylist([written], schema=pa.schema(
                [("shard", pa.int32()), ("file", pa.string())] + [(name, pa.int64()) for name in ("low", "high", "nulls", "documents", "ids")]))

    ordered = rows.repartitionByRange(int(total // SHARD) + 1, "doc_id", spread).sortWithinPartitions("doc_id", spread)
    ordered.mapInArrow(run, _SHARDS).write.parquet(f"{folder}/shards")


def read_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in ``folder`` that is stored under a ``doc_id`` of ``keys``.

    ``start`` counts the ids of all documents before it, in all shards; ``ids`` holds
    little-endian 32-bit numbers.  A null key finds the documents without one, a key that
    is not there finds nothing, and a repeated key finds its documents once.  The first and
    last key of each shard go to every task: 16 bytes for each ``SHARD`` bytes of text.
    """
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/shards")
    bounds = shards.select("shard", "low", "high", "nulls").orderBy("shard").toPandas()
    number, has_nulls = bounds["shard"].to_numpy(), np.flatnonzero(bounds["nulls"] > 0)
    keyed = bounds["low"].notna().to_numpy()
    low, high = (bounds.loc[keyed, name].astype("Int64").to_numpy(np.int64) for name in ("low", "high"))
    keyed = np.flatnonzero(keyed)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(0).drop_null().to_numpy(zero_copy_only=False)
            first, last = np.searchsorted(high, known, "left"), np.searchsorted(low, known, "right")
            times = np.maximum(last - first, 0)
            at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(known, times)), pa.array(number[keyed[at]])], names=["doc_id", "shard"])
            if batch.column(0).null_count:
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(has_nulls), pa.int64()), pa.array(number[has_nulls])], names=["doc_id", "shard"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, shard = None, None
        for batch in batches:
            files = batch.column("file").to_pylist()
            changes = [i for i in range(len(files)) if i == 0 or files[i] != files[i - 1]]
            for begin, end in zip(changes, [*changes[1:], len(files)]):
                if files[begin] != name:
                    name, shard = files[begin], Shard(folder, files[begin])
                before = batch.column("before")[begin].as_py()
                found = list(shard.documents(batch.column("doc_id")[begin:end]))
                for part in (found[i:i + 1024] for i in range(0, len(found), 1024)):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([key for key, _ in part], pa.int64()),
                        pa.array([before + int(shard.starts[document]) for _, document in part], pa.int64()),
                        pa.array([shard.read(document) for _, document in part], pa.binary())], names=["doc_id", "start", "ids"])

    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().mapInArrow(route, "doc_id long, shard int")
    located = wanted.join(shards.select("shard", "file", before.alias("before")), "shard").select("doc_id", "file", "before")
    return located.repartition("file").sortWithinPartitions("file", "doc_id").mapInArrow(read, _FOUND)
