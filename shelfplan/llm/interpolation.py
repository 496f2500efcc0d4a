"""Language-model scores by deleted interpolation.

The probability of a word after another is a mix of three estimates: how often the
pair occurred among the occurrences of the first word, how often the word occurred
at all, and the same small chance for any word, seen or not.  The weights of the mix
depend on how frequent the first word is.  They are learned by expectation-
maximisation on documents held out from counting; the final counts include those.

Counts don't fit into one task, nor do all pairs of a large corpus travel cheaply row
by row.  So documents are kept in blocks, each with numbered words.  A block asks once
for each distinct word and pair in it, in sorted order, and adds what it has of them
itself; the tasks that own a range of the hashes add up and answer in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfplan.llm.words import words
from shelfplan.session import ensure_checkpoint_dir

#: Tokens in a block, about; and bytes of text for each range of hashes.
BLOCK, RANGE = 2_000_000, 32 << 20
#: What a document is used for.
SCORED, COUNTED, HELD = 0, 1, 2
#: Ratios of probabilities are kept in steps of an eighth of a doubling while weights are learned.
_STEPS, _NEVER = 8, -10_000
_END = 0  # ends each text, and stands before its first word

_BLOCKS = "block long, held boolean, ids array<long>, uses binary, sizes binary, codes binary, hashes binary"
_ASKED = "kind int, range int, block long, keys binary, counted binary, held binary"
_ANSWER = (
    "kind int, range int, block long, counted binary, learned binary, distinct_counted long, distinct_learned long, "
    "total_counted long, total_learned long"
)
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, with the bytes of equal weight together."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and for each key its place among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


class _Codes(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Builder:
    """Gathers documents until they fill a block."""

    def __init__(self, held: bool):
        self.held = held
        self.clear()

    def clear(self) -> None:
        self.known = _Codes({b"": _END})
        self.ids, self.uses, self.codes, self.tokens = [], [], [], 0

    def add(self, doc_id: int, use: int, text: str | None) -> None:
        found = words(text)
        self.ids.append(doc_id)
        self.uses.append(use)
        self.codes.append(np.array([*map(self.known.__getitem__, found), _END], np.uint32))
        self.tokens += len(found) + 1

    def row(self, block: int) -> dict:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.known), np.uint64, len(self.known))
        row = {
            "block": block, "held": self.held, "ids": self.ids, "uses": _pack(np.array(self.uses, np.uint8)),
            "sizes": _pack(np.array(list(map(len, self.codes)), np.int64)), "codes": _pack(np.concatenate(self.codes)),
            "hashes": _pack(hashes),
        }
        self.clear()
        return row


class Block:
    """The tokens of a block of documents, with the places of their words and pairs in the sorted keys."""

    def __init__(self, uses: bytes, sizes: bytes, codes: bytes, hashes: bytes):
        self.sizes = _unpack(sizes, np.int64)
        codes, hashes = _unpack(codes, np.uint32), _unpack(hashes, np.uint64)
        before = np.concatenate(([_END], codes[:-1]))  # each text ends with what stands before the next
        keys, place = _distinct(hashes)
        pair = hashes[before] * np.uint64(0x9E3779B97F4A7C15) + hashes[codes]
        pair = (pair ^ (pair >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        self.word, self.context = place[codes], place[before]
        pairs, self.pair = _distinct(pair)
        self.keys = keys, pairs
        self.use = np.repeat(_unpack(uses, np.uint8), self.sizes)

    def counts(self, use: int) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each pair occurs in the documents of one use."""
        chosen = self.use == use
        return tuple(np.bincount(place[chosen], minlength=len(keys)).astype(np.uint32)
                     for place, keys in zip((self.word, self.pair), self.keys))


@dataclass
class Totals:
    """Size of what was counted: tokens, and distinct tokens."""

    tokens: int
    distinct: int


def _level(count: np.ndarray) -> np.ndarray:
    """The frequency bucket of a context: 0 if never seen, else one more than the whole part of its binary logarithm."""
    return np.frexp(count.astype(np.float64))[1]


def _estimates(block: Block, word: np.ndarray, pair: np.ndarray, totals: Totals) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the bucket of its context, and the estimates from its pair and from itself."""
    context = word[block.context].astype(np.float64)
    return _level(context), pair[block.pair] / np.maximum(context, 1), word[block.word] / max(totals.tokens, 1)


def learn_weights(rows: Iterable[tuple[int, int, int, int]], turns: int = 60) -> np.ndarray:
    """Weights (pair, word, any) by bucket, from (bucket, pair, word, count).

    ``pair`` and ``word`` are the estimates relative to the chance of any word, as
    logarithms in steps of ``_STEPS`` to a doubling, or ``_NEVER`` for zero.  A bucket
    with few held-out tokens stays near the weights of all.
    """
    data = np.array(list(rows), np.int64).reshape(-1, 4)
    ratios = np.where(data[:, 1:3] == _NEVER, 0.0, np.exp2(data[:, 1:3] / _STEPS))
    ratios = np.column_stack((ratios, np.ones(len(data))))
    everything = np.full(3, 1 / 3)
    weights = np.full((65, 3), 1 / 3)
    for _ in range(turns):
        share = ratios * everything
        share *= (data[:, 3] / share.sum(axis=1))[:, None]
        everything = (share.sum(axis=0) + 1) / (data[:, 3].sum() + 3)
    for _ in range(turns):
        share = ratios * weights[data[:, 0]]
        share *= (data[:, 3] / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(data[:, 0], share[:, i], 65) for i in range(3)], axis=1) + 10 * everything
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0, 0] = 0  # nothing follows a word that was never seen
    return weights / weights.sum(axis=1, keepdims=True)


def _to_blocks(docs: DataFrame) -> DataFrame:
    types = {"block": pa.int64(), "held": pa.bool_(), "ids": pa.list_(pa.int64())}
    names = ["block", "held", "ids", "uses", "sizes", "codes", "hashes"]
    schema = pa.schema([(name, types.get(name, pa.binary())) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        builders = {False: _Builder(False), True: _Builder(True)}
        for batch in batches:
            for doc_id, use, text in zip(*batch.columns):
                builder = builders[use.as_py() == HELD]
                builder.add(doc_id.as_py(), use.as_py(), text.as_py())
                if builder.tokens >= BLOCK:
                    yield pa.RecordBatch.from_pylist([builder.row(number)], schema=schema)
                    number += 1
        for builder in builders.values():
            if builder.ids:
                yield pa.RecordBatch.from_pylist([builder.row(number)], schema=schema)
                number += 1

    return docs.mapInArrow(run, _BLOCKS)


def _ask(blocks: DataFrame, ranges: int) -> DataFrame:
    """Each block's distinct words (kind 0) and pairs (kind 1), by range of their hashes."""
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("kind", pa.int32()), ("range", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()),
                            ("counted", pa.binary()), ("held", pa.binary())])
        for batch in batches:
            for number, *parts in zip(*batch.columns):
                block = Block(*(part.as_py() for part in parts))
                for kind, (keys, counted, held) in enumerate(zip(block.keys, block.counts(COUNTED), block.counts(HELD))):
                    ends = np.concatenate(([0], np.searchsorted(keys, limits), [len(keys)]))
                    yield pa.RecordBatch.from_pylist([
                        {"kind": kind, "range": i, "block": number.as_py(), "keys": _pack(np.diff(keys[a:b], prepend=np.uint64(0))),
                         "counted": _pack(counted[a:b]), "held": _pack(held[a:b])}
                        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b], schema=schema)

    return blocks.select("block", "uses", "sizes", "codes", "hashes").mapInArrow(run, _ASKED)


def _answer(table: pa.Table) -> pa.Table:
    """The counts over all blocks for one range of hashes, in the order in which each block asked."""
    keys = [np.cumsum(_unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
    distinct, place = _distinct(np.concatenate(keys))
    counted, held = (
        np.bincount(place, np.concatenate([_unpack(c.as_py(), np.uint32) for c in table[name]]), len(distinct)).astype(np.int64)
        for name in ("counted", "held"))
    learned = counted + held
    ends = np.cumsum([len(k) for k in keys])[:-1]
    totals = [np.count_nonzero(counted), np.count_nonzero(learned), counted.sum(), learned.sum()]
    out = {name: table[name] for name in ("kind", "range", "block")}
    for name, values in (("counted", counted), ("learned", learned)):
        out[name] = pa.array([_pack(part) for part in np.split(values[place], ends)], pa.binary())
    for name, value in zip(("distinct_counted", "distinct_learned", "total_counted", "total_learned"), totals):
        out[name] = pa.array([int(value)] + [0] * (len(keys) - 1), pa.int64())  # once for each range
    return pa.table(out)


def _with_counts(blocks: DataFrame, answers: DataFrame, column: str) -> DataFrame:
    answer = F.sort_array(F.collect_list(F.struct("kind", "range", F.col(column).alias("counts"))))
    answers = answers.groupBy("block").agg(answer.alias("all")).select(
        "block", F.filter("all", lambda x: x.kind == 0).counts.alias("words"), F.filter("all", lambda x: x.kind == 1).counts.alias("pairs"))
    return blocks.join(answers, "block").select("ids", "uses", "sizes", "codes", "hashes", "words", "pairs")


def _read(row: tuple) -> tuple[np.ndarray, Block, np.ndarray, np.ndarray]:
    ids, uses, sizes, codes, hashes, words_, pairs = row
    word, pair = (np.concatenate([_unpack(part, np.int64) for part in found.as_py()]) for found in (words_, pairs))
    return ids.values, Block(*(part.as_py() for part in (uses, sizes, codes, hashes))), word, pair


def _held_out(found: DataFrame, totals: Totals) -> DataFrame:
    """(bucket, pair, word, count) of the held-out tokens, for ``learn_weights``."""

    def steps(estimate: np.ndarray) -> np.ndarray:
        ratio = np.log2(np.maximum(estimate, 1e-300) * (totals.distinct + 1))
        return np.where(estimate > 0, np.rint(_STEPS * ratio), _NEVER).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                _, block, word, pair = _read(row)
                level, by_pair, by_word = _estimates(block, word, pair, totals)
                rows, counts = np.unique(np.column_stack((level, steps(by_pair), steps(by_word))), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int64)) for c in rows.T), pa.array(counts)],
                                                 names=["level", "pair", "word", "n"])

    return found.mapInArrow(run, "level long, pair long, word long, n long").groupBy("level", "pair", "word").agg(F.sum("n"))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Counts come from the rows where ``learn`` is true.  Tokens are the words and one
    end of each text; a null text is empty.  ``base_score`` is the base-10 logarithm
    of the text's probability by counts of single tokens, each raised by a half;
    ``score`` is that of the interpolated model.  ``n_known`` tokens occurred in
    learning, which had ``train_tokens`` in all.  With nothing to learn from, all
    tokens are equally likely.  Only doc_id and text are read beside ``learn``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    held = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(10)) == 0
    use = F.when(learn, F.when(held, HELD).otherwise(COUNTED)).otherwise(SCORED)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), use.alias("use"), "text")
    ranges = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE + 1
    blocks = _to_blocks(rows).checkpoint()
    answers = _ask(blocks, int(ranges)).groupBy("kind", "range").applyInArrow(_answer, _ANSWER).checkpoint()
    sums = answers.where("kind = 0").agg(*[
        F.coalesce(F.sum(name), F.lit(0)) for name in ("total_counted", "distinct_counted", "total_learned", "distinct_learned")]).first()
    counted, learned = Totals(*sums[:2]), Totals(*sums[2:])
    weights = learn_weights(_held_out(_with_counts(blocks.where("held"), answers, "counted"), counted).collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                ids, block, word, pair = _read(row)
                level, by_pair, by_word = _estimates(block, word, pair, learned)
                mixed = weights[level, 0] * by_pair + weights[level, 1] * by_word + weights[level, 2] / (learned.distinct + 1)
                count = word[block.word]
                base = (count + 0.5) / (learned.tokens + 0.5 * (learned.distinct + 1))
                starts = np.cumsum(block.sizes) - block.sizes
                sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), np.log10(base), np.log10(mixed))]
                yield pa.RecordBatch.from_arrays([ids, pa.array(block.sizes), *map(pa.array, sums)],
                                                 names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = _with_counts(blocks, answers, "learned").mapInArrow(run, _SCORES)
    return scored.withColumn("train_tokens", F.lit(learned.tokens).cast("long"))
