"""Phrases whose words stand together more often than chance has it.

A phrase can't be frequent unless all shorter phrases in it are.  So one pass over the texts
counts their words, and one more for each length from two to five counts the phrases whose
parts, one word shorter, are frequent.  Each phrase is counted once, in the pass of its length.

Frequent words are numbered, and passes count phrases as rows of these numbers, so counts are
exact.  Which phrases of the length before are frequent is looked up by hash in a bitmap of
fixed size; a chance hit there only has a phrase counted that turns out to be rare.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 5
NO_LANGUAGE = "und"
_BITS, _RANGE = 28, 16  # size of the bitmap, and of the ranges that are summed apart
_BREAK = b"\xff"  # never part of a UTF-8 text
_BREAKS = b".,;:!?\n\v\f\r"
_TRANSLATE = bytes.maketrans(string.ascii_uppercase.encode() + _BREAKS, string.ascii_lowercase.encode() + _BREAK * len(_BREAKS))
_KNOWN_WORDS = 500_000
_PART = 1 << 19
_WAITING = 4 << 20


def tokens(text: str) -> list[bytes]:
    """The words of ``text`` with A-Z lower-cased, and a break after each piece."""
    found = text.encode("utf-8", "surrogatepass").translate(_TRANSLATE).replace(_BREAK, b" \xff ").split()
    found.append(_BREAK)
    return found


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, f): how often each word occurs; the empty word stands for all words of its language."""
    def rows(sums: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in sums.items():
            del counts[_BREAK]
            counts[b""] = counts.total()
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), words, pa.array(list(counts.values()), pa.int64())], names=["lang", "word", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(*batch.columns):
                sums[lang.as_py()].update(tokens(text.as_py()))
                if sum(map(len, sums.values())) >= _KNOWN_WORDS:
                    yield from rows(sums)
                    sums.clear()
        yield from rows(sums)

    return docs.mapInArrow(count, "lang string, word string, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def _numbered(batches: Iterator[pa.RecordBatch], vocabulary: pa.Table) -> Iterator[np.ndarray]:
    """The tokens of some texts at a time as numbers of ``vocabulary``, from 1; 0 for rare words and breaks."""
    numbers = defaultdict(dict)
    for number, (lang, word) in enumerate(zip(*[column.to_pylist() for column in vocabulary.columns]), 1):
        numbers[lang][word.encode()] = number
    found, size = [], 0
    for batch in batches:
        for lang, text in zip(*batch.columns):
            known, words = numbers[lang.as_py()], tokens(text.as_py())
            found.append(np.fromiter((known.get(word, 0) for word in words), np.uint32, len(words)))
            size += len(words)
            if size >= _PART:
                yield np.concatenate(found)
                found, size = [], 0
    if found:
        yield np.concatenate(found)


def _next(values: np.ndarray, step: int = 1) -> np.ndarray:
    """The value ``step`` tokens later, 0 at the end."""
    return np.append(values[step:], np.zeros(min(step, len(values)), values.dtype))


def _hashed(code: np.ndarray | np.uint64, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase from that of the phrase without its last word."""
    return (code ^ (code >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + (word + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)


def _place(code: np.ndarray) -> np.ndarray:
    return ((code ^ (code << np.uint64(31))) >> np.uint64(64 - _BITS)).astype(np.int64)


def _candidates(words: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """The phrases, one word longer than those of the last of ``tables``, whose parts may all be frequent.

    ``tables`` holds a bitmap of frequent phrases for each length from two words on.
    """
    often, code = words != 0, _hashed(np.uint64(0), words)
    for length, table in enumerate(tables, 2):
        code = _hashed(code, _next(words, length - 1))
        at = _place(code)
        often = often & _next(often) & ((table[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)
    return words[np.flatnonzero(often & _next(often))[:, None] + np.arange(len(tables) + 2)]


def _summed(phrases: np.ndarray, counts: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``phrases`` and the sums of their ``counts``."""
    code = phrases[:, 0].astype(np.uint64)
    for column in range(1, phrases.shape[1]):
        if column > 1:
            code = np.unique(code, return_inverse=True)[1].astype(np.uint64)
        code = (code << np.uint64(32)) | phrases[:, column]
    _, first, group = np.unique(code, return_index=True, return_inverse=True)
    sums = np.zeros(len(first), np.int64)
    np.add.at(sums, group, counts)
    return phrases[first], sums


def _places(phrases: np.ndarray) -> np.ndarray:
    return _place(reduce(_hashed, phrases.T, np.uint64(0)))


def sent_counts(docs: DataFrame, vocabulary: pa.Table, tables: list[bytes]) -> DataFrame:
    """(part, phrases, counts): what each task counts of the phrases one word longer than those of the last of ``tables``.

    A row holds the phrases of one range of the bitmap, as numbers of ``vocabulary``.  A task
    sends a phrase once for some million candidates, not once for every text.
    """
    def ranges(phrases: np.ndarray) -> pa.RecordBatch:
        phrases, counts = _summed(phrases, 1)
        part = _places(phrases) >> _RANGE
        order = np.argsort(part, kind="stable")
        phrases, counts = phrases[order], counts[order].astype("<u4")
        number, first = np.unique(part[order], return_index=True)
        ends = list(zip(first.tolist(), [*first[1:].tolist(), len(phrases)]))
        return pa.RecordBatch.from_arrays(
            [pa.array(number.astype(np.int32)), *[pa.array([a[i:j].tobytes() for i, j in ends], pa.binary()) for a in (phrases, counts)]],
            names=["part", "phrases", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.frombuffer(zlib.decompress(table), np.uint8) for table in tables]
        waiting, size = [], 0
        for words in _numbered(batches, vocabulary):
            waiting.append(_candidates(words, known))
            size += len(waiting[-1])
            if size >= _WAITING:
                yield ranges(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield ranges(np.concatenate(waiting))

    return docs.mapInArrow(count, "part int, phrases binary, counts binary")


def _frequent(docs: DataFrame, least: int, vocabulary: pa.Table, tables: list[bytes]) -> DataFrame:
    """(part, bits, phrases, counts): the phrases that occur ``least`` times, and their range of the bitmap."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)))
        for part, group in groupby(rows, key=lambda row: row[0]):
            phrases, counts = zip(*[(found.as_py(), n.as_py()) for _, found, n in group])
            phrases, sums = _summed(
                np.frombuffer(b"".join(phrases), np.uint32).reshape(-1, len(tables) + 2), np.frombuffer(b"".join(counts), "<u4"))
            phrases, sums = phrases[sums >= least], sums[sums >= least]
            if len(sums):
                bits = np.zeros(1 << _RANGE, bool)
                bits[_places(phrases) & ((1 << _RANGE) - 1)] = True
                packed = zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), *[pa.array([b], pa.binary()) for b in (packed, phrases.tobytes(), sums.tobytes())]],
                    names=["part", "bits", "phrases", "counts"])

    counted = sent_counts(docs, vocabulary, tables).repartition("part").sortWithinPartitions("part")
    return counted.mapInArrow(add, "part int, bits binary, phrases binary, counts binary")


def _bitmap(frequent: DataFrame) -> bytes:
    """The ranges of the bitmap in one: 32 MB, whatever the number of texts, and much less compressed."""
    bitmap = np.zeros((1 << (_BITS - _RANGE), 1 << (_RANGE - 3)), np.uint8)
    for part, bits in frequent.select("part", "bits").collect():  # at most 4096 rows of 8 KB
        bitmap[part] = np.frombuffer(zlib.decompress(bits), np.uint8)
    return zlib.compress(bitmap.tobytes(), 1)


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, words, f): how often each phrase of one to five words occurs, if at least ``least`` times.

    The phrase without words counts all words of its language, however few.
    """
    words = word_counts(docs).where((F.col("word") == "") | (F.col("f") >= least)).checkpoint()
    vocabulary = words.where("word != ''").select("lang", "word").toArrow()
    tables, found = [], []
    for length in range(2, LONGEST + 1):
        found.append(_frequent(docs, least, vocabulary, tables).checkpoint())
        if length < LONGEST:
            tables.append(_bitmap(found[-1]))

    def spelt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, names = [column.combine_chunks() for column in vocabulary.columns]
        for batch in batches:
            for phrases, counts in zip(*batch.columns):
                counts = np.frombuffer(counts.as_py(), np.int64)
                numbers = np.frombuffer(phrases.as_py(), np.uint32).reshape(len(counts), -1) - 1
                ends = np.arange(len(counts) + 1, dtype=np.int32) * numbers.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(numbers[:, 0])), pa.ListArray.from_arrays(pa.array(ends), names.take(pa.array(numbers.ravel()))), pa.array(counts)],
                    names=["lang", "words", "f"])

    phrases = reduce(DataFrame.union, found).select("phrases", "counts").mapInArrow(spelt, "lang string, words array<string>, f long")
    return words.select("lang", F.when(F.col("word") == "", F.array().cast("array<string>")).otherwise(F.array("word")).alias("words"), "f").union(phrases)


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(18,0)")


def collocations(docs: DataFrame, least: int, top: int) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language, the most strongly bound first.

    A phrase has two to five words within one piece of text and occurs a >= ``least``
    times.  Of the ways to cut it in two, the one counts that explains it best: the lowest
    score = floor(1000 a n / (l r)), with l and r the counts of the two parts and n that of
    all words; ties go to the shorter first part.  A phrase that occurs only inside one
    longer phrase is left out.  Null texts are empty, and a null ``lang`` is ``und``.
    Repeated rows count each time.
    """
    rows = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = phrase_counts(rows, least).checkpoint()
    parts = counted.where("size(words) > 0")
    found = parts.where("size(words) > 1").withColumnRenamed("f", "a")
    inner = [F.slice("words", start, length) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    inside = found.select("lang", F.explode(F.filter(F.array(*inner), lambda w: F.size(w) >= 2)).alias("part"), "words", "a").where(
        "size(part) < size(words)").groupBy("lang", F.col("part").alias("words")).agg(F.max("a").alias("longer"))
    kept = found.join(inside, ["lang", "words"], "left").where("longer is null or longer < a").drop("longer")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    left = parts.select("lang", F.col("words").alias("left"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("words").alias("right"), F.col("f").alias("r"))
    total = counted.where("size(words) = 0").select("lang", F.col("f").alias("n"))
    score = F.call_function("div", _exact("a") * _exact("n") * F.lit(1000).cast("decimal(4,0)"), _exact("l") * _exact("r"))
    scored = (
        cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
        .join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(total, "lang")
        .groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
