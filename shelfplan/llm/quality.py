"""Document quality by gradient-boosted trees over statistics of the whole text.

The trees are grown on histograms: each statistic is cut into at most 64 bins once,
and a split is the bin edge with the best gain over summed gradients.  A fitted
model is a few flat arrays, which a task walks for all documents of a batch at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = [
    "characters", "words", "word_length", "longest_word", "upper", "digits", "punctuation", "symbols", "bars",
    "exclamations", "other_bytes", "distinct_words", "top_word", "repeats_next", "lines", "line_length",
    "distinct_lines", "symbol_words", "no_letter_words",
]
_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b".,;:'\"?-()")),
    np.isin(_BYTES, list(b"#$%&*+<=>@[\\]^_`{}~/")),
    _BYTES == ord("|"),
    _BYTES == ord("!"),
    _BYTES >= 128,
]).astype(float)


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; zeros for a null or empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [float(len(data))] + [0.0] * (len(STATISTICS) - 1)
    size = len(data)
    counts = np.zeros(256)
    for at in range(0, size, 1 << 20):
        counts += np.bincount(np.frombuffer(data, np.uint8, min(1 << 20, size - at), at), minlength=256)
    lines = [line for line in data.split(b"\n") if line]
    seen = Counter(words)
    ends = sum(word[-1] in b"!#$%&*|" for word in words)
    return [
        float(size), float(len(words)), size / len(words), float(max(map(len, words))), *(_CLASSES @ counts / size),
        len(seen) / len(words), max(seen.values()) / len(words),
        sum(a == b for a, b in zip(words, words[1:])) / len(words), float(len(lines)), size / max(len(lines), 1),
        len(set(lines)) / max(len(lines), 1), ends / len(words),
        sum(n for word, n in seen.items() if not word.isalpha() and len(word) == 1) / len(words),
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth: ``feature`` and ``cut`` by tree and inner node, ``value`` by tree and leaf."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, inner, rows = np.full(len(x), self.base), self.feature.shape[1], np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, smooth: float = 5.0) -> Trees:
    """Trees that predict the 0/1 labels ``y``; with no rows, or one label only, a constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if len(np.unique(y)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 64)[1:-1])) for f in range(width)]
    bins = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(width)], axis=1)  # bin b: x <= edges[b]
    flat = (bins + 64 * np.arange(width)).astype(np.int64)
    total, grown = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * (64 * width) + flat).ravel()
            sums = [
                np.bincount(cell, np.repeat(v, width), count * 64 * width).reshape(count, width, 64).cumsum(axis=2)
                for v in (gradient, weight)
            ]
            (g, h), (all_g, all_h) = sums, (s[:, :1, -1:] for s in sums)
            gain = g ** 2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g ** 2 / (all_h + smooth)
            for k in range(count):
                f, b = divmod(int(gain[k].argmax()), 64)
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    feature[first + k], cut[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smooth)
        total += value[leaf]
        grown.append((feature, cut, value))
    return Trees(base, *(np.stack(part) for part in zip(*grown)))


def _with_python(rows: DataFrame, schema: str, names: list[str], make) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(1)]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(make(x))], names=names)

    return rows.mapInArrow(run, schema)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Fit trees to the ``quality`` marks (0 or 1) of ``labels`` for texts of ``docs``.

    At most ``sample`` marked documents are used, those with the smallest hash of
    ``doc_id``; this bounds what reaches the driver to their statistics.  Marks
    other than 0 and 1, and marks without a document, are ignored; a document
    marked twice counts twice.
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality"))
    marked = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    found = _with_python(rows, "quality double, x array<double>", ["quality", "x"], list).toPandas()
    x = np.array(found["x"].tolist(), float).reshape(-1, len(STATISTICS))
    order = np.lexsort((*x.T, found["quality"]))  # sums in the same order each time
    return fit(x[order], found["quality"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability that the text is good, from 0 to 1.

    Null and empty texts have the statistics 0 and are scored by them.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _with_python(rows, "doc_id long, score double", ["doc_id", "score"], model.score)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, learning from all marks.

    Each row is judged by its own text, so repeated and null ids make no difference.
    """
    model = learn_quality(docs, labels)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(at)]).reshape(-1, len(STATISTICS))
            yield batch.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(run, docs.schema)
