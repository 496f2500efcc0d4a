"""Language model, mixing, packing and web archives. All rows are made up for the tests."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfplan.llm import interpolation, mixing, packing, queries, warc
from shelfplan.llm import tokens as tokens_of

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \t\n", "One", "A  b\n\n c ", "é\xa0x <|endoftext|> it's", "q" * 70_000, "w " * 5_000]


def documents(spark, count=400):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{int(n)}" for n in rng.zipf(1.5, int(rng.integers(1, 60))) % 500) for _ in range(count)] + ODD
    rows = [(i, t, "en", None if i % 11 == 0 else "big" if i % 3 else f"s{i % 5}", len(t or "")) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, DOCS)


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_base_scores_are_exact_and_the_mix_predicts_better(spark):
    rows, docs = documents(spark)
    found = {r.doc_id: r for r in interpolation.score_texts(docs.withColumn("block", F.lit("x")), F.col("doc_id") % 4 != 0).collect()}
    counts = Counter(w for i, t, *_ in rows if i % 4 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, text, *_ in rows:
        words = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        got = found[i]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(got.base_score, base, rel_tol=1e-9) and got.score < 0
    assert sum(r.score for i, r in found.items() if i % 4 == 0) > sum(r.base_score for i, r in found.items() if i % 4 == 0)


def test_language_model_without_rows_or_learning(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert interpolation.score_texts(none, F.lit(True)).count() == 0
    rows = interpolation.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).collect()
    assert rows[0].train_tokens == 0 and rows[0].n_known == 0 and math.isfinite(rows[0].score)


def test_weights_prefer_what_predicts():
    weights = interpolation.learn_weights([(3, 80, 8, 1000), (1, interpolation._NEVER, 8, 1000)])
    assert weights[3, 0] > 0.9 and weights[1, 0] < 0.1 and np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0


def plain_targets(sizes, weights, budget, repeats):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = budget * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > repeats * sizes[s]}
        for s in full or open_:
            target[s] = repeats * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_ -= full or open_
    return target


def test_mix_meets_targets_and_repeats_itself(spark):
    rows, docs = documents(spark)
    mix = mixing.mix_sources(docs, (5, 2, 1), 1.5, 2)
    got = [tuple(r) for r in mix.select("doc_id", "copy", "size", "source", "target", "taken", "finish").collect()]
    assert [r[6] for r in got] == sorted(r[6] for r in got) and len(got) == 2 * len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, _, source, _ in rows:
        sizes[source] += len(tokens(text)) - 1
    want = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    for _, _, size, source, target, words, _ in got:
        assert math.isclose(target, want[source]) and 0 <= words <= size
        taken[source] += words
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert got == [tuple(r) for r in mixing.mix_sources(docs.repartition(7), (5, 2, 1), 1.5, 2).select(
        "doc_id", "copy", "size", "source", "target", "taken", "finish").collect()]
    texts = mixing.mixed_documents(docs, (5, 2, 1), 1.5, 2)
    assert texts.columns == docs.columns
    found, words = {i: t for i, t, *_ in rows}, defaultdict(int)
    for r in texts.collect():
        assert found[r.doc_id].startswith(r.text)
        words[r.source] += len(tokens(r.text)) - 1
    assert words == {s: n for s, n in taken.items() if n}
    assert mixing.mix_sources(docs.limit(0), (1,)).count() == 0 and mixing.mixed_documents(docs.where("text = ''"), (1,)).count() == 0


def test_mix_takes_rows_without_an_id_and_repeated_ones_once_each(spark):
    rows = [(None, f"n{i} a b", "en", "x", 6) for i in range(9)] + [(7, "same c d", "en", "x", 8)] * 5 + [(7, "other e", "en", "x", 7), (8, "f", "en", "y", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    for repeats in (1, 2):
        found = mixing.mixed_documents(docs, (1,), repeats, repeats).collect()
        assert Counter(map(tuple, found)) == Counter(rows * repeats)


def test_mix_keeps_columns_named_like_its_own(spark):
    names = ["row_id", "size", "target", "taken", "finish", "copy", "source_size", "doc", "s", "range", "place", "content"]
    rows = [(i, f"t{i} a b", "x" if i % 3 else None, *[f"{name}{i}" for name in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    found = mixing.mixed_documents(docs, (1,), 1, 1)
    assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == sorted(rows)
    assert mixing.mix_sources(docs, (1,), 1, 1).where("taken = size and size = 3").count() == 12


def test_mix_is_one_order_by_finish_time_cut_where_the_budget_ends(spark):
    rows, docs = documents(spark)
    docs = docs.unionByName(spark.createDataFrame([(1000, "a b c d", "en", "even", 7), (1001, " ", "en", "blank", 1)], DOCS))
    mix = mixing.mix_sources(docs, (5, 2, 1), 1.5, 2)
    total = sum(int(t) for t in {r.source: r.target for r in mix.select("source", "target").distinct().collect()}.values())
    got = [r for r in mix.collect() if r.size]
    assert sum(r.taken for r in got) == total
    assert all(r.taken == r.size for r in got if r.finish <= 1)
    late = [r for r in got if r.finish > 1 and r.taken]
    assert len(late) == len({r.source for r in late}) and all(r.taken < r.size for r in late)
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(slice" in plan and "Python" not in plan and "Arrow" not in plan


def test_mix_cuts_a_document_in_the_middle(spark):
    rows = [(1, "a b", "en", "x", 3), (2, "c d", "en", "y", 3)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS), (1,), 0.5, 1)
    assert [(r.source, r.taken) for r in mix.collect()] == [("x", 1), ("y", 1)]


def test_source_mix_has_a_row_for_each_row_of_the_table(spark, scratch_dir):
    rows = [(None, "a b", "en", "x", 3), (None, "c d", "en", "x", 3)] + [(7, "e f", "en", "x", 3)] * 3
    spark.createDataFrame(rows, DOCS).write.parquet(scratch_dir + "/documents.parquet")
    found = queries.source_mix(spark, scratch_dir).collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r.size for r in found)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer):
    encoder = tokens_of.encoder()
    for text in [t or "" for t in ODD] + ["a\nb", "\n a", "a \nb", " a", "a ", "x　y z", "日本 語\x00 \x85z", "a\r\n\tb 1,2!!\n", "\n\n  a \n\n b\u2028\x1c c  <|endoftext|>  x<|endoftext|>\n"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_rebuild_every_document(spark, tokenizer):
    rows, docs = documents(spark)
    pieces = packing.pack_documents(docs.withColumn("length", F.lit("x")), 64, 2).orderBy("doc_id", "piece").collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pieces:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r.ids for r in by_doc[i]), "<u4").tolist() == ids
        assert [r.start for r in by_doc[i]] == np.cumsum([0] + [r.length for r in by_doc[i]])[:-1].tolist()
        assert all(r.length == 64 for r in by_doc[i][1:])
    for parts in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(by_sequence) <= 1.02 * sum(r.length for r in pieces) / 64 + 1
    assert packing.pack_documents(docs.limit(0), 64, 2).count() == 0


def test_local_search_empties_bins():
    sizes, start = np.array([5, 2, 2, 5, 8, 8]), np.array([0, 0, 0, 1, 2, 3])
    assert sorted(np.bincount(packing.improve(sizes, start, 10), sizes)) in ([0, 10, 10, 10], [10, 10, 10])
    rng = np.random.default_rng(4)
    for _ in range(30):
        sizes = rng.integers(1, 101, 80)
        before = packing.best_fit(sizes, 100)
        after = packing.improve(sizes, before, 100)
        assert np.bincount(after, sizes).max() <= 100 and len(set(after.tolist())) <= len(set(before.tolist()))


def test_archives_round_trip(spark, scratch_dir):
    pages = [(5, "http://a.b/c d", "same"), (3, "u", "same"), (9, None, "é" * 40_000), (9, None, "é" * 40_000), (1, "u\r\nX: y", None),
             (2, "", ""), (4, "w", "WARC/1.1\r\n\r\n0\r\n\r\n"), (None, "n", "lone")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    warc.write_archives(table, scratch_dir + "/all", "2024-01-01T00:00:00Z", segment=5000)
    assert warc.read_records(spark, scratch_dir + "/all").where("kind = 'continuation'").count() > 20
    found = warc.read_payloads(spark, scratch_dir + "/all").collect()
    assert len(found) == len(pages) and all(r.complete for r in found)
    stored = {r.record_id: bytes(r.payload) for r in found if r.kind == "response"}
    told = Counter((r.record_id.split(":")[2], stored[r.refers_to or r.record_id], r.digest, r.payload_bytes, r.kind) for r in found)
    payloads = [("none" if page_id is None else str(page_id), (html or "").encode()) for page_id, _, html in pages]
    assert told == Counter((page_id, payload, warc.payload_digest(payload), len(payload), "revisit" if page_id in ("5", "2") else "response")
                           for page_id, payload in payloads)
    warc.write_archives(table, scratch_dir + "/some", "2024-01-01T00:00:00Z", least_revisit=5)
    assert warc.read_payloads(spark, scratch_dir + "/some").where("kind = 'revisit'").count() == 0
    warc.write_archives(table.limit(0), scratch_dir + "/none", "2024-01-01T00:00:00Z")
    assert warc.read_payloads(spark, scratch_dir + "/none").count() == 0


def test_archived_pages_equal_a_plain_computation(spark, scratch_dir):
    rng = np.random.default_rng(5)
    html = [None, "", "short", "é" * 30_000, "x" * 50_000, "y" * 16_384]
    pages = [(int(i), f"u{int(u)}", html[int(h)]) for i, u, h in zip(rng.integers(0, 25, 60), rng.integers(0, 3, 60), rng.integers(0, 6, 60))]
    pages += [(None, "u", "x" * 50_000), (None, "v", "x" * 50_000), (None, "u", "z" * 40_000), (None, "u", "w" * 40_000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(scratch_dir + "/pages.parquet")
    smallest = {}
    for page_id, _, text in pages:
        if page_id is not None:
            smallest[text or ""] = min(page_id, smallest.get(text or "", page_id))
    want = Counter()
    for page_id, _, text in pages:
        first, payload = smallest.get(text or ""), (text or "").encode()
        again = first is not None and first != page_id
        want[page_id, len(payload), warc.payload_digest(payload), "revisit" if again else "response", first if again else None, True] += 1
    assert Counter(map(tuple, queries.archived_pages(spark, scratch_dir).collect())) == want


def test_broken_framing_and_missing_segments_are_told(spark, scratch_dir):
    data = b"".join(record + b"\r\n\r\n" for record in list(warc.page_records("<urn:page:1>", "u", b"x" * 9000, None, "d", 4000))[:-1])
    with open(scratch_dir + "/cut.warc", "wb") as file:
        file.write(data)
    assert [r.complete for r in warc.read_payloads(spark, scratch_dir).collect()] == [False]
    assert warc.unchunked(b"5\r\nabc") is None and warc.unchunked(b"zz\r\n") is None and warc.unchunked(b"") is None
    assert warc.unchunked(warc.chunked(b"abc" * 999, 100)) == b"abc" * 999


def test_pipeline_keeps_columns_and_clean_documents(spark, data_dirs):
    import corpus_pipeline

    docs = spark.read.parquet(data_dirs["sf0.001"] + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs_out = stage(spark, docs, data_dirs["sf0.001"])
        assert docs_out.columns == docs.columns, name
        assert 0 < docs_out.select("doc_id").distinct().count() <= docs.count()
    assert corpus_pipeline.run(spark, data_dirs["sf0.001"]).where("length > 1024").count() == 0
