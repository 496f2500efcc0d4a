"""Phrases, the trie of conversations, and token files against plain versions. All rows are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfplan.llm import phrases, prefix_trie, queries, token_files
from shelfplan.session import ensure_checkpoint_dir

TEXTS = [None, "", " \t\n", "a", "A  b\t c. a b c\n\na b", "é\xa0x <|endoftext|> it's", "q" * 70_000, "a b " * 5_000, "...", "a\x00b a\x00b ¿x;y"]


def plain_phrases(rows, least, top):
    words, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    rows = []
    for lang, found in counts.items():
        scored, n = [], words[lang]
        often = {p: a for p, a in found.items() if a >= least}
        inside = {(p[i:j], a) for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        for phrase, a in often.items():
            if len(phrase) > 1 and (phrase, a) not in inside:
                score, _, l, r = min((1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                     for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_phrases_equal_plain_counts(spark):
    ensure_checkpoint_dir(spark)
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(n)}" + (". " if n == 3 else "") for n in rng.zipf(1.6, int(rng.integers(1, 80))) % 40) for _ in range(500)]
    rows = [(None if i % 7 == 0 else "und" if i % 5 == 0 else "en", t) for i, t in enumerate(texts + TEXTS + ["New York Stock Exchange now"] * 9)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, words string")
    for least, top in ((4, 50), (9, 2000)):
        assert sorted(map(tuple, phrases.collocations(docs, least, top).collect())) == plain_phrases(rows, least, top)
    assert phrases.collocations(docs.limit(0), 4, 50).count() == 0


def test_a_task_sends_each_phrase_once(spark):
    text = " ".join(f"w{i}" for i in range(1000))
    docs = spark.range(0, 2000, numPartitions=1).select(F.lit("en").alias("lang"), F.lit(text).alias("text"))
    vocabulary = pa.table({"lang": ["en"] * 1000, "word": [f"w{i}" for i in range(1000)]})
    sent = phrases.sent_counts(docs, vocabulary, []).select(F.octet_length("counts") / 4).collect()
    assert sum(n for n, in sent) == 999
    assert phrases.word_counts(docs).count() == 1001


def test_frequent_phrases_need_no_sixty_four_bits(spark):
    ensure_checkpoint_dir(spark)
    counted = spark.createDataFrame([(10**13, 10**13, 10**12 + 1, 10**12 + 3)], "a long, n long, l long, r long")
    exact = F.call_function("div", phrases._exact("a") * phrases._exact("n") * F.lit(1000).cast("decimal(4,0)"), phrases._exact("l") * phrases._exact("r"))
    assert counted.select(exact).first()[0] == 10**29 // ((10**12 + 1) * (10**12 + 3))


def plain_trie(conversations):
    nodes = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    children = Counter(p[:-1] for p in nodes if p)
    leaves, saved = Counter(), Counter()
    for path, convs in nodes.items():
        words = len(re.findall("[^ \t-\r]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * words
    ends = defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
    return sorted((min(convs), len(p), min(nodes[p[:-1]]) if p else -1, len(convs), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, convs in nodes.items())


@pytest.mark.parametrize("container", [1, 40, 1 << 17])
def test_trie_equals_a_plain_one_whatever_bursts(spark, container):
    rng = np.random.default_rng(3)
    found = {}
    for conv in range(-3, 300):
        turns = [(["user", "assistant", ""][i % 3], "w " * int(n)) for i, n in enumerate(rng.zipf(1.7, int(rng.integers(0, 9))) % 4)]
        found[conv] = [("system", "Be kind.")] * 11 + turns if conv % 3 == 0 else turns
    rows = [(conv, None if i == 0 else i, role or None, text or None, "x") for conv, turns in found.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(conv,) for conv in found] * 2, "conv_id long")
    got = [tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_trie(turns.repartition(5), ids, container).collect()]
    assert sorted(got) == plain_trie(found)


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    root = prefix_trie.prefix_trie(turns, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(7, 0, None, 1, 0, 1, 0)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 1000, 20_011])
def test_perfect_hash_has_a_slot_for_each_key(size):
    keys = np.unique(np.random.default_rng(size).integers(-2**63, 2**63, size)) if size % 2 else np.arange(size)
    prints = token_files.fingerprints(keys)
    pilots = token_files.perfect_hash(prints)
    assert sorted(token_files.places(prints, pilots, len(keys)).tolist()) == list(range(len(keys))) if size else len(pilots) == 1


def test_token_files_give_back_every_document(spark, scratch_dir, monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(token_files, "SHARD", 40_000)
    rows = [(i * 3 - 20, t) for i, t in enumerate(TEXTS * 3)] + [(None, "no id"), (None, "none"), (5, "one"), (5, "two")] + [(9, "same")] * 700
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    token_files.write_documents(docs, scratch_dir + "/t", 2)
    ids = {t: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for _, t in rows}
    found = token_files.read_documents(spark, scratch_dir + "/t", docs).orderBy("start").collect()
    assert spark.read.parquet(scratch_dir + "/t/shards").count() > 2
    assert Counter((r.doc_id, r.ids) for r in found) == Counter((i, np.array(ids[t], "<u4").tobytes()) for i, t in rows)
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found])[:-1].tolist()
    order = [r.doc_id for r in found]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))
    keys = spark.createDataFrame([(5,), (5,), (6,), (-10**15,), (-20,)], "doc_id long")
    assert [r.doc_id for r in token_files.read_documents(spark, scratch_dir + "/t", keys).orderBy("start").collect()] == [-20, 5, 5]


def test_token_index_of_tables_without_rows(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    docs.write.parquet(scratch_dir + "/documents.parquet")
    assert queries.token_index(spark, scratch_dir).count() == 0
    spark.createDataFrame([(4, None)], "doc_id long, text string").write.parquet(scratch_dir + "/one/documents.parquet")
    assert [tuple(r) for r in queries.token_index(spark, scratch_dir + "/one").collect()] == [(4, 0, 1, zlib.crc32(b"\2\0\0\0"))]
