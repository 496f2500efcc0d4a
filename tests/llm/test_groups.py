"""Near-duplicate documents and vectors, and nearest vectors, against brute force."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from shelfplan.llm import neighbours, simhash, vector_groups
from shelfplan.llm.components import connected_components


def reachable(nodes, linked):
    """The smallest node that each one reaches, by plain search."""
    least = {}
    for start in sorted(nodes):
        todo = [start] if start not in least else []
        while todo:
            node = todo.pop()
            if node not in least:
                least[node] = start
                todo += [other for other in nodes if linked(node, other)]
    return least


def test_components_of_stars_chains_and_rings(spark):
    rng = np.random.default_rng(3)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(5, 5), (None, 1), (7, None)]
    pairs += [tuple(map(int, p)) for p in rng.integers(1000, 1200, (90, 2))] + [(160, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    links = {frozenset(p) for p in pairs if None not in p}
    want = reachable({n for p in links for n in p}, lambda a, b: frozenset((a, b)) in links)
    assert found == {node: least for node, least in want.items() if node != least}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text, n):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \t ", "One", "one", "one two three four", "É é\xa0x\x1cy", "a " * 30_000]
    for _ in range(25):
        base = [f"W{n}" for n in rng.integers(0, 50, 150)]
        texts += [" ".join(base), "\n".join(base[:-1]), " ".join(base + ["end"]), " ".join(base[:140])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, component_id int")
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs, 4, 4).collect()}
    prints = {i: plain_fingerprint(t, 4) for i, t in enumerate(texts)}
    least = reachable(set(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert found == {i: (prints[i], least[i]) for i in prints}
    assert len(set(least.values())) < len(texts) - 20
    assert {r.doc_id for r in simhash.keep_one(docs, 4, 4).collect()} == set(least.values())
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    rows = [(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (None, "v w x y z"), (None, "v w x y z"), (3, "k l m n o"), (9, "k l m n o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, simhash.keep_one(docs, 4, 4).collect()), key=str)
    assert found == [(3, "a b c d e"), (3, "k l m n o"), (None, "v w x y z")]


def test_tiles_hold_together_what_is_near():
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 2**63, 30, np.uint64)
    prints = np.array([c ^ np.uint64(1 << int(rng.integers(64))) for c in centres for _ in range(40)])
    i, j = simhash.compare_tiles(prints[:700], prints[700:], 2)
    assert len(i) < len(prints)
    assert set(zip(i.tolist(), j.tolist()))
    _, labels = simhash.spanning_links(i, j, len(prints))
    for a, b in zip(i, j):
        assert (prints[a] ^ prints[b]).item().bit_count() <= 8


def vectors(spark, seed=11):
    rng = np.random.default_rng(seed)
    rows = []
    for size in (1,) * 120 + (2,) * 20 + (30, 70):
        centre, label = rng.normal(size=16), int(rng.integers(3))
        rows += [(centre + rng.normal(size=16) * 0.12, label) for _ in range(size)]
    rows += [rows[-1]] * 25 + [(rows[-1][0] * 2, rows[-1][1]), (rows[-1][0], None), (rows[-1][0], 9)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], []]
    data = [(i, [float(v) for v in x], label) for i, (x, label) in enumerate(rows)]
    data += [(len(rows) + i, x, 1) for i, x in enumerate(odd)]
    return data, len(rows), spark.createDataFrame(data, "vec_id int, embedding array<double>, label int")


def test_vector_groups_equal_brute_force(spark):
    data, usable, table = vectors(spark)
    x = np.array([row[1] for row in data[:usable]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([np.nan if row[2] is None else row[2] for row in data[:usable]])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    least = reachable(set(range(usable)), lambda a, b: near[a, b])
    want = {i: (int(near[i].sum()), least[i]) for i in range(usable)} | {i: (0, i) for i in range(usable, len(data))}
    found = vector_groups.near_vectors(table.withColumn("id", F.lit("x")), 0.93).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want and len(found) == len(data)
    assert vector_groups.near_vectors(table.limit(0), 0.93).count() == 0


def test_search_for_vector_groups_goes_on_until_none_are_joined(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "STRETCH", 32)
    monkeypatch.setattr(vector_groups, "_AUDITED", 1)
    rng = np.random.default_rng(13)
    x = rng.normal(size=(2000, 32))
    x = np.concatenate((x, x[:600] + rng.normal(size=(600, 32)) * 0.3))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id int, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = {(int(i), int(j)) for i, j in zip(*np.nonzero(np.triu(x @ x.T >= 0.93, 1)))}
    found = vector_groups.near_vectors(table, 0.93, rounds=0).where("vec_id <> component_id").collect()
    assert {(r.component_id, r.vec_id) for r in found} == want and len(want) > 400


def test_nearest_vectors_recall_and_order(spark):
    data, usable, table = vectors(spark)
    x = np.array([row[1] for row in data[:usable]])
    found = neighbours.nearest(table, table.where("vec_id % 5 = 0"), k=10).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, usable, 5):
        scores = np.einsum("ij,j->i", x, x[query])
        scores[query] = -np.inf
        best = np.lexsort((np.arange(usable), -scores))[:10]
        rows = [r for r in found if r.query_id == query]
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert all(np.isclose(r.score, scores[r.vec_id], rtol=1e-12) for r in rows)
        hits += len({r.vec_id for r in rows} & set(best.tolist()))
    assert hits >= 0.9 * 10 * len(range(0, usable, 5))
    assert len({r.query_id for r in found}) == len(range(0, usable, 5))
    assert neighbours.nearest(table.limit(0), table, k=3).count() == 0


def test_vectors_of_another_length_are_searched_apart(spark):
    rng = np.random.default_rng(17)
    sizes = [8] * 300 + [5] * 90
    x = [rng.normal(size=size) for size in sizes]
    x[310:320] = [v * 3 for v in x[300:310]]
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)] * 2, "vec_id long, embedding array<double>, label int")
    want = {}
    for i, v in enumerate(x):
        near = [j for j, w in enumerate(x) if len(w) == len(v) and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w)]
        want[i] = near
    once = table.distinct()
    links = {r.vec_id: r.n_links for r in vector_groups.near_vectors(once, 0.93).collect()}
    assert links == {i: len(near) - 1 for i, near in want.items()} and all(links[i] for i in range(300, 320))
    found = neighbours.nearest(once, table.where("vec_id % 10 = 5"), k=20).collect()  # each query twice
    assert len(found) == 20 * 39 and all(sizes[r.query_id] == sizes[r.vec_id] for r in found)


def test_recall_does_not_suffer_from_uneven_lengths(spark):
    rng = np.random.default_rng(19)
    x = rng.normal(size=(6000, 24)) * np.exp(rng.normal(size=6000))[:, None]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, embedding array<double>, values string")
    found = neighbours.nearest(table, table.where("vec_id % 60 = 0"), k=20).collect()
    hits = 0
    for query in range(0, 6000, 60):
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.95 * 20 * 100
