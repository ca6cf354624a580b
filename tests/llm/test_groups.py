"""Neighbours, near duplicates and link components against brute force."""

import math
import random

import numpy as np
import pytest
import xxhash

from logrefinery.llm import neighbours, simhash
from logrefinery.llm.components import connected_components

VECTORS = "vec_id bigint, embedding array<float>, score string"


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((400, 24)).astype(np.float32)
    base[100:140] = base[7] + 1e-4 * rng.standard_normal((40, 24)).astype(np.float32)  # closer than 8 bits can tell
    base[200:210] = base[3]  # ties
    rows = [(i, [float(x) for x in v], "kept out") for i, v in enumerate(base)]
    odd = [(900, None, ""), (901, [0.0] * 24, ""), (902, [float("nan")] * 24, ""), (903, [None] * 24, ""), (904, [1.0], "")]
    vectors = spark.createDataFrame(rows + odd + rows[:2], VECTORS)
    found = neighbours.nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=5).collect()
    exact = base.astype(np.float64)
    norms = np.sqrt((exact**2).sum(1))
    expected = set()
    for q in range(0, 400, 50):
        cosine = (exact * exact[q]).sum(1) / (norms * norms[q])
        best = sorted((-c, i) for i, c in enumerate(cosine.tolist()) if i != q)[:5]
        expected |= {(q, r, i, round(-c, 12)) for r, (c, i) in enumerate(best, 1)}
    assert {(r.query_id, r.rank, r.vec_id, round(r.score, 12)) for r in found} == expected


def test_neighbours_with_few_or_no_candidates(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], "")], VECTORS)
    found = neighbours.nearest_neighbours(two.where("vec_id = 0"), two).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1)]
    assert found[0].score == pytest.approx(math.sqrt(0.5))
    assert neighbours.nearest_neighbours(two.limit(0), two.limit(0)).collect() == []


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(30)]
    for i in range(120):  # chains of small changes
        near = rng.choice(texts).split()
        near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [texts[0]] * 5 + [None, "", " \t\n", "One", "ONE two", "É   x y"]
    docs = spark.createDataFrame([(i + 3, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i + 3: _plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    ids = sorted(prints)
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in found.items()} == _components(links, ids)
    assert len(set(r.component_id for r in found.values())) < len(texts) - 20
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_similar_fingerprints_connect_large_lists(spark):
    values = [(5 << 40) + i for i in range(700)]  # all in one list of the index
    frame = spark.createDataFrame([(v,) for v in values], "v bigint")
    links = [(r.a, r.b) for r in simhash.similar_fingerprints(frame).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    assert len(set(_components(set(links), values).values())) == 1


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(1000, i) for i in range(200, 260)]
    found = connected_components(spark.createDataFrame([*chain, *star, (5, 5)], "a bigint, b bigint")).collect()
    roots = {r.node: r.root for r in found}
    assert roots == {**{i: 10 for i in range(10, 61)}, **{i: 200 for i in [*range(200, 260), 1000]}}
    assert len(found) == len(roots)
