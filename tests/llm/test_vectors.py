"""Search, clustering and fingerprint groups against plain versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starskew.llm import ranked_search, simhash
from starskew.llm.centroids import bit_planes, cluster_vectors, component_sums, nearest
from starskew.llm.ranked_search import search_documents
from starskew.llm.simhash import close_fingerprints, fingerprint, simhash_groups


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _ranked(items, documents, top=10):
    """BM25 in whole numbers, one item and document after the other."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
    held = {doc_id: Counter(terms(text)) for doc_id, text in documents}
    total = sum(bool(c) for c in held.values())
    every = sum(c.total() for c in held.values())
    rows = []
    for item, text in items:
        scores = []
        for doc_id, counts in held.items():
            score = 0
            for term in terms(text):
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in c for c in held.values()) + 1)))
                    long = 100 - 75 + 75 * counts.total() * total // every
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * long))
            scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score]
    return rows


@pytest.mark.parametrize("block_terms, cells, first", [(50_000, 4 << 20, 4096), (20, 300, 5)])
def test_search_equals_brute_force(spark, monkeypatch, block_terms, cells, first):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "BUCKET_CELLS", cells)
    monkeypatch.setattr(ranked_search, "FIRST_DOCUMENTS", first)
    draw = random.Random(4)
    words = [f"w{i}É" if i % 7 == 0 else f"W{i}" for i in range(60)]
    text = lambda most: draw.choice([" ", "-"]).join(draw.choices(words, range(60, 0, -1), k=draw.randint(0, most)))
    documents = [(i, text(80)) for i in range(150)] + [(200 + i, "w3 w4 w4 W5") for i in range(15)] + [(300, None), (301, "!?")]
    items = [(i, text(12)) for i in range(12)] + [(20, "w3 w4"), (21, None), (22, "unheard")]
    rows = search_documents(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(documents, "doc_id long, text string"))
    assert sorted(tuple(row) for row in rows.collect()) == sorted(_ranked(items, documents))


def test_search_of_odd_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame([("a", "same TEXT"), ("a", "same TEXT"), (None, "long"), ("b", None)], "item_id string, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in search_documents(items, odd_documents).collect()]
    assert sorted(found, key=str) == sorted([("a", 1, 8), ("a", 2, 9), ("a", 3, 9), (None, 1, 7)], key=str)
    assert search_documents(items, no_documents).count() == 0
    assert search_documents(items.limit(0), odd_documents).count() == 0


def test_bit_planes_give_exact_distances():
    draw = np.random.default_rng(3)
    for size in (1, 40, 1 << 27):
        vectors = draw.integers(-size, size, (50, 64), endpoint=True)
        centroids = draw.integers(-size, size, (5, 64), endpoint=True)
        distances = ((vectors[:, None].astype(object) - centroids) ** 2).sum(axis=2)
        cluster, distance = nearest(bit_planes(vectors), centroids)
        assert cluster.tolist() == [row.index(min(row)) for row in distances.tolist()]
        assert distance.tolist() == distances.min(axis=1).tolist()
        assert component_sums(bit_planes(vectors), cluster, 5).tolist() == [vectors[cluster == i].sum(axis=0).tolist() for i in range(5)]


def test_clusters_equal_plain_rounds(spark):
    import hashlib

    draw = np.random.default_rng(5)
    kept = {i: (draw.normal(size=64) + 3 * (i % 4)).tolist() for i in range(300)}
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [math.nan] * 64), (904, [None] + [1.0] * 63), (905, [math.inf] * 64)]
    table = spark.createDataFrame([*kept.items(), *odd], "vec_id long, embedding array<double>").repartition(3)
    found = cluster_vectors(table, count=6, rounds=2)
    vectors = {i: [math.floor(64 * x) for x in v] for i, v in kept.items()}
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]]
    for last in (False, False, True):
        gaps = {i: [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for i, v in vectors.items()}
        cluster = {i: gap.index(min(gap)) for i, gap in gaps.items()}
        for c in () if last else set(cluster.values()):
            own = [vectors[i] for i in vectors if cluster[i] == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    assert found.centroids.tolist() == centroids
    assert sorted(tuple(r) for r in found.assigned.collect()) == [(i, cluster[i], min(gaps[i])) for i in vectors]


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64, 7), (1, [0.5] * 64, 7), (None, [1e30] * 64, 7)], "vec_id long, embedding array<float>, cluster int")
    found = cluster_vectors(table)
    assert len(found.centroids) == 3 and found.assigned.count() == 3
    assert cluster_vectors(table.limit(0)).assigned.count() == 0


def _plain_fingerprint(text, size):
    words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", _lower(text))]
    shingles = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(one, 42) for one in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_whole_texts(monkeypatch):
    draw = random.Random(2)
    for piece in (1 << 20, 7):  # one piece, and many
        monkeypatch.setattr(simhash, "PIECE_BYTES", piece)
        for text in ["", " \n", "One", "a B c", "a b C d", "É é x y z", " ".join(f"w{draw.randrange(50)}" for _ in range(300))]:
            assert fingerprint(text.encode(), 4) == _plain_fingerprint(text, 4), text


@pytest.mark.parametrize("variants", [2 << 20, 3000])
def test_close_fingerprints_equal_brute_force(spark, monkeypatch, variants):
    monkeypatch.setattr(simhash, "GROUP_VARIANTS", variants)  # one block, then several that are dealt to several tasks
    draw, values = random.Random(6), set()
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(10):
            values.add(value)
            value ^= sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 7)))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = close_fingerprints(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), 4).collect()

    def groups(pairs):
        root = {v: v for v in values}
        for a, b in pairs:
            root = {v: root[a] if r == root[b] else r for v, r in root.items()}
        return {frozenset(v for v in values if root[v] == r) for r in root.values()}

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    assert groups(near) == groups((r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in links)


def test_simhash_groups_of_odd_rows(odd_documents, no_documents):
    found = sorted((r["doc_id"], r["component_id"]) for r in simhash_groups(odd_documents).collect())
    assert found == [(0, 0), (1, 0), (2, 0), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 8), (9, 8)]
    assert simhash_groups(no_documents).count() == 0
