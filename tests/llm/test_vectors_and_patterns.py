"""Clustering, hard negatives and pattern packing against brute force, on rows made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstar.llm import hard_negatives, pattern_packing, simplex_clusters

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "vec_id long, embedding array<double>, label int, id string, cluster int, v int"


@pytest.fixture(scope="module")
def rows():
    """Vectors with ties, repeated rows and columns named like those that the operators make themselves."""
    r = random.Random(4)
    made = [(i, [r.choice([-0.5, 0.0, 0.25, 0.5, 0.75]) for _ in range(4)], r.randrange(3)) for i in range(300)]
    return made + made[20:22] * 2


@pytest.fixture(scope="module")
def vectors(spark, rows):
    odd = [(900, None, 1), (901, [0.1, None, 0.2, 0.3], 1), (902, [float("nan"), 0.0, 0.0, 0.0], 1), (903, [float("inf")] * 4, 1), (904, [1e30] * 4, 1), (905, [], 1)]
    return spark.createDataFrame([(*x, "x", 7, 7) for x in rows + odd], SCHEMA).repartition(3)


def clustered(rows, clusters, rounds, scale):
    points = np.array([np.floor(np.array(v) * scale) for _, v, _ in rows], np.int64)
    start = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), points[i].tolist()))
    centroids = points[start[:clusters]]
    for n in range(rounds + 1):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if n < rounds:
            centroids = np.array([points[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centroids)])
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    least = distance.min(axis=1)
    return sorted((x[0], k, d, least[nearest == k].sum(), least.sum(), digest[k]) for x, k, d in zip(rows, nearest.tolist(), least.tolist()))


@pytest.mark.parametrize("clusters, pivots", [(6, 3), (1, 1), (40, 8)])
def test_clusters_equal_brute_force(vectors, rows, clusters, pivots):
    got = simplex_clusters.cluster_vectors(vectors, clusters, rounds=2, scale=8, width=4, pivots=pivots)
    assert sorted(map(tuple, got.collect())) == clustered(rows, clusters, 2, 8)


def test_equal_vectors_and_empty_tables_can_be_clustered(vectors, spark):
    same = spark.createDataFrame([(i, [0.5] * 4) for i in range(9)] + [(None, [0.5] * 4)], "vec_id long, embedding array<double>")
    got = simplex_clusters.cluster_vectors(same, clusters=3, width=4).collect()
    assert {(r.cluster, r.distance, r.inertia) for r in got} == {(0, 0, 0)} and len(got) == 10
    assert simplex_clusters.cluster_vectors(vectors.limit(0), width=4).collect() == []


def test_bounds_leave_centroids_out_but_never_the_nearest():
    r = np.random.default_rng(1)
    centers = r.integers(-1000, 1000, (12, 16))
    points = np.repeat(centers, 50, axis=0) + r.integers(-40, 40, (600, 16))
    simplex = simplex_clusters.spread_pivots(centers, 6)
    apexes, tops = simplex.apexes(points), simplex.apexes(centers)
    best, distance = simplex_clusters.nearest(points, apexes, centers, tops)
    exact = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (best == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    low = ((apexes[:, None, :-1] - tops[:, :-1]) ** 2).sum(axis=2)
    assert (low <= exact * (1 + 1e-6) + 1).all() and (low > exact.min(axis=1, keepdims=True)).mean() > 0.8


def mined(rows, every):
    found = []
    exact = [(i, np.floor(np.array(v) * 256).astype(int), label) for i, v, label in rows]
    for i, v, label in [x for n, x in enumerate(exact) if x[0] % every == 0 and n == [y[0] for y in exact].index(x[0])]:
        ranked = sorted((-int(v @ w), j, other) for j, w, other in exact if j != i)
        for p, positive, _ in [x for x in ranked if x[2] == label][:5]:
            hard = [(j, -s) for s, j, other in ranked if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            found += [(i, positive, k + 1, j, -p, s) for k, (j, s) in enumerate(hard[:5])]
    return sorted(found)


@pytest.mark.parametrize("block", [1024, 7])
def test_hard_negatives_equal_brute_force(vectors, rows, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows, 10)


def test_no_hard_negatives_without_anchors_or_labels(vectors):
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") < 0).collect() == []
    assert hard_negatives.hard_negatives(vectors.withColumn("label", F.lit(None).cast("int")), F.col("vec_id") % 10 == 0).collect() == []


def test_patterns_hold_every_token_once(spark):
    r = random.Random(2)
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(500)]
    texts = {i: " ".join(r.choices(words, k=r.choice([1, 5, 30, 90, 400]))) for i in range(400)} | {400: None, 401: "", 402: "a <|endoftext|> b"}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, length int, _file string")
    encode = Tokenizer.from_file(TOKENIZER).encode
    ids = {i: [*encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    sequences, pieces = {}, {}
    for x in pattern_packing.pack_by_patterns(docs, TOKENIZER, length=256).collect():
        part = ids[x.doc_id][x.start:x.start + x.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == x.ids_crc32 and x.doc_tokens == len(ids[x.doc_id])
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
        pieces.setdefault(x.doc_id, []).append((x.start, x.length))
    for whole in [*sequences.values(), *pieces.values()]:
        assert [a for a, _ in sorted(whole)] == [0, *np.cumsum([n for _, n in sorted(whole)])[:-1]]
    assert pieces.keys() == ids.keys() and all(sum(n for _, n in p) == len(ids[i]) for i, p in pieces.items())
    sizes = [sum(n for _, n in s) for s in sequences.values()]
    assert max(sizes) == 256 and all(n & (n - 1) == 0 for n in sizes)
    assert len(sizes) <= sum(map(len, ids.values())) // 256 + 9
    assert pattern_packing.pack_by_patterns(docs.limit(0), TOKENIZER).collect() == []


def test_repeated_rows_are_packed_each(spark):
    docs = spark.createDataFrame([(1, "same text")] * 50 + [(None, "x")] * 3, "doc_id long, text string")
    got = pattern_packing.pack_by_patterns(docs, TOKENIZER, length=16).collect()
    assert len({(x.sequence_id, x.offset) for x in got}) == len(got) and sum(x.length for x in got) == 50 * 3 + 3 * 2
