"""Hard negatives for contrastive training, found with bounds along a spanning tree of the anchors.

A candidate's score with an anchor differs from its score with another anchor by at most their distance times
the candidate's norm. Anchors are therefore visited along a minimum spanning tree: what is known of the parent
bounds the child's scores, and only candidates whose bounds reach into the child's window are scored again.

Anchors are taken in blocks, each in two passes over all vectors: the first finds an anchor's best positives,
which set the windows for the second. A task keeps its best few candidates per window, and these narrow it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.staging import staged
from tripstar.llm.vectors import integer_vectors, matrix

#: Anchors in a block, and candidates that a task scores at a time.
BLOCK, ROWS = 1024, 4096

FOUND = "anchor int, slot int, id long, score long"


@dataclass(frozen=True)
class AnchorTree:
    """A block of anchors in an order in which parents come first; the first one is its own parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """Grow a minimum spanning tree by Euclidean distance, one anchor after another."""
    n, points = len(ids), vectors.astype(float)
    away, near = np.full(n, np.inf), np.zeros(n, np.int64)
    order, place, parent, edge, here = [0], np.zeros(n, np.int64), [0], [0.0], 0
    away[0] = -1  # in the tree
    for k in range(1, n):
        distance = np.linalg.norm(points - points[here], axis=1)
        closer = distance < away
        away[closer], near[closer] = distance[closer], here
        here = int(np.where(away < 0, np.inf, away).argmin())
        parent.append(place[near[here]]), edge.append(away[here]), order.append(here)
        place[here], away[here] = k, -1
    return AnchorTree(ids[order], labels[order], vectors[order], np.array(parent), np.array(edge))


@dataclass(frozen=True)
class Slots:
    """Windows of scores per anchor: from `low` to `high`, both included, `keep` candidates each.

    Arrays have a row per anchor; a slot that is not in use has `low` above `high`.
    """

    low: np.ndarray
    high: np.ndarray
    keep: int
    same_label: bool


def search(candidates: DataFrame, tree: AnchorTree, slots: Slots) -> DataFrame:
    """The best `keep` candidates in each slot: `anchor` (its place in the tree), `slot`, `rank`, `id` and `score`."""
    width = tree.vectors.shape[1]
    norms = np.linalg.norm(tree.vectors.astype(float), axis=1)
    largest = float(np.abs(tree.vectors).max(initial=0)) * width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = slots.low.copy()  # rises to the worst of the best candidates so far
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for whole in batches:
            for i in range(0, whole.num_rows, ROWS):
                batch = whole.slice(i, ROWS)
                ids, labels, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), width)
                exact = vectors.astype(float) if largest * float(np.abs(vectors).max(initial=0)) < 2**53 else vectors
                anchors = tree.vectors.astype(exact.dtype)
                _visit(tree, slots, norms, anchors, exact, ids, labels, low, best)
        found = [(a, s, i, x) for (a, s), (some, scores) in best.items() for i, x in zip(some.tolist(), scores.tolist())]
        columns = np.array(found, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64()))], names=["anchor", "slot", "id", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return candidates.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= slots.keep)


def _visit(tree, slots, norms, anchors, exact, ids, labels, low, best) -> None:
    """Score one batch of candidates with the anchors, parents first, and keep the best."""
    size = np.linalg.norm(exact.astype(float), axis=1)
    least, most = np.zeros((2, len(anchors), len(ids)))
    for a, (parent, edge) in enumerate(zip(tree.parent.tolist(), tree.edge.tolist())):
        spread = (edge * (1 + 1e-9) + 1e-12 * (norms[a] + norms[parent])) * size + 1 if a else np.inf
        least[a], most[a] = least[parent] - spread, most[parent] + spread
        used = low[a] <= slots.high[a]
        if a and not used.any():
            continue
        reach = np.full(len(ids), used.any())
        if used.any():
            reach = (most[a] >= low[a][used].min()) & (least[a] <= slots.high[a][used].max())
        reach &= ((labels == tree.labels[a]) == slots.same_label) & (ids != tree.ids[a])
        some = np.flatnonzero(reach) if a else np.arange(len(ids))  # the bounds start from the first anchor
        scores = (exact[some] @ anchors[a]).astype(np.int64)
        least[a][some] = most[a][some] = scores
        if not a:
            some, scores = some[reach], scores[reach]
        for s in np.flatnonzero(used).tolist():
            fit = (scores >= low[a, s]) & (scores <= slots.high[a, s])
            if fit.any():
                before = best.get((a, s), (np.zeros(0, np.int64),) * 2)
                i, x = np.append(before[0], ids[some[fit]]), np.append(before[1], scores[fit])
                top = np.lexsort((i, -x))[:slots.keep]
                best[a, s] = i[top], x[top]
                if len(top) == slots.keep:
                    low[a, s] = x[top[-1]]


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    Components become floor(scale * x), and scores are integer inner products with the anchor; ties go to
    smaller ids. Positives are an anchor's best other rows of its own label. A negative scores at most as high as
    the positive and at least `least_percent` of it. Returns `anchor_id`, `positive_id`, `rank`, `negative_id`,
    `positive_score` and `negative_score`.

    Rows without an id, a label or a sound vector (see `integer_vectors`) take no part, and only vectors of one
    width are compared. Of rows with an anchor's id one is the anchor, and the others are not its candidates;
    other repeated rows rank each. Anchors without a positive, and positives without a negative, have no row.
    """
    spark, numbers = vectors.sparkSession, (F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"))
    sound = vectors.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    ready = staged(integer_vectors(sound, scale, vector_column, *numbers), "candidates")
    anchors = integer_vectors(sound.filter(is_anchor), scale, vector_column, *numbers)
    anchors = staged(anchors.groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.*"), "anchors")
    found = []
    for width, n in anchors.groupBy(F.size("v")).count().collect():
        same, blocks = ready.filter(F.size("v") == width), 1 + n // BLOCK
        for b in range(blocks):
            some = anchors.filter((F.size("v") == width) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == b)).orderBy("id").toArrow()
            if some.num_rows:
                tree = spanning_tree(some["id"].to_numpy(), some["label"].to_numpy(), matrix(some["v"], width))
                found.append(_mine(same, tree, positives, negatives, least_percent))
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, found, empty)


def _mine(candidates: DataFrame, tree: AnchorTree, positives: int, negatives: int, least_percent: int) -> DataFrame:
    n, (lowest, highest) = len(tree.ids), (np.iinfo(np.int64).min, np.iinfo(np.int64).max)
    every = Slots(np.full((n, 1), lowest), np.full((n, 1), highest), positives, same_label=True)
    best = search(candidates, tree, every).collect()  # `positives` rows for each anchor of the block
    low, high = np.full((n, positives), highest), np.full((n, positives), lowest)
    for r in best:
        at = r["anchor"], r["rank"] - 1
        low[at], high[at] = -(-least_percent * r["score"] // 100), r["score"]
    pairs = candidates.sparkSession.createDataFrame(
        [(r["anchor"], r["rank"] - 1, int(tree.ids[r["anchor"]]), r["id"], r["score"]) for r in best],
        "anchor int, slot int, anchor_id long, positive_id long, positive_score long")
    hard = search(candidates, tree, Slots(low, high, negatives, same_label=False)).join(F.broadcast(pairs), ["anchor", "slot"])
    return staged(hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives")
