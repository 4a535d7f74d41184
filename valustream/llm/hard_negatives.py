"""Hard negatives: vectors of another label that lie almost as near to an anchor as its own kind.

Every anchor meets every vector once for its positives and once for its negatives, in blocks of
bounded size on both sides.  A positive accepts negatives within a window of scores below its
own.  These windows overlap, so the second pass doesn't search them one by one: the upper limits
of an anchor's positives cut its scores into disjoint slots, each task keeps the best few vectors of every
slot, and a positive's negatives are the best of its own slot and all lower ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valustream.llm.shared import written

#: Anchors and vectors that one task compares at a time.
ANCHOR_BLOCK, VECTOR_BLOCK = 1024, 4096
#: Below every inner product, and the greatest whole number that a double holds exactly.
NONE, EXACT = -(2.0**63), 2.0**53


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, as doubles; too large ones fail the job."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if largest >= EXACT:
        raise OverflowError("inner products of these vectors may exceed 2^53; use fewer steps")
    return a.astype(float) @ b.T.astype(float)


def best(scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of each row's ``keep`` greatest entries above NONE; of ties, the first columns."""
    rows, columns, found = [], [], []
    every = np.arange(len(scores))
    for _ in range(min(keep, scores.shape[1])):
        at = scores.argmax(1)
        score = scores[every, at]
        there = score > NONE
        rows.append(every[there]), columns.append(at[there]), found.append(score[there])
        scores[every, at] = NONE
    return tuple(np.concatenate(x) if x else np.zeros(0, int) for x in (rows, columns, found))


def _compared(anchors: pd.DataFrame, others: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of every anchor with every vector, and where the two are of one label or one row."""
    scores = inner_products(np.stack(anchors["direction"].to_numpy()), np.stack(others["vector"].to_numpy()))
    same_label = anchors["kind"].to_numpy()[:, None] == others["label"].to_numpy()
    return scores, same_label, anchors["anchor_id"].to_numpy()[:, None] == others["vec_id"].to_numpy()


def _top(found: DataFrame, keys: list[str], keep: int) -> DataFrame:
    """The ``keep`` best rows of each key, numbered in ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, column: str = "embedding", positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """For every anchor and positive, the nearest vectors of other labels in the positive's window.

    ``vectors`` has vec_id, label and whole-number vectors in ``column``; rows with a null in one of
    them take no part, and further columns are ignored.  Scores are inner products with the anchor;
    higher ones come first, of ties the smaller vec_id.  An anchor (a row where ``is_anchor`` holds) has
    as positives its first other rows of the same label.  A negative's score lies between ``lowest`` and
    ``highest`` hundredths of the positive's.  Of rows that share a vec_id, repeated ones among them, only the
    one with the greatest label and vector counts.  Vectors only meet those of equal length.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; a positive without negatives gives no row.
    """
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(column) > 0))
    content = F.max(F.struct("label", F.col(column).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    rows = written(known.groupBy("vec_id").agg(content.alias("_content")).select("vec_id", "_content.*"), "vectors")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, chunks = math.ceil(n_anchors / ANCHOR_BLOCK) or 1, math.ceil(n / VECTOR_BLOCK) or 1
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    chosen = rows.where("anchor").select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("kind"), F.col("vector").alias("direction"), dealt(blocks).alias("block"))
    asked = chosen.withColumn("chunk", every(chunks))
    searched = rows.select("vec_id", "label", "vector", dealt(chunks).alias("chunk")).withColumn("block", every(blocks))
    keys = ["block", "chunk", "size"]
    sized = lambda df, vector: df.withColumn("size", F.size(vector)).groupBy(*keys)
    searched = sized(searched, "vector")

    def found(anchors: pd.DataFrame, others: pd.DataFrame, row: np.ndarray, at: np.ndarray, score: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"anchor_id": anchors["anchor_id"].to_numpy()[row], "vec_id": others["vec_id"].to_numpy()[at], "score": score.astype(np.int64)})

    def nearest(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(anchors) or not len(others):
            return pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []})
        others = others.sort_values("vec_id")
        scores, same_label, itself = _compared(anchors, others)
        scores[~same_label | itself] = NONE
        return found(anchors, others, *best(scores, positives))

    near = sized(asked, "direction").cogroup(searched).applyInPandas(nearest, "anchor_id long, vec_id long, score long")
    near = written(_top(near, ["anchor_id"], positives), "positives")

    # The greatest whole score that each positive accepts, in falling order, each limit once.
    hundredfold = F.col("score") * highest
    limit = ((hundredfold - F.pmod(hundredfold, F.lit(100))) / 100).cast("long")
    slots = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set(limit), asc=False).alias("limits"))
    asked = chosen.join(slots, "anchor_id").withColumn("chunk", every(chunks))

    def in_slots(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(anchors) or not len(others):
            return pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []})
        others = others.sort_values("vec_id")
        scores, same_label, _ = _compared(anchors, others)
        scores[same_label] = NONE
        limits = np.full((len(anchors), positives + 1), NONE)
        for i, own in enumerate(anchors["limits"]):
            limits[i, : len(own)] = own
        best_of_slots = []
        for slot in range(positives):
            upper, lower = limits[:, slot, None], limits[:, slot + 1, None]
            top = best(np.where((scores <= upper) & (scores > lower), scores, NONE), negatives)
            best_of_slots.append(found(anchors, others, *top).assign(slot=slot))
        return pd.concat(best_of_slots)

    far = sized(asked, "direction").cogroup(searched).applyInPandas(in_slots, "anchor_id long, vec_id long, score long, slot int")
    kept = _top(far, ["anchor_id", "slot"], negatives)
    # At most positives x negatives entries an anchor, slot by slot, which is also their order by score.
    merged = kept.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "rank", "vec_id", "score"))).alias("found"))
    pairs = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).join(merged, "anchor_id")
    below = F.filter("found", lambda x: x["score"] * 100 <= F.col("positive_score") * highest)
    first = F.filter(F.slice(below, 1, negatives), lambda x: x["score"] * 100 >= F.col("positive_score") * lowest)
    return pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(first).alias("at", "found")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("found.vec_id").alias("negative_id"),
        "positive_score", F.col("found.score").alias("negative_score"))
