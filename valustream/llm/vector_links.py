"""Links between near-duplicate embeddings by product quantisation.

A coarse quantiser files each unit vector under its nearest centre; the residual is stored as
one code for each of several subspaces.  A query adds up table entries for the codes instead of
comparing vectors.  The length of what the codes miss is stored as well and bounds the error,
so no link is lost: the probed lists are those that can hold one, and codes that may reach the
threshold are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valustream.llm.components import connected_components
from valustream.llm.shared import spread_sample, written

#: Vectors the quantisers are fitted on; every vector is indexed.
SAMPLE_VECTORS = 20_000
LISTS = 64
SUBSPACES = 8
CODES = 64
#: Vectors of a list, and queries to it, that meet in one task.
BLOCK = 4096
#: Room for rounding in bounds that select what is compared exactly.
SLACK = 1e-6


@dataclass(frozen=True)
class Quantiser:
    """Coarse centres (lists x size) and code books (subspaces x codes x width); sizes are padded with zeros."""

    centres: np.ndarray
    books: np.ndarray

    @property
    def size(self) -> int:
        return self.books.shape[0] * self.books.shape[2]

    def padded(self, x: np.ndarray) -> np.ndarray:
        return np.pad(x, ((0, 0), (0, self.size - x.shape[1])))

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and length of the remaining error of each unit vector."""
        own = _nearest(x, self.centres)
        rest = (x - self.centres[own]).reshape(len(x), len(self.books), -1)
        codes = np.stack([_nearest(rest[:, m], book) for m, book in enumerate(self.books)], 1).astype(np.uint8)
        missed = rest - np.stack([book[codes[:, m]] for m, book in enumerate(self.books)], 1)
        return own, codes, np.sqrt((missed**2).sum((1, 2)))

    def products(self, queries: np.ndarray, own: int, codes: np.ndarray) -> np.ndarray:
        """Approximate inner products of queries with the coded vectors of list ``own``, by table look-up."""
        tables = np.einsum("qmw,mcw->qmc", queries.reshape(len(queries), len(self.books), -1), self.books)
        out = np.repeat((queries @ self.centres[own])[:, None], len(codes), 1)
        for m in range(len(self.books)):
            out += tables[:, m, codes[:, m]]
        return out


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)


def _centres(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's k-means from evenly spaced rows; a centre left without rows stays where it is."""
    at = x[np.linspace(0, len(x) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(x, at)
        sums, n = np.zeros_like(at), np.bincount(own, minlength=count)
        np.add.at(sums, own, x)
        at[n > 0] = sums[n > 0] / n[n > 0, None]
    return at


def fit_quantiser(x: np.ndarray, size: int) -> Quantiser:
    """Fit on unit vectors; ``size`` is the longest vector the index will hold."""
    width = -(-size // SUBSPACES)
    x = np.pad(x, ((0, 0), (0, width * SUBSPACES - x.shape[1])))
    centres = _centres(x, LISTS)
    rest = (x - centres[_nearest(x, centres)]).reshape(len(x), SUBSPACES, width)
    return Quantiser(centres, np.stack([_centres(rest[:, m], CODES) for m in range(SUBSPACES)]))


def _units(embeddings: pd.Series) -> np.ndarray:
    x = np.stack(embeddings.to_numpy()).astype(np.float64)
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _linked_pairs(own: int, lists: pd.DataFrame, queries: pd.DataFrame, quantiser: Quantiser, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of queries and of one list's vectors whose exact cosine reaches ``cosine``."""
    x, q = _units(lists["embedding"]), _units(queries["embedding"])
    codes, missed = np.stack([np.frombuffer(c, np.uint8) for c in lists["codes"]]), lists["missed"].to_numpy()
    found = [(np.empty(0, int), np.empty(0, int))]
    for at in range(0, len(q), 256):
        part = q[at : at + 256]
        i, j = np.nonzero(quantiser.products(quantiser.padded(part), own, codes) + missed >= cosine - SLACK)
        for k in range(0, len(i), 50_000):
            a, b = i[k : k + 50_000], j[k : k + 50_000]
            same = np.einsum("ij,ij->i", part[a], x[b]) >= cosine
            found.append((a[same] + at, b[same]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vertices on the edges (a, b), and for each the smallest vertex that the edges connect it with."""
    ids, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, root = at[: len(a)], at[len(a) :], np.arange(len(ids))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return ids, ids[root]
        root = least


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links of each vector: vec_id, n_links, component_id, kept; one row per row of ``vectors``.

    Vectors (vec_id, embedding, label) are linked if their labels and lengths are equal and their
    cosine in double precision is at least ``cosine``.  Null labels, and vectors that are null,
    empty, zero or hold a null, NaN or infinite component, link with nothing.  Equal embeddings
    are searched once and count as links of each other.  A component's smallest vec_id is kept.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (norm > 0) & (norm < float("inf")))
    usable = usable.select("vec_id", "label", "embedding").distinct()
    distinct = written(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    sample = spread_sample(distinct.select("id", "embedding"), F.xxhash64("id"), SAMPLE_VECTORS).toPandas()
    if not len(sample):
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = distinct.agg(F.max(F.size("embedding"))).first()[0]
    by_length = [_units(x) for _, x in sample.groupby(sample["embedding"].map(len))["embedding"]]
    quantiser = fit_quantiser(np.concatenate([np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in by_length]), size)
    found = written(_searched(distinct, quantiser, cosine), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("id > root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    # All of these have up to a row a vector, so none may be broadcast.
    classes = (
        usable.join(distinct.hint("merge"), ["label", "embedding"]).join(links.hint("merge"), "id", "left")
        .join(components.hint("merge"), "id", "left")
        .select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return (
        vectors.select("vec_id").join(classes.hint("merge"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _searched(distinct: DataFrame, quantiser: Quantiser, cosine: float) -> DataFrame:
    """(id, links, root) from each list and part of its queries: links found, and a smaller vector they connect with."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        farthest = np.sqrt(2 - 2 * min(1, cosine)) + SLACK
        apart = np.sqrt(((quantiser.centres[:, None] - quantiser.centres) ** 2).sum(-1))
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                x = quantiser.padded(_units(rows["embedding"]))
                own, codes, missed = quantiser.encode(x)
                # A vector at most ``farthest`` away can be nearest to these centres only.
                near = x @ quantiser.centres.T - (quantiser.centres**2).sum(1) / 2
                probes = near[np.arange(len(x)), own][:, None] - near <= farthest * apart[own] + SLACK
                yield rows.assign(size=size, list=own, codes=[c.tobytes() for c in codes], missed=missed, probes=[np.flatnonzero(p) for p in probes])

    indexed = written(distinct.mapInPandas(index, distinct._jdf.schema().toDDL() + ", size int, list int, codes binary, missed double, probes array<int>"), "indexed")
    place = ["label", "size", "list"]
    stored = indexed.select(*place, "id", "embedding", "copies", "codes", "missed")
    renamed = indexed.select(*[F.col(c).alias(c) for c in ("label", "size", "probes", "id", "embedding")])  # a side of its own for the cogroup
    queries = renamed.select("label", "size", F.explode("probes").alias("list"), "id", "embedding")
    parts = lambda df, name: df.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    blocks = parts(stored, "stored_parts").join(parts(queries, "query_parts"), place)

    def spread(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one part of its own side, and meets every part of the other."""
        return (df.join(blocks, place).withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def search(key: tuple, lists: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(lists) or not len(asked):
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        i, j = _linked_pairs(int(key[2]), lists, asked, quantiser, cosine)
        a, b = asked["id"].to_numpy()[i], lists["id"].to_numpy()[j]
        i, j, a, b = (v[a != b] for v in (i, j, a, b))
        ids, roots = _roots(a, b)
        links = pd.Series(lists["copies"].to_numpy()[j]).groupby(a).sum()
        return pd.DataFrame({"id": ids, "links": links.reindex(ids, fill_value=0).to_numpy(), "root": roots})

    key = [*place, "stored_parts", "query_parts"]
    return (spread(stored, "stored_parts", "query_parts").groupBy(*key)
            .cogroup(spread(queries, "query_parts", "stored_parts").groupBy(*key))
            .applyInPandas(search, "id long, links long, root long"))
