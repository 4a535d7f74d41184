"""Groups of near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Minima of many hash functions are cut into bands; documents that share a band become
candidates.  Within a set of candidates the low bits of all minima are packed, and counting
equal bits estimates similarity after allowing for chance agreement.  Pairs that come near the
threshold are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valustream.llm.components import connected_components
from valustream.llm.shared import release_memory, written
from valustream.llm.words import mixed, word_hashes

#: Hash functions, and bits kept of each minimum.
FUNCTIONS = 128
BITS = 4
#: The share of pairs just at the threshold that may have no band in common.
MISSED = 1 / 20_000
#: How far below the threshold an estimate may fall: six standard deviations.
ESTIMATE_MARGIN = 0.2
#: Candidates compared in one task; larger sets are compared block against block.
BLOCK = 1024

_MULTIPLIERS = np.random.default_rng(20).integers(0, 2**63, FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.random.default_rng(21).integers(0, 2**63, FUNCTIONS, np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one shingle, an empty one has none."""
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    out = np.zeros(len(h) - size + 1, np.uint64)
    for k in range(size):
        out = mixed(out + h[k : k + len(out)])
    return np.unique(out)


def minima(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value each hash function takes on a set."""
    out = np.empty(FUNCTIONS, np.uint64)
    slab = max(1, 50_000 // len(shingle_set))
    for k in range(0, FUNCTIONS, slab):
        out[k : k + slab] = (shingle_set * _MULTIPLIERS[k : k + slab, None] + _SHIFTS[k : k + slab, None]).min(1)
    return out


def band_rows(percent: int) -> int:
    """Minima in a band: as many as let bands miss no more than ``MISSED`` of the pairs of this similarity."""
    fit = [rows for rows in range(1, FUNCTIONS + 1) if (1 - (percent / 100) ** rows) ** (FUNCTIONS // rows) <= MISSED]
    return max(fit, default=1)


def packed_bits(signatures: np.ndarray) -> np.ndarray:
    """Low bits of spread minima, one bit plane after another: documents x planes x words of 64 bits."""
    low = mixed(signatures)
    planes = [np.packbits((low >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1).view(np.uint64) for b in range(BITS)]
    return np.stack(planes, 1)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity by equal minima, less those that agree by chance in the bits kept."""
    differ = np.bitwise_or.reduce(others ^ one, axis=1)
    equal = 1 - np.bitwise_count(differ).sum(1, dtype=np.int64) / FUNCTIONS
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """(id, smallest id of its group) for documents joined by links of at least ``percent`` similarity.

    Grows one group at a time: each member is compared with the documents not yet placed, so
    members of one group are not compared with each other.
    """
    order = np.argsort(ids, kind="stable")
    packed = packed_bits(np.stack([minima(s) for s in sets]))
    sizes = np.array([len(s) for s in sets])
    free = order
    while len(free):
        root, front, free = free[0], [free[0]], free[1:]
        while front and len(free):
            one = front.pop()
            near = free[estimated_similarity(packed[one], packed[free]) >= percent / 100 - ESTIMATE_MARGIN]
            near = near[100 * np.minimum(sizes[near], sizes[one]) >= percent * np.maximum(sizes[near], sizes[one])]
            if not len(near):
                continue
            together = np.concatenate([sets[i] for i in near])
            at = np.minimum(np.searchsorted(sets[one], together), sizes[one] - 1)
            shared = np.add.reduceat(sets[one][at] == together, np.concatenate(([0], np.cumsum(sizes[near])[:-1])), dtype=np.int64)
            found = near[100 * shared >= percent * (sizes[one] + sizes[near] - shared)]
            for i in found:
                yield int(ids[i]), int(ids[root])
            front += list(found)
            free = free[~np.isin(free, found)]


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group: doc_id, n_shingles, component_id, kept; one row per row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` in a hundred or more; a group is what links connect, and its smallest doc_id is
    kept.  Equal sets are one document to the search, whatever their number.  Texts without
    words have no shingles and link with nothing.
    """
    width = band_rows(percent)

    @F.pandas_udf("n_shingles long, first long, second long, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            s = shingles(text, words)
            if not len(s):
                rows.append((0, 0, 0, []))
                continue
            m = minima(s)[: FUNCTIONS // width * width].reshape(-1, width)
            band = np.zeros(len(m), np.uint64)
            for k in range(width):
                band = mixed(band + m[:, k] + np.uint64(k))
            whole = xxhash.xxh3_128_intdigest(s.tobytes())
            rows.append((len(s), (whole >> 64) - 2**63, (whole & (2**64 - 1)) - 2**63, band.view(np.int64)))
        release_memory()
        return pd.DataFrame(rows, columns=["n_shingles", "first", "second", "bands"])

    signed = written(docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "signed")
    copies = signed.where("n_shingles > 0").groupBy("n_shingles", "first", "second").agg(F.min("doc_id").alias("same"), F.first("bands").alias("bands"))
    banded = copies.select("same", F.posexplode("bands").alias("band", "key"))
    meeting = banded.groupBy("band", "key").agg(F.min("same").alias("a"), F.count("*").alias("n")).where("n > 1")
    edges = banded.join(meeting, ["band", "key"]).where("same > a").select("a", F.col("same").alias("b")).distinct()
    candidates = written(connected_components(edges), "candidates")
    links = _confirmed(docs, candidates, words, percent)
    return (
        signed.join(copies.select("n_shingles", "first", "second", "same"), ["n_shingles", "first", "second"], "left")
        .join(links, F.col("same") == F.col("id"), "left")
        .withColumn("component_id", F.coalesce("component", "same", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def _confirmed(docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """True groups (id, component) within sets of candidates (id, component); single documents are left out."""
    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # Document of block i meets every block: it goes to the pairs (i, j) and (j, i), smaller first.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (candidates.join(blocks, "component").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "component", "blocks", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .where("blocks = 1 OR i < j"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(candidates.select("id"), "id", "left_semi")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        pairs = list(linked_groups(group["id"].to_numpy(), [shingles(t, words) for t in group["text"]], percent))
        if len(group) > BLOCK // 4:
            release_memory()
        return pd.DataFrame(pairs, columns=["id", "component"], dtype="int64").assign(whole=group["blocks"].iloc[0] == 1)

    found = written(texts.join(placed, "id").groupBy("component", "i", "j").applyInPandas(link, "id long, component long, whole boolean"), "links")
    within, across = found.where("whole").drop("whole"), found.where("NOT whole")
    if across.isEmpty():
        return within
    return within.unionByName(connected_components(across.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id.

    Repeated rows become one.  Documents without words or without a doc_id stay.
    """
    others = near_duplicate_groups(docs, words, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")
