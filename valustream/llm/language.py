"""Language identification by rank-order n-gram profiles.

A language's profile ranks its most frequent letter n-grams.  A document gets the language
whose profile its own ranking is least out of place with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and of a document those that are compared.
PROFILE_GRAMS = 300
LONGEST_GRAM = 3
#: Documents of each language that profiles are learned from.
SAMPLE_DOCUMENTS = 1000
#: Parts that each language's documents are first chosen within.
LANGUAGE_PARTS = 64
#: Answer for texts without letters.
UNDETERMINED = "und"


#: For every code point, whether it is a letter.
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
#: Characters of a text that are counted at a time.
SLICE = 200_000


def _slices(text: str) -> Iterator[str]:
    """The text in parts that end where no letter stands, so that no n-gram is cut."""
    at = 0
    while at < len(text):
        end = next((i for i in range(at + SLICE, len(text)) if not LETTERS[ord(text[i])]), len(text))
        yield text[at:end]
        at = end


def _slice_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    c = np.where(LETTERS[c], c, 0)
    c = c[np.concatenate(([True], (c[1:] != 0) | (c[:-1] != 0)))]
    three = (c[:-2] | c[1:-1] << 21 | c[2:] << 42)[c[1:-1] != 0]
    return np.unique(np.concatenate((c[c != 0], c[:-1] | c[1:] << 21, three)), return_counts=True)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 letters, case ignored, with counts.

    A gram is one integer of 21 bits a letter; a run of other characters is a single 0, so
    grams also record where words begin and end.
    """
    grams, counts = _slice_counts(text[:0])
    for part in _slices(text):
        own, n = _slice_counts(part)
        if not len(grams):
            grams, counts = own, n
            continue
        grams, at = np.unique(np.concatenate((grams, own)), return_inverse=True)
        counts = np.bincount(at, np.concatenate((counts, n))).astype(np.int64)
    return grams, counts


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent grams first; equal counts in the order of the grams."""
    if len(grams) > PROFILE_GRAMS:
        least = np.partition(counts, -PROFILE_GRAMS)[-PROFILE_GRAMS]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:PROFILE_GRAMS]


def learn_profiles(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, np.ndarray]:
    """Ranked n-grams of each language, from ``docs`` with doc_id, text and lang.

    Learns from at most ``sample_documents`` documents of each language, chosen by a hash of
    their ids.  Rows without text or language teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Parts of a language are cut down first, so that no task sorts all documents of a common one.
    first = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy("place", "doc_id"))
    place = F.xxhash64("doc_id")
    chosen = (known.select("doc_id", "lang", place.alias("place"), F.pmod(place, F.lit(LANGUAGE_PARTS)).alias("part")).distinct()
              .withColumn("n", first("lang", "part")).where(F.col("n") <= sample_documents)
              .withColumn("n", first("lang")).where(F.col("n") <= sample_documents).select("doc_id", "lang"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = gram_counts(" ".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    counted = known.join(chosen, ["doc_id", "lang"]).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(frequent)).where(F.col("rank") <= PROFILE_GRAMS))
    rows = top.select("lang", "rank", "gram").toPandas().sort_values(["lang", "rank"])
    return {lang: g.to_numpy() for lang, g in rows.groupby("lang")["gram"]}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred and score, replacing columns of these names.

    ``score`` is 1 less the out-of-place distance as a share of the greatest possible one.
    Texts that are null or hold no letter, and every text if there are no profiles, get
    ``und`` and 0.  Ties go to the language that comes first by name.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([profiles[x] for x in names])) if names else np.empty(0, np.int64)
    rank = np.full((len(names), len(grams) + 1), PROFILE_GRAMS, np.int32)  # the last column: any other gram
    for i, x in enumerate(names):
        rank[i, np.searchsorted(grams, profiles[x])] = np.arange(len(profiles[x]))

    def one(text: str | None) -> tuple[str, float]:
        if not text or not names:
            return UNDETERMINED, 0.0
        own = _ranked(*gram_counts(text))
        if not len(own):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        places = rank[:, np.where(grams[at] == own, at, len(grams))]
        moved = np.where(places < PROFILE_GRAMS, np.abs(places - np.arange(len(own))), PROFILE_GRAMS).sum(1)
        best = int(moved.argmin())
        return names[best], 1 - float(moved[best]) / (PROFILE_GRAMS * len(own))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    return docs.drop("lang_pred", "score").withColumn("_found", predict("text")).select("*", "_found.*").drop("_found")
