"""Score texts with an interpolated bigram model whose mixture weights come from deleted counts.

Words and word pairs are counted over the whole corpus.  Each task hashes the words of a block
of documents and sends one sorted array of distinct keys to each counting group, which adds up
all blocks' counts and answers every block in its own order.  So a word that occurs everywhere
costs one key a block, and no table of words is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valustream.llm.shared import NO_ID, shuffle_partitions, written
from valustream.llm.words import mixed, word_hashes

#: Tokens of a block; a longer document is a block of its own.
BLOCK_TOKENS = 1_000_000
#: Counting groups for each shuffle partition; a task holds one group at a time.
PARTITION_GROUPS = 3
#: Contexts are grouped by the power of two of their count; 0 is for unseen ones.
BUCKETS = 20
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
#: What documents are for: scored only, held out to fit the weights, or counted for the fit too.
SCORED, DELETED, RETAINED = 0, 1, 2

_ASKED = "block long, deleted boolean, bucket int, words binary, n_words binary, pairs binary, n_pairs binary, docs binary"
_ANSWERS = "block long, deleted boolean, bucket int, words binary, pairs binary, retained_words binary, retained_pairs binary, docs binary, seen long, tokens long, retained_tokens long"


def _packed(x: np.ndarray) -> bytes:
    """Bytes of an integer array, lowest bytes of all values first, compressed."""
    return zstandard.compress(np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _sent(keys: np.ndarray) -> bytes:
    """The upper 48 bits of each key; its counting group makes up for most of the rest."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def _received(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").reshape(-1)


def _pairs(tokens: np.ndarray, starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts of the tokens, hashes of the distinct pairs, and the pair of each token.  A text's first context is an end."""
    before = np.concatenate((tokens[-1:], tokens[:-1]))  # every text's last token is the end
    before[starts] = tokens[-1]
    pairs, at = np.unique(before.astype(np.int64) << 32 | tokens, return_inverse=True)
    return before, mixed(mixed(words[pairs >> 32]) + words[pairs & 0xFFFFFFFF]), at


def _block_rows(block: int, ids: list[int], texts: list[np.ndarray], counted: list[bool], deleted: bool, groups: int) -> pa.RecordBatch:
    """What a block asks each counting group, and a row with the block's documents."""
    lengths = np.array([len(t) for t in texts], np.int64)
    words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
    # Frequent words get small numbers, which pack well.
    order = np.argsort(-np.bincount(tokens), kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    words, tokens = words[order], rank[tokens].astype(np.uint32)
    starts = np.cumsum(lengths) - lengths
    _, pairs, at = _pairs(tokens, starts, words)
    weight = np.repeat(np.array(counted, float), lengths)
    rows = []
    n_words, n_pairs = (np.bincount(x, weight, n).astype(np.uint32) for x, n in ((tokens, len(words)), (at, len(pairs))))
    own_words, own_pairs = words % np.uint64(groups), pairs % np.uint64(groups)
    by_words, by_pairs = np.argsort(own_words, kind="stable"), np.argsort(own_pairs, kind="stable")
    for g, (w, p) in enumerate(zip(np.split(by_words, np.searchsorted(own_words[by_words], np.arange(1, groups))),
                                   np.split(by_pairs, np.searchsorted(own_pairs[by_pairs], np.arange(1, groups))), strict=True)):
        if len(w) or len(p):
            rows.append((block, deleted, g, _sent(words[w]), _packed(n_words[w]), _sent(pairs[p]), _packed(n_pairs[p]), None))
    docs = b"".join(len(x).to_bytes(8, "little") + x for x in (np.array(ids, np.int64).tobytes(), _packed(lengths), words.tobytes(), _packed(tokens)))
    rows.append((block, deleted, -1 - block % groups, None, None, None, None, docs))
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, _ASKED.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _sums(keys: list[bytes], counts: list[bytes], deleted: np.ndarray) -> tuple[list[bytes], list[bytes | None], np.ndarray, np.ndarray]:
    """For each block its keys' counts over all blocks and over retained ones; then both by distinct key."""
    parts = [_received(k) for k in keys]
    distinct, at = np.unique(np.concatenate(parts), return_inverse=True)
    n = np.concatenate([_unpacked(c, np.uint32) for c in counts]).astype(float)
    lengths = [len(p) for p in parts]
    every = np.bincount(at, n, len(distinct)).astype(np.uint64)
    retained = np.bincount(at, n * ~np.repeat(deleted, lengths), len(distinct)).astype(np.uint64)
    places = np.split(at, np.cumsum(lengths)[:-1])
    return [_packed(every[p]) for p in places], [_packed(retained[p]) if d else None for p, d in zip(places, deleted, strict=True)], every, retained


def _counted(group: pd.DataFrame) -> pd.DataFrame:
    """Answers of one counting group; rows that carry documents pass unchanged."""
    columns = [c.split()[0] for c in _ANSWERS.split(", ")]
    if group["docs"].notna().any():
        return group.reindex(columns=columns)
    deleted = group["deleted"].to_numpy(bool)
    words, old_words, every, retained = _sums(list(group["words"]), list(group["n_words"]), deleted)
    pairs, old_pairs, _, _ = _sums(list(group["pairs"]), list(group["n_pairs"]), deleted)
    answers = group[["block", "deleted", "bucket"]].assign(words=words, pairs=pairs, retained_words=old_words, retained_pairs=old_pairs, docs=None, seen=None, tokens=None, retained_tokens=None)
    total = pd.DataFrame([(-1, False, int(group["bucket"].iloc[0]), None, None, None, None, None, int((every > 0).sum()), int(every.sum()), int(retained.sum()))], columns=columns)
    return pd.concat([answers, total], ignore_index=True)[columns]


class _Block:
    """A block's documents with the corpus counts of their words and pairs."""

    def __init__(self, rows: pd.DataFrame, groups: int, kind: str = "") -> None:
        data, parts, at = next(d for d in rows["docs"] if d is not None), [], 0
        while at < len(data):
            size = int.from_bytes(data[at : at + 8], "little")
            parts.append(data[at + 8 : at + 8 + size])
            at += 8 + size
        self.ids, lengths = np.frombuffer(parts[0], np.int64), _unpacked(parts[1], np.int64)
        words, self.tokens = np.frombuffer(parts[2], np.uint64), _unpacked(parts[3], np.uint32)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        before, pairs, at_pair = _pairs(self.tokens, self.starts, words)
        answers = rows[rows["docs"].isna()].sort_values("bucket")
        n_words, n_pairs = (self._ordered(k, [_unpacked(x, np.uint64) for x in answers[kind + c]], groups) for k, c in ((words, "words"), (pairs, "pairs")))
        self.word, self.context, self.pair = n_words[self.tokens], n_words[before], n_pairs[at_pair]

    @staticmethod
    def _ordered(keys: np.ndarray, answers: list[np.ndarray], groups: int) -> np.ndarray:
        out = np.empty(len(keys))
        out[np.argsort(keys % np.uint64(groups), kind="stable")] = np.concatenate(answers)
        return out

    def parts(self, tokens: int, seen: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket of each token's context, and the token's share after that context and in all text."""
        bucket = np.minimum(np.ceil(np.log2(self.context + 1)).astype(int), BUCKETS - 1)
        return bucket, self.pair / np.maximum(self.context, 1), self.word / max(tokens, 1)


def fit_weights(cells: pd.DataFrame, seen: int, rounds: int = 50) -> np.ndarray:
    """Weights of pair, word and uniform estimates for each bucket (buckets x 3), by expectation-maximisation.

    ``cells`` counts held-out tokens by bucket and by their two estimates, in eighths of powers
    of two.  A bucket without held-out tokens keeps even weights.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    if not len(cells):
        return weights
    bucket, n = cells["bucket"].to_numpy(), cells["n"].to_numpy(float)
    chance = np.stack([*(np.where(cells[c] > -9999, 2.0 ** (cells[c].to_numpy(float) / 8), 0) for c in ("pair", "word")), np.full(len(cells), 1 / (seen + 1))], 1)
    for _ in range(rounds):
        share = weights[bucket] * chance
        share *= (n / share.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)], 1) + 1e-3
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, role: Column) -> DataFrame:
    """Log10 probability of each whole text: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    ``role`` says what a row is for: ``SCORED`` only, or counted and either ``DELETED`` or
    ``RETAINED`` while the weights are fitted.  A text's tokens are its words, A to Z in lower
    case, and one end; a null text is empty.  ``base_score`` is that of single words with 0.1
    added to each count.  One row is returned for each row of ``docs``.
    """
    groups = PARTITION_GROUPS * shuffle_partitions(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: dict[bool, tuple[list, list, list]] = {False: ([], [], []), True: ([], [], [])}
        size = [0, 0]
        for batch in batches:
            for doc_id, text, role in zip(batch["doc_id"].to_pylist(), batch["text"], batch["role"].to_pylist(), strict=True):
                own = held[role == DELETED]
                for x, v in zip(own, (doc_id, np.append(word_hashes(text.as_py()), END), role != SCORED), strict=True):
                    x.append(v)
                size[role == DELETED] += len(own[1][-1])
                if size[role == DELETED] >= BLOCK_TOKENS:
                    yield _block_rows(block, *own, role == DELETED, groups)
                    block, held[role == DELETED], size[role == DELETED] = block + 1, ([], [], []), 0
        for deleted, own in held.items():
            if own[0]:
                yield _block_rows(block, *own, deleted, groups)
                block += 1

    asked = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", role.alias("role")).mapInArrow(blocks, _ASKED)
    answers = written(asked.groupBy("bucket").applyInPandas(_counted, _ANSWERS), "counts")
    seen, tokens, retained = (int(x or 0) for x in answers.agg(F.sum("seen"), F.sum("tokens"), F.sum("retained_tokens")).first())

    def cells(rows: pd.DataFrame) -> pd.DataFrame:
        bucket, *chances = _Block(rows, groups, "retained_").parts(retained, seen)
        pair, word = (np.where(c > 0, np.round(8 * np.log2(np.maximum(c, 1e-300))), -9999).astype(int) for c in chances)
        return pd.DataFrame({"bucket": bucket, "pair": pair, "word": word}).value_counts().rename("n").reset_index()

    answered = answers.where("block >= 0")
    held_out = answered.where("deleted").groupBy("block").applyInPandas(cells, "bucket int, pair int, word int, n long")
    weights = fit_weights(held_out.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas(), seen)

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        b = _Block(rows, groups)
        bucket, pair, word = b.parts(tokens, seen)
        w = weights[bucket]
        total = lambda x: np.add.reduceat(x, b.starts)
        return pd.DataFrame({
            "doc_id": b.ids, "n_tokens": b.lengths, "n_known": total((b.word > 0).astype(np.int64)), "train_tokens": tokens,
            "base_score": total(np.log10((b.word + 0.1) / (tokens + 0.1 * (seen + 1)))),
            "score": total(np.log10(w[:, 0] * pair + w[:, 1] * word + w[:, 2] / (seen + 1)))})

    return answered.groupBy("block").applyInPandas(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
