"""Pack tokenised documents into training sequences, next to the documents most like them.

Documents are sorted by wording and dealt into shards, so that those most alike meet wherever
they were stored.  Each shard has a BM25 inverted index over its tokens.  A seed document is the
query; its best unused neighbours follow it until the sequence is full.  The document that
overruns the sequence is cut, and its rest opens the next one as the new seed.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress, filterfalse, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valustream.llm.shared import NO_ID, release_memory, spread_sample, written

SEQUENCE_TOKENS = 4096
#: A shard holds about so many documents, or fewer if they have more tokens than this.
SHARD_DOCUMENTS = 4096
SHARD_TOKENS = 8_000_000
#: Bits of the key that sorts documents by wording, and counters that tokens share for it.
KEY_BITS = 20
COUNTERS = 2048
#: Documents that the key is learned from, and how many tokens of each.
SAMPLE_DOCUMENTS = 4096
SAMPLE_TOKENS = 4096
#: Pieces of text a worker keeps the tokens of, and how many it encodes in one call.
REMEMBERED_PIECES = 500_000
PIECES_A_CALL = 20_000
#: Lower-case letters outside ASCII that need no normalising.
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Kinds of bytes in plain pieces.  The tokenizer splits a piece where the kind changes, and after every digit.
#: Apostrophes may take letters along, and < may begin a special token, so neither is plain.
LETTER, MARK, DIGIT = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
KINDS[list(f"abcdefghijklmnopqrstuvwxyz{ACCENTED}".encode())] = LETTER
KINDS[list(b"!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~")] = MARK
KINDS[list(b"0123456789")] = DIGIT
#: Added to the code point of a word's last symbol, and how many symbols the tokenizer's model takes at a time.
LAST = 512
SYMBOLS_A_CALL = 500
#: The end of a word before a mark, where the tokenizer always splits.
WORD_END = r"([a-z])([!-&(-/:;=-@\[-`{-~])"
#: Bytes of text that a worker takes apart at a time.
PART_BYTES = 6_000_000
#: Tokens of a shard that have a weight for every document.
COMMON_TOKENS = 512
#: Rows that a packed shard is handed over in at a time.
ROWS_AT_ONCE = 500
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _models(path: str) -> tuple:
    """The tokenizer, its model for words in a row, the symbols in each token, and the symbol of each byte.

    A worker loads them once for all its tasks.
    """
    from tokenizers import Tokenizer, models

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.get_vocab_size() > 2**16:
        raise ValueError(f"{path} has more than 65,536 tokens")
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary = {_joined(token, model["end_of_word_suffix"]): i for token, i in model["vocab"].items()}
    merges = [tuple(_joined(token, model["end_of_word_suffix"]) for token in pair) for pair in model["merges"]]
    sizes = np.zeros(2**16, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    symbols = np.arange(256, dtype="<u4")
    for c in ACCENTED:
        symbols[list(c.encode())] = [ord(s) for s in tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]]
    return tokenizer, Tokenizer(models.BPE(vocabulary, merges)), sizes, symbols


class WordTokens:
    """Token ids, as 16-bit bytes, of pieces of text between white space.

    The tokenizer drops white space and splits words from marks, so a text's ids are those of
    its pieces in turn.  Pieces that were used last are remembered.  Those of plain letters, digits and
    marks go straight to the tokenizer's model, as nothing in them is left to normalise.  It takes many
    words in one string: the last symbol of each is one of its own, which no merge joins to the next word.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer, self.words, self.sizes, self.symbols = _models(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[str | None], end: int) -> list[bytes]:
        """Ids of whole texts, each followed by ``end``; a null text is empty."""
        return self.encode_column(pa.array(texts, pa.string()), end).to_pylist()

    def encode_column(self, texts: pa.Array, end: int) -> pa.Array:
        """Like :meth:`encode`, for a column of texts.  Each distinct piece is looked up once."""
        # A to Z go in lower case, and marks apart from the word before them, unless special tokens may be named.
        texts = pc.fill_null(texts, "")
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_END, r"\1 \2")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))
        pieces = split.flatten().dictionary_encode()
        ids = self._known(pieces.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        found = pa.array(ids, pa.binary()).take(pieces.indices)
        offsets = np.zeros(len(texts) + 1, np.int32)
        if len(found):
            offsets[1:] = np.frombuffer(found.buffers()[1], np.int32)[split.value_lengths().to_numpy().cumsum(dtype=np.int64)]
        whole = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), found.buffers()[2]])
        return pc.binary_join_element_wise(whole, np.uint16(end).tobytes(), b"")

    def _known(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of distinct pieces."""
        self._learn(list(filterfalse(self.known.__contains__, pieces)))
        ids = [self.known[piece] for piece in pieces]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = dict(zip(pieces, ids, strict=True))
        return ids

    def _learn(self, new: list[bytes]) -> None:
        if b"" in new:  # white space at the start or end of a text
            new.remove(b"")
            self.known[b""] = b""
        if not new:
            return
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(new), np.uint8)
        kinds = KINDS[data]
        plain = np.minimum.reduceat(kinds, ends - sizes) > 0
        last = (kinds != np.append(kinds[1:], 0)) | (kinds == DIGIT)
        last[ends - 1] = True
        own = np.repeat(plain, sizes)
        ids = self._word_ids(self.symbols[data[own]], last[own])
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes[plain]), "right") * ids.itemsize
        raw, cuts = ids.tobytes(), cuts.tolist()
        self.known |= zip(compress(new, plain), map(raw.__getitem__, map(slice, [0, *cuts], cuts)))
        others = list(compress(new, ~plain))
        for at in range(0, len(others), PIECES_A_CALL):
            part = others[at : at + PIECES_A_CALL]
            found = self.tokenizer.encode_batch_fast([piece.decode("utf-8", "replace") for piece in part], add_special_tokens=False)
            self.known |= {piece: array("H", own.ids).tobytes() for piece, own in zip(part, found, strict=True)}

    def _word_ids(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Ids of words in a row, whose last symbols are marked."""
        text = (symbols + LAST * last.astype("<u4")).tobytes().decode("utf-32-le")
        ends = np.flatnonzero(last) + 1
        cuts = [0, *np.unique(ends[np.searchsorted(ends, np.arange(SYMBOLS_A_CALL, len(text), SYMBOLS_A_CALL))]).tolist(), len(text)]
        found = self.words.encode_batch_fast([text[a:b] for a, b in pairwise(cuts)], add_special_tokens=False)
        return np.concatenate([np.array(part.ids, np.uint16) for part in found])


def _joined(token: str, suffix: str) -> str:
    """A token of the vocabulary with its last symbol marked instead of followed by ``suffix``."""
    word = token.removesuffix(suffix)
    return word[:-1] + chr(ord(word[-1]) + LAST) if word and word != token else token


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and number of rows of stretches with at most PART_BYTES of text, or of one row."""
    start, filled = 0, 0
    for at, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if at > start and filled + size > PART_BYTES:
            yield start, at - start
            start, filled = at, 0
        filled += size
    if start < len(texts):
        yield start, len(texts) - start


def _profiles(docs: Iterable[np.ndarray]) -> np.ndarray:
    """How often each document uses the tokens of each counter, on a logarithmic scale."""
    return np.log1p(np.stack([np.bincount(d % COUNTERS, minlength=COUNTERS) for d in docs]).astype(np.float32))


@dataclass(frozen=True)
class WordingKey:
    """Key by which documents of similar wording sort together.

    Each bit tells on which side of the median a document lies in one of the directions in which
    wordings differ most, the strongest first.
    """

    weights: np.ndarray
    directions: np.ndarray
    medians: np.ndarray

    @classmethod
    def learned(cls, docs: list[np.ndarray]) -> WordingKey:
        x = _profiles(docs)
        weights = np.log((len(x) + 1) / ((x > 0).sum(0) + 0.5)).astype(np.float32)
        x = _unit(x * weights)
        apart = x - x.mean(0)
        directions = np.linalg.eigh(apart.T @ apart)[1][:, : -KEY_BITS - 1 : -1]
        return cls(weights, directions, np.median(x @ directions, 0))

    def keys(self, docs: Iterable[np.ndarray]) -> np.ndarray:
        return (_unit(_profiles(docs) * self.weights) @ self.directions > self.medians) @ (1 << np.arange(KEY_BITS)[::-1])


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class Bm25Index:
    """Inverted index over the tokens of a shard's documents.

    The commonest tokens, which most documents hold, have a table with a weight for every document
    instead of a list of those that hold them.  Its weights are whole numbers of a unit so small that
    no document's sum is rounded noticeably, and so large that none overflows.
    """

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75) -> None:
        lengths = np.array([len(d) for d in docs], np.int64)
        kind, bits = (np.uint32, 16) if len(docs) <= 2**16 else (np.uint64, 32)
        codes = np.concatenate(docs).astype(kind) << kind(bits) | np.repeat(np.arange(len(docs), dtype=kind), lengths)
        codes, counts = np.unique(codes, return_counts=True)
        token, self.doc = codes >> kind(bits), (codes & kind(2**bits - 1)).astype(np.int32)
        self.starts = np.searchsorted(token, np.arange(2**16 + 1))
        holders = np.diff(self.starts)
        self.idf = np.log1p((len(docs) - holders + 0.5) / (holders + 0.5))
        norm = k1 * (1 - b + b * lengths / lengths.mean())
        self.weight = self.idf[token] * counts * (k1 + 1) / (counts + norm[self.doc])
        self.size, self.left = len(docs), np.arange(len(docs))
        common = np.argsort(-holders, kind="stable")[:COMMON_TOKENS]
        self.row = np.full(2**16, -1)
        self.row[common] = np.arange(len(common))
        row = self.row[token]
        listed = row < 0
        doc, weight = self.doc[~listed], self.weight[~listed]
        self.table = np.zeros((len(common), len(docs)), np.int32)
        self.unit = np.bincount(doc, weight).max() / 2**30
        self.table[row[~listed], doc] = np.rint(weight / self.unit)
        self._keep_listed(listed)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Score of every document for the distinct tokens of ``query``."""
        held = np.zeros(2**16, bool)
        held[query] = True
        tokens = np.flatnonzero(held)
        rows = self.row[tokens]
        common = np.zeros(len(self.left), np.int32)
        for row in rows[rows >= 0].tolist():
            common += self.table[row]
        tokens = tokens[rows < 0]
        spans = [slice(a, b) for a, b in zip(self.starts[tokens].tolist(), self.starts[tokens + 1].tolist(), strict=True)]
        found = np.zeros(self.size)
        if spans:
            found += np.bincount(np.concatenate([self.doc[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), self.size)
        found[self.left] += common * self.unit
        return found

    def keep(self, wanted: np.ndarray) -> None:
        """Forget the documents that are not ``wanted``; the others' scores stay the same."""
        self._keep_listed(wanted[self.doc])
        kept = wanted[self.left]
        self.left, self.table = self.left[kept], np.compress(kept, self.table, axis=1)

    def _keep_listed(self, kept: np.ndarray) -> None:
        self.starts = np.concatenate([[0], np.cumsum(kept)])[self.starts]
        self.doc, self.weight = self.doc[kept], self.weight[kept]


def _nearest(scores: np.ndarray, lengths: np.ndarray, space: int) -> np.ndarray:
    """The documents with the best scores, the first of equals first, until their lengths add up to more than ``space``."""
    few = 64
    while few < len(scores):
        # All documents as good as the last of a few; mostly these are enough, and the others need no sorting.
        best = np.flatnonzero(scores >= np.partition(scores, -few)[-few])
        if lengths[best].sum() > space:
            break
        few *= 8
    else:
        best = np.arange(len(scores))
    near = best[np.argsort(-scores[best], kind="stable")]
    return near[: np.searchsorted(np.cumsum(lengths[near]), space) + 1]


def retrieval_order(docs: list[np.ndarray], room: int) -> list[int]:
    """Order in which documents are strung together: each seed, then the neighbours that fill its sequence."""
    index, lengths = Bm25Index(docs), np.array([len(d) for d in docs])
    unused, order, filled, seed = np.ones(len(docs), bool), [0], lengths[0], 0
    unused[0] = False
    left = np.arange(1, len(docs))
    indexed = len(docs)
    while len(left):
        if len(left) < 0.8 * indexed:
            index.keep(unused)
            indexed = len(left)
        space = -filled % room or room
        taken = left[_nearest(index.scores(docs[seed])[left], lengths[left], space)]
        order += taken.tolist()
        filled += lengths[taken].sum()
        unused[taken] = False
        left, seed = left[unused[left]], taken[-1]
    return order


def _cuts(total: int, room: int) -> np.ndarray:
    """Ends of the sequences in ``total`` tokens: full ones, then a rest of falling powers of two."""
    rest = total % room
    tail = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.cumsum([room] * (total // room) + tail)


def packed_shard(ids: list[int], docs: list[np.ndarray], room: int, first: int) -> Iterator[pd.DataFrame]:
    """Pieces of a shard's documents, with sequences numbered from ``first``."""
    order, at, sequence, offset, rows = retrieval_order(docs, room), 0, first, 0, []
    ends = _cuts(sum(map(len, docs)), room).tolist()
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    for d in order:
        start, tokens = 0, docs[d]
        while start < len(tokens):
            length = min(len(tokens) - start, ends[sequence - first] - at)
            rows.append((ids[d], start, length, tokens[start : start + length].astype("<u4").tobytes(), len(tokens), sequence, offset))
            start, at, offset = start + length, at + length, offset + length
            if at == ends[sequence - first]:
                sequence, offset = sequence + 1, 0
            if len(rows) == ROWS_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
    yield pd.DataFrame(rows, columns=columns)


def sharded(tokens: DataFrame) -> DataFrame:
    """``tokens`` (doc_id, ids) with ``shard``, a number that documents of similar wording share.

    Shards are equal stretches of all documents in the order of their keys.  A key too common for
    one shard is spread over several.
    """
    chosen = spread_sample(tokens, F.xxhash64("doc_id", "ids"), SAMPLE_DOCUMENTS).select(F.substring("ids", 1, 2 * SAMPLE_TOKENS).alias("ids"))
    sample = [np.frombuffer(r.ids, np.uint16) for r in chosen.collect()]
    if not sample:
        return tokens.withColumn("shard", F.lit(0).cast("long"))
    wording = WordingKey.learned(sample)

    @F.pandas_udf("long")
    def key(ids: pd.Series) -> pd.Series:
        parts = [ids.iloc[at : at + 1000] for at in range(0, len(ids), 1000)]
        return pd.Series(np.concatenate([wording.keys(np.frombuffer(x, np.uint16) for x in part) for part in parts] or [np.empty(0, np.int64)]))

    keyed = tokens.withColumn("key", key("ids"))
    size = F.greatest(F.lit(1.0), F.octet_length("ids") / 2 * (SHARD_DOCUMENTS / SHARD_TOKENS))
    # At most one row a key, so one task can add them up.
    sizes = (keyed.groupBy("key").agg(F.sum(size).alias("size"))
             .withColumn("before", F.sum("size").over(Window.orderBy("key")) - F.col("size"))
             .withColumn("total", F.sum("size").over(Window.partitionBy())))
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) / (1 << 20)
    within = F.when(F.col("size") > SHARD_DOCUMENTS / 8, spread).otherwise(0.5)
    shard = F.floor((F.col("before") + F.col("size") * within) / F.col("total") * F.ceil(F.col("total") / SHARD_DOCUMENTS))
    return keyed.join(F.broadcast(sizes), "key").select("doc_id", "ids", shard.alias("shard"))


def pack(docs: DataFrame, tokenizer: str, end: int = 2, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers; every document
    ends with the token ``end``, so an empty or null text is that token alone.  Sequences hold
    ``room`` tokens, but for the last ones of a shard, whose lengths are powers of two, so
    nothing is padded.  Repeated rows are packed as often as they occur.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer)
        for batch in batches:
            for start, rows in _parts(batch["text"]):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays([part["doc_id"], words.encode_column(part["text"], end)], ["doc_id", "ids"])
        del words
        release_memory()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, ids, texts = -1, [], []
        for batch in batches:
            for own, doc_id, found in zip(batch["shard"].tolist(), batch["doc_id"].tolist(), batch["ids"], strict=True):
                if own != shard and ids:
                    yield from packed_shard(ids, texts, room, shard << 32)
                    ids, texts = [], []
                shard = own
                ids.append(doc_id)
                texts.append(np.frombuffer(found, np.uint16))
        if ids:
            yield from packed_shard(ids, texts, room, shard << 32)
        del ids, texts
        release_memory()

    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    tokens = written(named.mapInArrow(encode, "doc_id long, ids binary"), "tokens")
    dealt = sharded(tokens).repartition("shard").sortWithinPartitions("shard", "doc_id")
    return dealt.mapInPandas(run, PIECES).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
