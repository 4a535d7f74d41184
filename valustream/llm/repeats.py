"""Passages that occur elsewhere in the corpus, found by sorting suffixes.

Comparing every position of a corpus with every other needs no global suffix array.  Each
window of ``length`` bytes has an anchor, the substring in it with the smallest hash, and equal
windows have equal anchors, and equal keys: hashes of most of their bytes around the anchor.  Only
around keys that occur twice are bytes gathered, by key, and there a suffix array says which
positions have an earlier match of full length.  A key with more bytes than one array should hold, as of
a passage that very many texts quote in their own words, has its windows compared one by one, by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valustream.llm.shared import release_memory, released, written
from valustream.llm.words import mixed

LENGTH = 400
#: Bytes of text that one suffix array covers; the windows of a key that has more are compared by digest.
ARRAY_BYTES = 1_500_000
#: An odd factor for polynomial hashes, and its inverse modulo 2 to the 64.
_FACTOR = 0x5851F42D4C957F2D
_BYTES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64)
_SPAN = 1 << 16


def _powers(factor: int) -> np.ndarray:
    steps = np.full(_SPAN + 1, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 2**64))


def _sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _POWERS[: len(data)], dtype=np.uint64)))


def _hashes(sums: np.ndarray, at: np.ndarray | slice, size: int) -> np.ndarray:
    """Hashes of the substrings of ``size`` bytes that start ``at``."""
    if isinstance(at, slice):
        return mixed((sums[size:] - sums[:-size]) * _INVERSES[: len(sums) - size])
    return mixed((sums[at + size] - sums[at]) * _INVERSES[at])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    low, done = values, 1
    while done < width:
        step = min(done, width - done)
        low, done = np.minimum(low[:-step], low[step:]), done + step
    return low


def anchors(text: bytes, length: int) -> np.ndarray:
    """Where the windows of a text are anchored: rows of anchor hash, key, first and last window start.

    Windows of one anchor form two runs, those with most of the window before it and the rest.
    A run's windows all hold the same substring of five eighths of their length; its hash is the key.
    """
    size, out = length // 4, []
    reach = (length - size) // 2
    for at in range(0, max(0, len(text) - length + 1), _SPAN - length + 1):
        data = np.frombuffer(text[at : at + _SPAN], np.uint8)
        if len(data) < length:
            break
        sums = _sums(data)
        h = _hashes(sums, slice(None), size)
        # 47 bits of hash order the substrings; 17 bits of position make the leftmost of equals the smallest.
        order = h >> np.uint64(17) << np.uint64(17) | np.arange(len(h), dtype=np.uint64)
        chosen = (_lowest(order, length - size + 1) & np.uint64(2**17 - 1)).astype(np.int64)
        starts = np.arange(len(chosen))
        late = chosen - starts >= reach
        first = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (late[1:] != late[:-1]))))
        last = np.append(first[1:], len(chosen)) - 1
        anchor = chosen[first]
        key = _hashes(sums, np.where(late[first], anchor - reach, anchor), size + reach) + late[first].astype(np.uint64)
        out.append(np.stack([h[anchor].view(np.int64), key.view(np.int64), first + at, last + at], 1))
    return np.concatenate(out) if out else np.empty((0, 4), np.int64)


def _ordered(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of the pairs (high, low), then of position; and where in it a new pair begins."""
    n = len(high)
    if n <= 1 << 21 and high.max(initial=0) < 1 << 21 and low.max(initial=0) < 1 << 21:
        # Both ranks and the position fit one integer, and sorting plain integers is fastest.
        packed = np.sort(high << 42 | low << 21 | np.arange(n))
        at, pair = packed & ((1 << 21) - 1), packed >> 21
        return at, np.concatenate(([True], pair[1:] != pair[:-1]))
    at = np.lexsort((low, high))
    return at, np.concatenate(([True], (high[at][1:] != high[at][:-1]) | (low[at][1:] != low[at][:-1])))


def earlier_matches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``starts`` (rising): whether its ``length`` bytes start at another of them, and at an earlier one.

    Suffixes are put in the order of their first ``length`` bytes, ranks doubling in depth; those
    that agree so far are neighbours, in the order of position.  A position's longest previous
    factor is the longer match with the previous or next smaller position in suffix order, so it
    reaches ``length`` exactly if the position isn't the first of its neighbours.
    """
    data = data.astype(np.int64)
    pair = lambda x, step: (x, np.concatenate((x[step:], np.zeros(min(step, len(x)), np.int64)))[: len(x)])
    two = data << 8 | pair(data, 1)[1]
    rank, depth = two, 2
    while 2 * depth < length:
        at, new = _ordered(*pair(rank, depth))
        rank = np.empty(len(at), np.int64)
        rank[at] = np.cumsum(new) - 1
        depth *= 2
    at, new = _ordered(rank[starts], rank[starts + length - depth])
    alone = new & np.append(new[1:], True)
    again, earlier = np.empty(len(at), bool), np.empty(len(at), bool)
    again[at], earlier[at] = ~alone, ~new
    return again, earlier


def _runs(rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring positions within one row: row, first, last."""
    new = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (at[1:] != at[:-1] + 1)))) if len(at) else np.empty(0, int)
    return rows[new], at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Window starts to remove: (row, spans), spans being (first, last) starts in bytes.

    ``row`` is the hash of doc_id and text.  With ``keep_first`` a window stays if none equal to
    it comes earlier, by doc_id and position, and equal rows are searched as one; otherwise all
    that occur twice go.
    """
    rows = docs.where(F.octet_length("text") >= length).select(row_id().alias("row"), "doc_id", "text")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [anchors(t.encode("utf-8", "replace"), length) for t in part["text"]]
                out = pd.DataFrame(np.concatenate(found), columns=["anchor", "key", "first", "last"]).drop(columns="anchor")
                yield out.assign(row=np.repeat(part["row"].to_numpy(), list(map(len, found))))

    anchored = written(rows.select("row", "text").mapInPandas(lambda b: released(find(b)), "key long, first int, last int, row long"), "anchors")
    # Written, so that both sides of the join are plain shuffles, of which Spark parts frequent keys.
    twice = written(anchored.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "keys")
    places = anchored.join(twice, "key").groupBy("row").agg(F.collect_set(F.struct("key", "first", "last")).alias("places"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                out = []
                for row, doc_id, text, own in batch.iloc[at : at + 100][["row", "doc_id", "text", "places"]].itertuples(index=False):
                    raw = text.encode("utf-8", "replace")
                    seen: dict[bytes, int] = {}
                    for key, first, last in sorted((p["key"], p["first"], p["last"]) for p in own):
                        here = raw[first : last + length]
                        if here in seen:  # a text that repeats itself sends its bytes once
                            out[seen[here]][-1] = True
                            out.append([key, row, doc_id, first, last, b"", True])
                        else:
                            seen[here] = len(out)
                            out.append([key, row, doc_id, first, last, here, False])
                yield pd.DataFrame(out, columns=["key", "row", "doc_id", "first", "last", "bytes", "again"])

    near = rows.join(places, "row").mapInPandas(lambda b: released(gather(b)), "key long, row long, doc_id long, first int, last int, bytes binary, again boolean")

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_keys(batches):
            if keep_first:
                group = group.drop_duplicates(["key", "row", "first"], ignore_index=True)
            copy, texts = pd.factorize(group["bytes"])
            new = ~group["bytes"].duplicated().to_numpy()
            often = (np.bincount(copy, minlength=len(texts)) > 1) | (np.bincount(copy, group["again"], len(texts)) > 0)
            sizes = np.array([len(t) for t in texts])
            windows = sizes - length + 1
            within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            again, earlier = earlier_matches(np.frombuffer(b"".join(texts), np.uint8), within + np.repeat(np.cumsum(sizes) - sizes, windows), length)
            of, first, last = _runs(np.repeat(np.arange(len(texts)), windows)[gone := earlier if keep_first else again], within[gone])
            # The first of equal stretches loses what the array found; the others are repeats from end to end.
            whole = ~new if keep_first else often[copy]
            ends = group[whole][["row", "first", "last"]]
            part = pd.DataFrame({"copy": of, "from": first, "to": last}).merge(group[~whole].assign(copy=copy[~whole]), on="copy")
            yield pd.concat([ends, pd.DataFrame({"row": part["row"], "first": part["first"] + part["from"], "last": part["first"] + part["to"]})])

    near = written(near.withColumn("size", F.octet_length("bytes")), "stretches")
    twins, own = near.where("size = 0"), near.where("size > 0")
    # At most one key for each ``ARRAY_BYTES`` of text.
    large = F.broadcast(written(own.groupBy("key").agg(F.sum("size").alias("n")).where(F.col("n") > ARRAY_BYTES).select("key"), "large-keys"))
    ordered = own.join(large, "key", "left_anti").drop("size").repartition("key").sortWithinPartitions("key", "doc_id", "row", "first")
    found = (
        twins.select("row", "first", "last")
        .unionByName(ordered.mapInPandas(lambda b: released(match(b)), "row long, first int, last int"))
        .unionByName(_equal_windows(own.join(large, "key", "left_semi"), length, keep_first))
    )
    return found.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _equal_windows(stretches: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """What :func:`repeated_spans` finds in these stretches, by a 128-bit digest of each window.

    Digests are counted where they lie before they travel, so a window in very many texts burdens no task.
    """
    start = F.explode(F.sequence(F.lit(0), F.col("last") - F.col("first"))).alias("at")
    windows = stretches.select("row", "doc_id", "first", "bytes", "again", start).select(
        F.unhex(F.md5(F.substring("bytes", F.col("at") + 1, F.lit(length)))).alias("digest"),
        F.struct("doc_id", "row", (F.col("first") + F.col("at")).alias("first")).alias("place"), "again")
    windows = written(windows, "windows")
    equal = windows.groupBy("digest").agg(F.count("*").alias("n"), F.min("place").alias("earliest")).where("n > 1")
    if keep_first:
        gone = windows.join(written(equal, "equal-windows"), "digest").where(~F.col("place").eqNullSafe(F.col("earliest")))
    else:
        gone = windows.join(written(equal, "equal-windows"), "digest", "left").where("again OR n > 1")
    return gone.select("place.row", "place.first", F.col("place.first").alias("last"))


def _whole_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by key, in pieces of about ``ARRAY_BYTES`` that never part a key's rows."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            if size >= ARRAY_BYTES:
                edge = part["key"].to_numpy() != held[-1]["key"].iloc[-1]
                if edge.any():
                    cut = int(edge.argmax())
                    yield pd.concat([*held, part.iloc[:cut]], ignore_index=True)
                    held, size, part = [], 0, part.iloc[cut:]
            held.append(part)
            size += part["bytes"].map(len).sum()
    if size:
        yield pd.concat(held, ignore_index=True)


def row_id():
    return F.xxhash64("doc_id", "text")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (start, end) in order, those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _whole_letters(raw: bytes, start: int, end: int) -> tuple[int, int]:
    """The largest part of a span of UTF-8 bytes that cuts no letter."""
    while start < end and raw[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(raw) and raw[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, whole_letters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` bytes of each text, ``n_bytes``, ``n_removed`` and ``n_spans``, replacing such columns.

    Removes every byte of each window of ``length`` bytes that occurs elsewhere, in the same text
    or another, judged on the texts as given; ``keep_first`` leaves the earliest occurrence.  With
    ``whole_letters`` a letter that a passage covers in part stays, so that what is kept is text.
    Texts shorter than a window, empty or null stay as they are; null counts as empty.
    """
    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans, strict=True):
            raw, kept, at, n = (text or "").encode("utf-8", "replace"), [], 0, 0
            for start, end in _merged([(s["first"], s["last"] + length) for s in (own if own is not None else ())]):
                if whole_letters:
                    start, end = _whole_letters(raw, start, end)
                kept.append(raw[at:start])
                at, n = end, n + 1
            whole = b"".join([*kept, raw[at:]])
            out.append((whole, len(raw) - len(whole), n))
        release_memory()
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    spans = written(repeated_spans(docs, length, keep_first), "spans").withColumnsRenamed({"row": "_found", "spans": "_spans"})
    joined = docs.drop("kept", "n_bytes", "n_removed", "n_spans").withColumn("_row", row_id()).join(spans, F.col("_row") == F.col("_found"), "left")
    if keep_first:
        # Equal rows share their spans, which leave the first occurrence; all but one of the rows are repeats from end to end.
        later = (F.row_number().over(Window.partitionBy("_row").orderBy("_row")) > 1) & (F.octet_length("text") >= length)
        whole = F.array(F.struct(F.lit(0).alias("first"), (F.octet_length("text") - length).alias("last")))
        joined = joined.withColumn("_later", later).withColumn("_spans", F.when(F.col("_later"), whole).otherwise(F.col("_spans"))).drop("_later")
    return (joined.withColumn("_cut", cut("text", "_spans")).select("*", "_cut.*")
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).drop("_row", "_found", "_spans", "_cut"))
