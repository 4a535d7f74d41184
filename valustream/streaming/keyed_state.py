"""Streaming jobs that remember earlier records, in the state that Spark keeps in the checkpoint.

Nothing here is ever too late.  Landed copies of a record are dropped by a set of all offsets seen,
a bit each, instead of by a time limit; so a record counts once, whenever and in whichever file it lands.
Each micro-batch writes the new results of the keys it touched to ``out_dir/updates``, partitioned
by micro-batch, so that repeating one after a crash replaces what it wrote.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valustream.functions.avro import decode_value
from valustream.functions.vectors import is_finite_vector, vector_sum
from valustream.operators.messages import decodable
from valustream.schemas import N_DATES, RECORD_ID
from valustream.sinks.files import latest_by_key, overwrite_batch, read_batches
from valustream.sources.log import read_log
from valustream.streaming.source import bind_output, log_stream, run

#: Offsets of one broker partition that share a set of bits.
BLOCK = 1 << 16
SESSION_GAP_US = 30 * 60 * 1_000_000


class SeenOffsets:
    """The offsets seen in one block of a broker partition: packed to a few bytes when all or few were."""

    def __init__(self, packed: bytes | None = None):
        self.bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)) if packed else np.zeros(BLOCK, np.uint8)

    def add(self, offsets: np.ndarray) -> np.ndarray:
        """Add offsets; True for each that is new, the first of equal ones."""
        at = offsets % BLOCK
        new = np.zeros(len(at), bool)
        new[np.unique(at, return_index=True)[1]] = True
        new &= self.bits[at] == 0
        self.bits[at] = 1
        return new

    def packed(self) -> bytes:
        return zlib.compress(np.packbits(self.bits).tobytes())


def without_landed_copies(stream: DataFrame) -> DataFrame:
    """Each record of the stream once, however many copies of it land and when.

    A stream without segments comes from brokers, which hand out each record once.
    """
    if "segment" not in stream.columns:
        return stream
    columns = stream.columns

    def unseen(_, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = SeenOffsets(state.get[0] if state.exists else None)
        for chunk in chunks:
            yield chunk.loc[seen.add(chunk["offset"].to_numpy()), columns]
        state.update((seen.packed(),))

    blocks = stream.withColumn("_block", F.floor(F.col("offset") / BLOCK)).groupBy("topic", "partition", "_block")
    return blocks.applyInPandasWithState(unseen, stream.schema, "seen binary", "append", "NoTimeout")


def _with_segment(stream: DataFrame) -> DataFrame:
    """The stream with a segment column, -1 for records from brokers."""
    return stream if "segment" in stream.columns else stream.withColumn("segment", F.lit(-1))


# ----------------------------------------------------------------------------------------
# Counts per batch, reported with the query's progress
# ----------------------------------------------------------------------------------------

def record_counts_stream(
    spark: SparkSession, landing: str | DataFrame, out_dir: str, checkpoint: str, by_scenario: bool = False,
    trigger: str = "available-now", name: str = "record-counts", wait: bool = True,
):
    """Count the records of every segment or, with ``by_scenario``, its decodable ones per scenario.

    The query's progress reports the number of records that each micro-batch brought, copies left out, as the
    metric ``received``; it is gathered on the way, without a second pass.  Read the counts with
    :func:`read_record_counts`.
    """
    bind_output(spark, out_dir, checkpoint)
    stream = log_stream(spark, landing) if isinstance(landing, str) else landing
    wanted = stream.select(*RECORD_ID, *(["key", "value"] if by_scenario else []), *[c for c in stream.columns if c == "segment"])
    unique = without_landed_copies(wanted).observe("received", F.count(F.lit(1)).alias("records"))

    def process(batch: DataFrame, epoch_id: int) -> None:
        recs = decodable(_with_segment(batch), keep=["segment"]) if by_scenario else _with_segment(batch)
        number = F.when(F.col("segment") < 0, epoch_id).otherwise(F.col("segment")).cast("int")
        counts = recs.groupBy(number.alias("batch_id"), *(["scenario"] if by_scenario else [])).agg(F.count(F.lit(1)).alias("n_records"))
        overwrite_batch(counts, out_dir, micro_batch=epoch_id)

    return run(unique, process, checkpoint, name, trigger, wait)


def read_record_counts(spark: SparkSession, out_dir: str, by_scenario: bool = False) -> DataFrame:
    """Records per batch (and scenario), written by :func:`record_counts_stream`."""
    keys = ["batch_id"] + (["scenario"] if by_scenario else [])
    schema = ("scenario bigint, " if by_scenario else "") + "n_records bigint, batch_id int"
    return read_batches(spark, out_dir, schema).groupBy(*keys).agg(F.sum("n_records").alias("n_records"))


# ----------------------------------------------------------------------------------------
# Expected exposure, kept up to date
# ----------------------------------------------------------------------------------------

#: Exposures below ``LARGE`` are summed as decimals, so that one that leaves takes out exactly what it brought in.
LARGE, EXACT = 1e15, "decimal(38,15)"


def _exposure_changes(stream: DataFrame) -> DataFrame:
    """The exposures that join (``n`` = 1) and leave (``n`` = -1) each date's profile.

    A scenario's state is the record that counts for each date: the latest stamped, ties to the greatest
    topic, partition and offset.  Copies change nothing, as a record does not replace itself.
    """
    stamp = ["at", *RECORD_ID]
    exposure = F.when(is_finite_vector("mtms"), F.greatest(vector_sum("mtms"), F.lit(0.0)))
    recs = decodable(stream, keep=["segment", "timestamp", *RECORD_ID]).where(F.col("date").between(1, N_DATES)).select(
        "scenario", "segment", "date", F.unix_micros("timestamp").alias("at"), *RECORD_ID,
        exposure.isNotNull().cast("int").alias("counts"), F.coalesce(exposure, F.lit(0.0)).alias("exposure"))

    def track(_, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        newest: dict[tuple, tuple] = {}
        for chunk in chunks:
            for segment, date, *record in zip(*(chunk[c] for c in ["segment", "date", *stamp, "counts", "exposure"]), strict=True):
                newest[segment, date] = max(newest.get((segment, date), ()), tuple(record))
        known = {date: (segment, tuple(r)) for date, segment, *r in (state.get[0] if state.exists else ())}
        changes = []
        for (segment, date), record in sorted(newest.items()):
            since, old = known.get(date, (segment, None))
            if old is None or record > old:
                since = max(segment, since)
                known[date] = (since, record)
                changes += [(since, date, n, r[-1]) for n, r in ((1, record), (-1, old)) if r and r[-2]]
        state.update(([(date, segment, *r) for date, (segment, r) in known.items()],))
        if changes:
            yield pd.DataFrame(changes, columns=["batch_id", "date", "n", "exposure"])

    fields = "date:int,segment:int,at:bigint,topic:string,partition:int,offset:bigint,counts:int,exposure:double"
    return recs.groupBy("scenario").applyInPandasWithState(
        track, "batch_id int, date int, n bigint, exposure double", f"known array<struct<{fields}>>", "append", "NoTimeout")


def exposure_stream(
    spark: SparkSession, landing: str | DataFrame, out_dir: str, checkpoint: str,
    trigger: str = "available-now", name: str = "exposure-profile", wait: bool = True,
):
    """Keep every date's expected exposure up to date; read it with :func:`read_exposure_profile`.

    A micro-batch writes at most one row per segment and date: by how much the number of valued scenarios
    and the sum of their exposures changed.  A file that lands after later segments can't change
    the profiles before these.
    """
    bind_output(spark, out_dir, checkpoint)
    stream = log_stream(spark, landing) if isinstance(landing, str) else landing

    def write_changes(changes: DataFrame, epoch_id: int) -> None:
        number = F.when(F.col("batch_id") < 0, epoch_id).otherwise(F.col("batch_id")).cast("int")
        signed = lambda x: F.when(F.col("n") > 0, x).otherwise(-x)
        exact = F.when(F.col("exposure") < LARGE, F.col("exposure")).cast(EXACT)
        large = F.when(F.col("exposure") >= LARGE, F.col("exposure"))
        sums = changes.groupBy(number.alias("batch_id"), "date").agg(
            F.sum("n").alias("n"), F.sum(signed(exact)).cast(EXACT).alias("exposure"), F.sum(signed(large)).alias("large"))
        overwrite_batch(sums.withColumn("epoch", F.lit(epoch_id).cast("bigint")), out_dir, "epoch")

    return run(_exposure_changes(_with_segment(stream)), write_changes, checkpoint, name, trigger, wait)


def read_exposure_profile(spark: SparkSession, out_dir: str, landing: str | None = None) -> DataFrame:
    """After each batch, the scenarios valued on each date and their mean exposure.

    With ``landing`` every landed segment has a profile, otherwise those that changed one.
    """
    changes = read_batches(spark, out_dir, f"batch_id int, date int, n bigint, exposure {EXACT}, large double, epoch bigint")
    batches = read_log(spark, landing).select(F.col("segment").alias("batch_id")) if landing else changes.select("batch_id")
    sums = changes.groupBy("batch_id", "date").agg(*[F.sum(c).alias(c) for c in ("n", "exposure", "large")])
    dates = F.explode(F.sequence(F.lit(1), F.lit(N_DATES)))
    every = batches.distinct().withColumn("date", dates).join(sums, ["batch_id", "date"], "left")
    so_far = lambda c: F.sum(c).over(Window.partitionBy("date").orderBy("batch_id"))
    total = F.coalesce(so_far("exposure").cast("double"), F.lit(0.0)) + F.coalesce(so_far("large"), F.lit(0.0))
    profile = every.select("batch_id", "date", so_far("n").alias("n_scenarios"), total.alias("_sum"))
    return profile.where("n_scenarios > 0").select("batch_id", "date", "n_scenarios", (F.col("_sum") / F.col("n_scenarios")).alias("expected_exposure"))


# ----------------------------------------------------------------------------------------
# Running results per key
# ----------------------------------------------------------------------------------------

def _payloads(stream: DataFrame) -> DataFrame:
    """Each record of the stream once, without the columns that Python would only pass on."""
    return without_landed_copies(stream.select(*RECORD_ID, "key", "value", "segment"))


def _running_counts(stream: DataFrame) -> DataFrame:
    recs = decodable(_payloads(stream), keep=["segment"])
    return recs.groupBy("scenario").agg(F.count(F.lit(1)).alias("n_records"), F.max("segment").alias("last_batch"))


def _trajectories(stream: DataFrame) -> DataFrame:
    recs = decodable(_payloads(stream), keep=["segment"])
    grouped = recs.groupBy("scenario").agg(F.collect_list(F.struct("date", "mtms")).alias("points"), F.max("segment").alias("last_batch"))
    return grouped.withColumn("points", F.array_sort("points"))


def _seen_messages(stream: DataFrame) -> DataFrame:
    messages = _payloads(stream).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return messages.groupBy("topic", "key", "value").agg(F.min("segment").alias("first_segment"), F.count(F.lit(1)).alias("n_seen"))


def merged_sessions(start: np.ndarray, last: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join sessions that begin less than the gap after an earlier one's last record."""
    if not len(start):
        return start, last, n
    order = np.argsort(start, kind="stable")
    start, last, n = start[order], last[order], n[order]
    first = np.flatnonzero(np.r_[True, start[1:] >= np.maximum.accumulate(last)[:-1] + SESSION_GAP_US])
    return start[first], np.maximum.reduceat(last, first), np.add.reduceat(n, first)


def _sessions(stream: DataFrame) -> DataFrame:
    """Every job's sessions so far.  Its state is its sessions and which of its offsets were seen."""
    recs = decodable(stream, keep=[*RECORD_ID, "timestamp"]).select(
        "job_id", F.unix_micros("timestamp").alias("at"), "offset",
        F.concat_ws("/", "topic", "partition", F.floor(F.col("offset") / BLOCK)).alias("block"))

    def track(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        start, last, n, blocks, packed = state.get if state.exists else ([], [], [], [], [])
        sessions = tuple(np.array(x, np.int64) for x in (start, last, n))
        seen = {b: SeenOffsets(bytes(p)) for b, p in zip(blocks, packed, strict=True)}
        for chunk in chunks:
            for block, own in chunk.groupby("block"):
                new = seen.setdefault(block, SeenOffsets()).add(own["offset"].to_numpy())
                at = own["at"].to_numpy()[new]
                sessions = merged_sessions(*(np.concatenate(x) for x in zip(sessions, (at, at, np.ones_like(at)), strict=True)))
        lists = [x.tolist() for x in sessions]
        state.update((*lists, list(seen), [s.packed() for s in seen.values()]))
        yield pd.DataFrame({"job_id": [key[0]], "start": [lists[0]], "last": [lists[1]], "n": [lists[2]]})

    return recs.groupBy("job_id").applyInPandasWithState(
        track, "job_id string, start array<bigint>, last array<bigint>, n array<bigint>",
        "start array<bigint>, last array<bigint>, n array<bigint>, blocks array<string>, seen array<binary>", "update", "NoTimeout")


def _complete_trajectories(stream: DataFrame) -> DataFrame:
    """Every job's trajectory, once, when its records cover all dates.

    Until then its state is the earliest record of each date; after that, only that it was released.
    Values stay in their message form, which keeps every bit of them.  Each record is a row: Python hands its rows
    to Spark in batches of so many rows, which would hold thousands of trajectories if each were one.
    """
    job, record = ["job_id", "scenario", "hop_limit"], ["segment", *RECORD_ID, "value"]
    recs = decodable(stream, keep=record).where(F.col("date").between(1, N_DATES)).select(*job, "date", *record)

    def release(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        released, known = state.get if state.exists else (False, [])
        if released:
            return
        earliest = {date: tuple(r) for date, *r in known}
        for chunk in chunks:
            for date, *r in zip(*(chunk[c] for c in ["date", *record]), strict=True):
                if date not in earliest or tuple(r) < earliest[date]:
                    earliest[date] = tuple(r)
        if len(earliest) < N_DATES:
            state.update((False, [(date, *r) for date, r in earliest.items()]))
            return
        state.update((True, []))
        batch_id = max(r[0] for r in earliest.values())
        yield pd.DataFrame([(*key, batch_id, r[-1]) for r in earliest.values()], columns=[*job, "batch_id", "value"])

    fields = "topic:string,partition:int,offset:bigint,value:binary"
    return recs.groupBy(*job).applyInPandasWithState(
        release, "job_id string, scenario bigint, hop_limit int, batch_id int, value binary",
        f"released boolean, known array<struct<date:int,segment:int,{fields}>>", "append", "NoTimeout")


@dataclass(frozen=True)
class Kind:
    """A job: how it turns the log stream into updates, and what identifies and describes a result."""

    updates: Callable[[DataFrame], DataFrame]
    keys: list[str]
    schema: str
    output_mode: str = "update"
    #: Column that holds a segment, for which a stream from brokers takes the micro-batch.
    batch_column: str | None = None


KINDS = {
    "running_counts": Kind(_running_counts, ["scenario"], "scenario bigint, n_records bigint, last_batch int", batch_column="last_batch"),
    "trajectories": Kind(_trajectories, ["scenario"], "scenario bigint, points array<struct<date:int,mtms:array<double>>>, last_batch int", batch_column="last_batch"),
    "dedupe": Kind(_seen_messages, ["topic", "key", "value"], "topic string, key binary, value binary, first_segment int, n_seen bigint", batch_column="first_segment"),
    "sessions": Kind(_sessions, ["job_id"], "job_id string, start array<bigint>, last array<bigint>, n array<bigint>"),
    "complete_trajectories": Kind(
        _complete_trajectories, ["job_id", "scenario", "hop_limit"],
        "job_id string, scenario bigint, hop_limit int, batch_id int, value binary",
        "append", "batch_id"),
}


def stateful_stream(
    spark: SparkSession, landing: str | DataFrame, out_dir: str, checkpoint: str, kind: str,
    trigger: str = "available-now", name: str | None = None, wait: bool = True,
):
    """Run one of the jobs that remember earlier records; read its result with :func:`read_state`.

    ``running_counts``: records per scenario.  ``trajectories``: each scenario's points in order.
    ``dedupe``: distinct messages and how often each was sent.  ``sessions``: each valuation job's bursts of
    messages.  ``complete_trajectories``: each valuation job's path, released once when it holds every date; if several
    records have a date, that of the earliest segment counts, then that of the smallest topic, partition and offset.
    """
    job = KINDS[kind]
    bind_output(spark, out_dir, checkpoint)
    stream = log_stream(spark, landing) if isinstance(landing, str) else landing

    def write_updates(updates: DataFrame, epoch_id: int) -> None:
        if job.batch_column:
            number = F.col(job.batch_column)
            updates = updates.withColumn(job.batch_column, F.when(number < 0, epoch_id).otherwise(number).cast("int"))
        overwrite_batch(updates.withColumn("epoch", F.lit(epoch_id).cast("bigint")), f"{out_dir}/updates", "epoch")

    return run(job.updates(_with_segment(stream)), write_updates, checkpoint, name or kind, trigger, wait, job.output_mode)


def read_state(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The results of a job so far: per key, its latest update."""
    job = KINDS[kind]
    updates = read_batches(spark, f"{out_dir}/updates", f"{job.schema}, epoch bigint")
    if kind == "complete_trajectories":  # released once, so there is nothing to choose from
        points = F.array_sort(F.collect_list(decode_value("value"))).alias("points")
        return updates.groupBy(*job.keys, "batch_id").agg(points).select(*job.keys, "batch_id", "points")
    latest = latest_by_key(updates, job.keys, "epoch")
    if kind == "sessions":
        return latest.select("job_id", F.inline(F.arrays_zip("start", "last", "n"))).select(
            "job_id", F.timestamp_micros("start").alias("session_start"),
            F.timestamp_micros(F.col("last") + SESSION_GAP_US).alias("session_end"), F.col("n").alias("n_records"))
    return latest
