"""Streaming jobs over the message log that work on each landing segment by itself.

Every job hands whole segments to a function that runs ordinary batch operators on them
(:func:`~valustream.streaming.source.whole_segments`), and writes into tables partitioned by
segment.  A segment replaces only its own partition, so neither a replayed micro-batch (after a
crash between the write and the checkpoint commit) nor a segment that lands in several files, copies
included, changes the outcome.  Output rows carry the segment as ``batch_id``; for a stream from
brokers, which has no segments, that is Spark's micro-batch id.

These jobs keep no state: a scenario that spans two segments gives two partial groups.
:mod:`valustream.streaming.keyed_state` holds the jobs that remember earlier records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valustream.functions.vectors import format_decoded_vector, format_vector, packed_vector, scenario_text
from valustream.operators.messages import decodable, decode
from valustream.operators.scenarios import ordered_groups, positions
from valustream.schemas import ENVELOPE_COLUMNS, MESSAGE_LOG, RECORD_ID
from valustream.sinks.files import overwrite_batch, read_batches
from valustream.sinks.store import KeyedStore
from valustream.streaming.source import bind_output, each_segment, log_stream, run, whole_segments


def _source(spark: SparkSession, landing, topics=None) -> DataFrame:
    """The log stream: a landing folder's files, or a streaming DataFrame given directly.

    Pass :func:`~valustream.streaming.source.kafka_log_stream` output to read brokers; its
    topics and starting offsets are set there.
    """
    if isinstance(landing, DataFrame):
        return landing
    return log_stream(spark, landing, topics)


def _distinct(records: DataFrame, columns: list[str]) -> DataFrame:
    """The segments' distinct records, projected to ``columns`` and their ``batch_id``.

    Landed copies are identical rows, so a hash ``distinct`` over the projected raw
    columns (no floating point) removes them without the sort ``dropDuplicates`` needs
    for binary columns.
    """
    return records.select(*dict.fromkeys([*RECORD_ID, *columns, "batch_id"])).distinct()


def _groups(decoded: DataFrame, numeric: bool) -> DataFrame:
    """One row per (batch_id, scenario): record count and its vectors in group order."""
    element, name = (lambda _, m: m, "vectors") if numeric else (lambda _, m: format_decoded_vector(m), "mtms")
    grouped = ordered_groups(decoded.where(F.col("error").isNull()), ["batch_id", "scenario"], element)
    return grouped.select("batch_id", "scenario", F.size("elements").cast("bigint").alias("n_records"), F.col("elements").alias(name))


def _quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNotNull()).select(
        "batch_id", *RECORD_ID, F.col("error").alias("reason"), "key", "value"
    )


# ----------------------------------------------------------------------------------------
# Grouping and counting each segment on its own
# ----------------------------------------------------------------------------------------

def scenario_grouping(
    spark: SparkSession,
    landing: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    topics=None,
    trigger: str = "available-now",
    name: str = "scenario-grouping",
    numeric: bool = False,
    quarantine: bool = True,
    batch_counts: bool = True,
    wait: bool = True,
):
    """Group each segment by scenario and write the groups, batch by batch.

    Writes ``out_dir/groups`` (``batch_id, scenario, n_records`` and ``mtms`` texts, or
    numeric ``vectors``); with ``batch_counts``, ``out_dir/batch_counts`` (records received
    per non-empty batch); and with ``quarantine``, ``out_dir/quarantine`` (undecodable
    records with a reason).
    """
    bind_output(spark, out_dir, checkpoint)

    def process(records: DataFrame) -> None:
        # Decoded once and kept for the three writes; lost blocks are recomputed from the
        # segments' files.
        decoded = decode(_distinct(records, ["key", "value"]), keep=[*RECORD_ID, "batch_id", "key", "value"])
        several = quarantine or batch_counts
        if several:
            decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch_counts:
                overwrite_batch(decoded.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_records")), f"{out_dir}/batch_counts")
            overwrite_batch(_groups(decoded, numeric), f"{out_dir}/groups")
            if quarantine:
                overwrite_batch(_quarantine(decoded), f"{out_dir}/quarantine")
        finally:
            if several:
                decoded.unpersist()

    return run(_source(spark, landing, topics), whole_segments(process, landing, topics), checkpoint, name, trigger, wait)


GROUPS_SCHEMA = T.StructType([
    T.StructField("scenario", T.LongType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("mtms", T.ArrayType(T.StringType())),
    T.StructField("batch_id", T.IntegerType()),
])
VECTOR_GROUPS_SCHEMA = T.StructType([
    T.StructField("scenario", T.LongType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("vectors", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("batch_id", T.IntegerType()),
])
BATCH_COUNTS_SCHEMA = T.StructType([
    T.StructField("n_records", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
])


def read_groups(spark: SparkSession, out_dir: str, numeric: bool = False) -> DataFrame:
    """The per-batch scenario groups written by :func:`scenario_grouping`."""
    return read_batches(spark, f"{out_dir}/groups", VECTOR_GROUPS_SCHEMA if numeric else GROUPS_SCHEMA)


def read_batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records received per non-empty batch, written by :func:`scenario_grouping`."""
    return read_batches(spark, f"{out_dir}/batch_counts", BATCH_COUNTS_SCHEMA)


# ----------------------------------------------------------------------------------------
# Store writers
# ----------------------------------------------------------------------------------------

def upsert_stream(
    spark: SparkSession,
    landing: str | DataFrame,
    store: KeyedStore | Callable[[DataFrame, int], None],
    checkpoint: str,
    keys: list[str],
    topics=None,
    trigger: str = "available-now",
    name: str = "store-writer",
    wait: bool = True,
    packed: bool = False,
    counts_path: str | None = None,
):
    """Stream each batch's scenario groups into a last-write-wins store keyed on ``keys``.

    ``keys`` is ``["sc"]`` (the scenario alone: a scenario's last element in the latest
    batch wins) or ``["sc", "date"]`` (every date kept).  Writing a group element by element
    leaves, per key, the greatest element in the order of date, vector, topic, partition and offset; each batch
    writes just those survivors as its change set.  Vectors are written as text or, if ``packed``, as
    big-endian doubles.  Change ids follow the batches and
    start above what the store held at the query's first start, so a new checkpoint replaces
    nothing.  Instead of a store, ``store`` can be a function of a batch's rows and its id.
    ``counts_path`` receives the number of records of every non-empty batch.
    """
    write, first = (store.write_changes, _first_change(spark, store, checkpoint)) if isinstance(store, KeyedStore) else (store, 0)
    group_keys = ["scenario"] + [k for k in keys if k != "sc"]
    vector = packed_vector("mtms") if packed else format_vector("mtms")

    def process(records: DataFrame, batch_id: int) -> None:
        # Copies of a record don't change which one is the greatest, so they needn't be removed.
        recs = decodable(records.select(*RECORD_ID, "key", "value"), keep=RECORD_ID)
        last = recs.groupBy(*group_keys).agg(F.max(F.struct("date", "mtms", *RECORD_ID))["mtms"].alias("mtms"))
        write(last.select(scenario_text("scenario").alias("sc"), *[k for k in keys if k != "sc"], vector.alias("mtms")), first + batch_id)
        if counts_path:
            counted = records.groupBy("batch_id").agg(F.count_distinct(*RECORD_ID).alias("n_records"))
            overwrite_batch(counted, counts_path)

    return run(_source(spark, landing, topics), each_segment(process, landing, topics), checkpoint, name, trigger, wait)


def write_groups(
    spark: SparkSession,
    landing: str | DataFrame,
    writer: Callable[[Iterator[Row]], None],
    checkpoint: str,
    topics=None,
    trigger: str = "available-now",
    name: str = "group-writer",
    wait: bool = True,
):
    """Hand every record of each batch's scenario groups to a store writer of the caller's.

    ``writer`` runs on the executors, once per partition, and gets rows of ``batch_id``, ``sc`` (the
    scenario as decimal text), ``pos`` (the record's position in its group, from 0) and ``mtms`` (the vector's
    text).  A group is in the order of date, vector, topic, partition and offset.  It may be spread over several partitions,
    so a writer that keeps one row per scenario must go by ``batch_id`` and ``pos`` (see
    :class:`~valustream.sinks.store.CassandraWriter`).  An error in the writer fails the job; the next start repeats
    the unfinished batch with the same rows.
    """

    def process(records: DataFrame, batch_id: int) -> None:
        recs = positions(decodable(records.select(*RECORD_ID, "key", "value"), keep=RECORD_ID), RECORD_ID)
        rows = recs.select(F.lit(batch_id).alias("batch_id"), scenario_text("scenario").alias("sc"), "pos", format_decoded_vector("mtms").alias("mtms"))
        rows.foreachPartition(writer)

    return run(_source(spark, landing, topics), each_segment(process, landing, topics), checkpoint, name, trigger, wait)


def _first_change(spark: SparkSession, store: KeyedStore, checkpoint: str) -> int:
    """The change id of a query's first micro-batch, recorded once beside its checkpoint."""
    path = f"{checkpoint}/first_change"
    recorded = read_batches(spark, path, "first_change bigint").first()
    if recorded is None:
        recorded = (store.next_change(),)
        spark.createDataFrame([recorded], "first_change bigint").write.mode("overwrite").parquet(path)
    return recorded[0]


# ----------------------------------------------------------------------------------------
# Envelope streams: subscribe, replay, ingest
# ----------------------------------------------------------------------------------------

def _start_positions(spark: SparkSession, landing: str, checkpoint: str, topics) -> DataFrame:
    """Per partition, the last offset present when the query first started.

    Recorded once beside the checkpoint and reused on every restart, so "latest" keeps
    meaning the position at first start.
    """
    from pyspark.errors import AnalysisException

    path = f"{checkpoint}/start_positions"
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        pass
    schema = "topic string, partition int, start_offset bigint"
    try:
        present = spark.read.schema(MESSAGE_LOG).parquet(landing)
        pos = present.groupBy("topic", "partition").agg(F.max("offset").alias("start_offset"))
    except AnalysisException:
        pos = spark.createDataFrame([], schema)
    pos.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def envelope_stream(
    spark: SparkSession,
    landing: str | DataFrame,
    out_dir: str,
    checkpoint: str,
    topics="mtms",
    from_latest: bool = False,
    trigger: str = "available-now",
    name: str = "envelope",
    wait: bool = True,
):
    """Copy the log's envelope columns to ``out_dir``, each record once.

    ``from_latest`` skips the backlog present at first start (the position is recorded
    beside the checkpoint); otherwise the stream replays from the earliest record.
    """
    bind_output(spark, out_dir, checkpoint)
    # A broker stream starts from its own ``startingOffsets``; a landing folder needs the
    # positions present at first start, recorded beside the checkpoint.
    start = _start_positions(spark, landing, checkpoint, topics) if from_latest and isinstance(landing, str) else None

    def process(records: DataFrame) -> None:
        recs = _distinct(records, ENVELOPE_COLUMNS)
        if start is not None:
            recs = recs.join(start, ["topic", "partition"], "left").where(
                F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset"))
            )
        overwrite_batch(recs.select(*ENVELOPE_COLUMNS, "batch_id"), out_dir)

    return run(_source(spark, landing, topics), whole_segments(process, landing, topics), checkpoint, name, trigger, wait)


ENVELOPE_OUT_SCHEMA = T.StructType(
    [f for f in MESSAGE_LOG.fields if f.name in ENVELOPE_COLUMNS]
    + [T.StructField("batch_id", T.IntegerType())]
)


def read_envelopes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The envelope rows written by :func:`envelope_stream`."""
    return read_batches(spark, out_dir, ENVELOPE_OUT_SCHEMA).select(*ENVELOPE_COLUMNS)


INGEST_COLUMNS = ["batch_id", "topic", "partition", "offset", "timestamp", "job_id", "scenario", "hop_limit", "date", "mtms"]


def ingest_stream(
    spark: SparkSession, landing: str | DataFrame, out_dir: str, checkpoint: str, topics=None,
    trigger: str = "available-now", name: str = "ingest", wait: bool = True,
):
    """Decode the log as it lands: typed valuations to ``out_dir/valuations`` and undecodable
    records to ``out_dir/quarantine``, both partitioned by batch (exactly once on replay)."""
    bind_output(spark, out_dir, checkpoint)

    def process(records: DataFrame) -> None:
        recs = _distinct(records, ["key", "value", "timestamp"])
        decoded = decode(recs, keep=[*RECORD_ID, "timestamp", "batch_id", "key", "value"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite_batch(decoded.where(F.col("error").isNull()).select(*INGEST_COLUMNS), f"{out_dir}/valuations")
            overwrite_batch(_quarantine(decoded), f"{out_dir}/quarantine")
        finally:
            decoded.unpersist()

    return run(_source(spark, landing, topics), whole_segments(process, landing, topics), checkpoint, name, trigger, wait)


INGEST_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("job_id", T.StringType()), T.StructField("scenario", T.LongType()),
    T.StructField("hop_limit", T.IntegerType()), T.StructField("date", T.IntegerType()),
    T.StructField("mtms", T.ArrayType(T.DoubleType())), T.StructField("batch_id", T.IntegerType()),
])


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed valuations written by :func:`ingest_stream`."""
    return read_batches(spark, f"{out_dir}/valuations", INGEST_SCHEMA).select(*INGEST_COLUMNS)


# ----------------------------------------------------------------------------------------
# Event time: watermark, windowed counts and late records
# ----------------------------------------------------------------------------------------

def windowed_counts_stream(
    spark: SparkSession, landing: str | DataFrame, out_dir: str, checkpoint: str,
    delay_seconds: int = 7200, window_seconds: int = 3600,
    trigger: str = "available-now", name: str = "windowed-counts", wait: bool = True,
):
    """Count messages per topic in event-time windows, routing late records to a side table.

    The watermark of batch ``k`` is the greatest timestamp seen in batches before ``k``
    minus ``delay_seconds``; a record stamped at or before it is late.  On-time records are
    counted per ``(topic, window)`` into ``out_dir/window_counts`` (one partial count per
    batch, summed on read) and late records go to ``out_dir/late``.  Each batch's greatest
    timestamp, a row per batch, is kept inside the checkpoint folder and read once, at the start.
    """
    bind_output(spark, out_dir, checkpoint)
    progress = f"{checkpoint}/greatest_timestamps"
    greatest = {r.batch_id: r.timestamp for r in read_batches(spark, progress, "timestamp timestamp, batch_id int").collect()}

    def process(records: DataFrame, batch_id: int) -> None:
        recs = _distinct(records, ["timestamp"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            earlier = [t for b, t in greatest.items() if b < batch_id]
            watermark = F.lit(max(earlier) if earlier else None).cast("timestamp") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
            late = F.coalesce(F.col("timestamp") <= watermark, F.lit(False))
            overwrite_batch(recs.where(late).select(*RECORD_ID, "timestamp", watermark.alias("watermark"), "batch_id"), f"{out_dir}/late")
            window = F.window("timestamp", f"{int(window_seconds)} seconds")
            counts = recs.where(~late).groupBy("batch_id", "topic", window.alias("w")).agg(F.count(F.lit(1)).alias("n_records"))
            overwrite_batch(
                counts.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_records", "batch_id"),
                f"{out_dir}/window_counts",
            )
            newest = recs.groupBy("batch_id").agg(F.max("timestamp").alias("timestamp"))
            overwrite_batch(newest, progress)
            greatest.update({r.batch_id: r.timestamp for r in newest.collect()})
        finally:
            recs.unpersist()

    return run(_source(spark, landing), each_segment(process, landing), checkpoint, name, trigger, wait)


def read_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages per topic and window: the per-batch partial counts summed."""
    schema = "topic string, window_start timestamp, window_end timestamp, n_records bigint, batch_id int"
    return read_batches(spark, f"{out_dir}/window_counts", schema).groupBy(
        "topic", "window_start", "window_end"
    ).agg(F.sum("n_records").alias("n_records"))


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late records set aside by :func:`windowed_counts_stream`."""
    schema = "topic string, partition int, offset bigint, timestamp timestamp, watermark timestamp, batch_id int"
    return read_batches(spark, f"{out_dir}/late", schema).select(*RECORD_ID, "timestamp", "batch_id", "watermark")


def distinct_scenarios_stream(
    spark: SparkSession, landing: str | DataFrame, out_dir: str, checkpoint: str,
    trigger: str = "available-now", name: str = "distinct-scenarios", wait: bool = True,
):
    """Estimate each batch's number of distinct scenarios within 1 % (HyperLogLog), into ``out_dir``."""
    bind_output(spark, out_dir, checkpoint)

    def process(records: DataFrame) -> None:
        # Copies don't change a distinct count, so they needn't be removed.
        recs = decodable(records.select("key", "value", "batch_id"))
        overwrite_batch(recs.groupBy("batch_id").agg(F.approx_count_distinct("scenario", 0.01).cast("double").alias("approx_scenarios")), out_dir)

    return run(_source(spark, landing), whole_segments(process, landing), checkpoint, name, trigger, wait)
