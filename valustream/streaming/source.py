"""Streaming sources of the message log and the query runner.

Offline, brokers hand their records to a landing folder: each landing segment arrives as
one or more Parquet files of the log schema.  Jobs work segment by segment, however its files
are spread over micro-batches (:func:`whole_segments`).  On a cluster the same jobs read Kafka
directly with :func:`kafka_log_stream`; offsets then live in the query's checkpoint and are
never auto-committed to the brokers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valustream.schemas import ENVELOPE_COLUMNS, MESSAGE_LOG
from valustream.sources.log import parse_topics, read_log

# Trigger cadences by name: back to back (Spark's default), fixed intervals, or a bounded
# run over everything available that then stops (backfills and tests).
TRIGGERS: dict[str, dict] = {
    "back-to-back": {},
    "2 seconds": {"processingTime": "2 seconds"},
    "5 seconds": {"processingTime": "5 seconds"},
    "available-now": {"availableNow": True},
}


def log_stream(spark: SparkSession, landing_path: str, topics=None, files_per_batch: int | None = None) -> DataFrame:
    """The landed log as a stream with the fixed log schema.

    A micro-batch takes every file that has landed since the last one, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(MESSAGE_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(landing_path)
    wanted = parse_topics(topics)
    if wanted is not None:
        df = df.where(F.col("topic").isin(wanted))
    return df


def kafka_log_stream(spark: SparkSession, brokers: str, topics, starting_offsets: str = "latest") -> DataFrame:
    """Kafka topics as a stream of envelope columns.

    ``starting_offsets`` is ``latest`` (skip the backlog) or ``earliest`` (replay); it only
    applies at a query's first start, after which the checkpoint decides.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(parse_topics(topics) or []))
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*ENVELOPE_COLUMNS)
    )


def bind_output(spark: SparkSession, out_dir: str, checkpoint: str) -> None:
    """Tie an output folder to one checkpoint.

    Batch ids restart at 0 under a new checkpoint, so writing an old output folder from a
    new checkpoint could replace batches that were already final.  The first run records
    its checkpoint beside the output; a run with another checkpoint is refused.
    """
    from pyspark.errors import AnalysisException

    marker = f"{out_dir}/_checkpoint"
    try:
        bound = [r.value for r in spark.read.text(marker).collect()]
    except AnalysisException:
        bound = []
    if not bound:
        spark.createDataFrame([(checkpoint,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    elif bound[0] != checkpoint:
        raise ValueError(f"{out_dir} belongs to checkpoint {bound[0]}, not {checkpoint}")


def _reopened(batch: DataFrame, epoch_id: int, landing: str | DataFrame, topics) -> tuple[DataFrame, list[int]]:
    """All landed records of the segments that a micro-batch brings files of, as ``batch_id``, and these segments."""
    if "segment" not in batch.columns:
        return batch.withColumn("batch_id", F.lit(epoch_id).cast("int")), [epoch_id]
    segments = [r.segment for r in batch.select("segment").distinct().orderBy("segment").collect()]
    landed = read_log(batch.sparkSession, landing, topics) if isinstance(landing, str) else batch
    return landed.where(F.col("segment").isin(segments)).withColumn("batch_id", F.col("segment")), segments


def whole_segments(process: Callable[[DataFrame], None], landing: str | DataFrame, topics=None) -> Callable[[DataFrame, int], None]:
    """A micro-batch function that hands ``process`` whole landing segments, told apart by ``batch_id``.

    A segment may land in any number of files, before or after others.  Whenever some of its files
    arrive, ``process`` gets all records landed for it so far, copies included.  So if it replaces what it
    wrote for those segments, the result is the same as if each had come as one file, also when a failed micro-batch is
    repeated.  Only the segment numbers of the new files are read from the micro-batch itself.  A stream
    without segments comes from brokers: then a micro-batch is handed over as it is, under its own id.
    """

    def process_batch(batch: DataFrame, epoch_id: int) -> None:
        records, segments = _reopened(batch, epoch_id, landing, topics)
        if segments:
            process(records)

    return process_batch


def each_segment(process: Callable[[DataFrame, int], None], landing: str | DataFrame, topics=None) -> Callable[[DataFrame, int], None]:
    """:func:`whole_segments` one after another, oldest first, each with its number: for jobs whose order counts."""

    def process_batch(batch: DataFrame, epoch_id: int) -> None:
        records, segments = _reopened(batch, epoch_id, landing, topics)
        for number in segments:
            process(records.where(F.col("batch_id") == number), number)

    return process_batch


def run(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    trigger: str = "available-now",
    wait: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream`` as a named query handing each micro-batch to ``process_batch``.

    A checkpoint location is required: it records which input each batch id covered, so a
    restart resumes after the last finished batch and replays an unfinished one with the
    same id.  Sinks written by ``process_batch`` must therefore be idempotent per batch.
    With ``wait`` the call returns once everything available has been processed.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    if trigger not in TRIGGERS:
        raise ValueError(f"unknown trigger {trigger!r}; choose one of {sorted(TRIGGERS)}")
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    if TRIGGERS[trigger]:
        writer = writer.trigger(**TRIGGERS[trigger])
    query = writer.start()
    if wait:
        if trigger == "available-now":
            query.awaitTermination()
        else:
            query.processAllAvailable()
            query.stop()
        if query.exception() is not None:
            raise query.exception()
    return query
