"""Publishing messages: to Kafka on a cluster, or to a Parquet message log offline.

A message goes to one of the topic's existing partitions, chosen from its key bytes
alone (Murmur3 of the key, modulo the partition count), so every message of a job
shares a partition.  Offsets continue each partition's log without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valustream.schemas import ENVELOPE_COLUMNS, MESSAGE_LOG
from valustream.sinks.files import read_batches

# Producer settings: the leader acknowledges, two retries, 30 s delivery timeout.
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.retries": "2",
    "kafka.delivery.timeout.ms": "30000",
    "kafka.request.timeout.ms": "30000",
}

# Rows of one (partition, bucket) get consecutive offsets; buckets spread a partition's
# new records over many tasks instead of numbering them all in one.
OFFSET_BUCKETS = 256


def publish_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write ``key``/``value`` messages to a Kafka topic; any failed send fails the job."""
    (
        messages.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .options(**PRODUCER_OPTIONS)
        .save()
    )


def assign_offsets(messages: DataFrame, existing: DataFrame, topic: str, buckets: int = OFFSET_BUCKETS) -> DataFrame:
    """Give each message a partition of ``topic`` and the next free offsets in it.

    ``existing`` is the current log; its partitions of ``topic`` and their largest
    offsets define where the new records go.  Numbering is exact and distributed: rows are
    spread over ``(partition, bucket)`` groups by a hash of their bytes, each group's size
    is counted, and a small prefix sum over the groups gives each its first offset.
    """
    parts = existing.where(F.col("topic") == topic).groupBy("partition").agg(F.max("offset").alias("_last"))
    by_part = Window.orderBy("partition")
    # One row per existing partition: its index in sorted order and the partition count.
    parts = parts.select(
        "partition", "_last",
        (F.row_number().over(by_part) - 1).alias("_idx"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    n_parts = parts.agg(F.max("_n")).first()[0]
    if not n_parts:
        raise ValueError(f"topic {topic!r} has no partitions; create it before publishing to it")
    tagged = messages.select(
        "key", "value",
        F.pmod(F.hash("key"), n_parts).alias("_idx"),
        F.pmod(F.xxhash64("key", "value", F.monotonically_increasing_id()), F.lit(buckets)).alias("_bucket"),
    )
    tagged = tagged.join(parts.select("partition", "_idx", "_last"), "_idx").checkpoint()
    sizes = tagged.groupBy("partition", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("partition").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("partition", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    in_bucket = Window.partitionBy("partition", "_bucket").orderBy("key", "value")
    ranked = tagged.withColumn("_r", F.row_number().over(in_bucket) - 1)
    placed = ranked.join(starts, ["partition", "_bucket"])
    return placed.select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (F.col("_last") + 1 + F.col("_start") + F.col("_r")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


#: The log as :func:`publish` writes it: records also name the publication they belong to.
PUBLISHED_LOG = T.StructType([*MESSAGE_LOG.fields, T.StructField("publish_id", T.StringType())])


def read_published(spark: SparkSession, log_path: str) -> DataFrame:
    """What has been published to ``log_path``; no rows before the first time."""
    return read_batches(spark, log_path, PUBLISHED_LOG)


def _unsent(messages: DataFrame, sent: DataFrame) -> DataFrame:
    """The messages that ``sent`` lacks.  Equal messages count: of three, two sent leave one."""
    message = ["key", "value"]
    wanted = messages.groupBy(*message).agg(F.count("*").alias("_wanted"))
    there = sent.groupBy(*message).agg(F.count_distinct("partition", "offset").alias("_sent"))
    missing = wanted.join(there, message, "left").withColumn("_missing", F.col("_wanted") - F.coalesce("_sent", F.lit(0)))
    return missing.where("_missing > 0").select(*message, F.explode(F.sequence(F.lit(1), F.col("_missing")))).select(*message)


def publish(messages: DataFrame, existing: DataFrame, log_path: str, topic: str = "mtms", publish_id: str | None = None) -> DataFrame:
    """Append ``messages`` to the Parquet message log at ``log_path``; returns what was appended.

    Offsets and the landing segment continue from ``existing``, the log so far, and from what ``log_path``
    already holds.  With a ``publish_id``, messages already appended under it are left out, so repeating a
    publication is harmless, whether it had failed or not.
    """
    spark = messages.sparkSession
    published = read_published(spark, log_path)
    ends = ["topic", "partition", "offset", "segment"]
    known = existing.select(*ends).unionByName(published.select(*ends))
    if publish_id is not None:
        messages = _unsent(messages, published.where((F.col("publish_id") == publish_id) & (F.col("topic") == topic)))
    last = known.agg(F.max("segment")).first()[0]
    segment = 0 if last is None else last + 1
    records = assign_offsets(messages, known, topic).withColumns({"segment": F.lit(segment).cast("int"), "publish_id": F.lit(publish_id).cast("string")})
    records.select(*PUBLISHED_LOG.fieldNames()).write.mode("append").parquet(log_path)
    return read_published(spark, log_path).where(F.col("segment") == segment).select(*ENVELOPE_COLUMNS)
