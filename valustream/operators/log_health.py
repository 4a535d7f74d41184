"""Health reports on the landed message log: partitions, offsets, retries, sizes and lag.

Scale notes.  A broker partition can hold a large share of the log, so no operator here
runs a window over a whole ``(topic, partition)``.  Order-dependent questions (offset
gaps, running maxima) are answered per fixed-size *offset block*: a window never spans
more than :data:`OFFSET_BLOCK` offsets, and what crosses block boundaries is carried by a
small per-block summary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valustream.operators.messages import decode

# Offsets per block for order-dependent windows; bounds the rows of one window partition.
OFFSET_BLOCK = 1 << 20

_TP = ["topic", "partition"]


def _block() -> Column:
    return F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)).cast("bigint").alias("_block")


def topic_partition_summary(records: DataFrame) -> DataFrame:
    """Per ``(topic, partition)``: records, offset and time ranges and undecodable records."""
    decoded = decode(records, keep=["topic", "partition", "offset", "timestamp"])
    return decoded.groupBy(*_TP).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count(F.col("error")).alias("n_bad"),
    )


def _by_block(log: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct records clustered by ``(topic, partition, block)``.

    Landed copies share their offset and so their block, so the deduplication rides on the
    same exchange the block windows need: one shuffle, with bounded window partitions.
    """
    rows = log.select(*_TP, "offset", *columns, _block())
    # Copies are identical rows, so a distinct over the projected (float-free) columns is
    # exact, and its keys include the block: the exchange below serves it and the windows.
    return rows.repartition(*_TP, "_block").distinct()


def offset_gaps(log: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing between a partition's first and last record.

    ``log`` may still hold landed copies.
    """
    offs = _by_block(log, [])
    in_block = Window.partitionBy(*_TP, "_block").orderBy("offset")
    with_next = offs.withColumn("_next", F.lead("offset").over(in_block))
    # First offset of the next non-empty block, for the last record of each block.
    blocks = offs.groupBy(*_TP, "_block").agg(F.min("offset").alias("_first"))
    by_block = Window.partitionBy(*_TP).orderBy("_block")
    following = blocks.select(*_TP, "_block", F.lead("_first").over(by_block).alias("_next_block_first"))
    nxt = with_next.join(following, _TP + ["_block"], "left").select(
        *_TP, "offset", F.coalesce("_next", "_next_block_first").alias("_next")
    )
    return nxt.where(F.col("_next") > F.col("offset") + 1).select(
        *_TP,
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("n_missing"),
    )


def prior_max_timestamp(log: DataFrame) -> DataFrame:
    """Adds ``prior_max``: the latest timestamp among earlier offsets of the same partition.

    ``log`` may still hold landed copies.
    """
    rows = _by_block(log, ["timestamp"])
    earlier_in_block = (
        Window.partitionBy(*_TP, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_in_block", F.max("timestamp").over(earlier_in_block))
    blocks = rows.groupBy(*_TP, "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = Window.partitionBy(*_TP).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*_TP, "_block", F.max("_block_max").over(earlier_blocks).alias("_carry"))
    joined = rows.join(carry, _TP + ["_block"], "left")
    # greatest() skips nulls, so the first record of the partition gets null.
    return joined.select(*_TP, "offset", "timestamp", F.greatest("_in_block", "_carry").alias("prior_max"))


def late_arrivals(log: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Records stamped more than ``threshold_seconds`` before an earlier offset's timestamp."""
    lag_us = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return (
        prior_max_timestamp(log)
        .where(lag_us > F.lit(int(threshold_seconds * 1_000_000)))
        .select(
            *_TP, "offset", "timestamp", "prior_max",
            F.floor(lag_us / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
        )
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Messages written more than once: byte-equal key and value at several offsets of a topic.

    ``records`` may still hold landed copies.  The copies are removed by a ``distinct``
    hashed on the whole record, which no single message can skew; the per-message counts
    then aggregate partially, so even a message retried across a third of the log costs
    one small partial row per task (a count, a minimum and a set of partitions).
    """
    msgs = records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "topic", "key", "value", "partition", "offset"
    )
    grouped = msgs.distinct().groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.size(F.collect_set("partition")).alias("n_partitions"),
    )
    return grouped.where(F.col("n_copies") >= 2).select(
        "topic",
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("first_offset"),
        "n_copies",
        "n_partitions",
    )


def payload_sizes(records: DataFrame) -> DataFrame:
    """Per topic: records, missing keys and values, payload bytes and the largest value."""
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("key")), F.lit(0)).cast("bigint").alias("key_bytes"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.coalesce(F.max(F.octet_length("value")), F.lit(0)).cast("int").alias("max_value_bytes"),
    )


def latest_commits(offsets: DataFrame, group: str | None = None) -> DataFrame:
    """Each consumer group's position per partition: its latest commit.

    Latest means greatest ``committed_at``, ties to the greater ``committed_offset``.
    """
    if group is not None:
        offsets = offsets.where(F.col("group_id") == group)
    return offsets.groupBy("group_id", *_TP).agg(
        F.max(F.struct("committed_at", "committed_offset"))["committed_offset"].alias("committed_offset")
    )


def end_offsets(log: DataFrame) -> DataFrame:
    """One past the largest offset of each partition (copies do not change a maximum)."""
    return log.groupBy(*_TP).agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(offsets: DataFrame, log: DataFrame) -> DataFrame:
    """Records between each group's latest commit and the end of each partition."""
    pos = latest_commits(offsets)
    ends = end_offsets(log)
    return pos.join(ends, _TP, "left").select(
        "group_id", *_TP, "committed_offset", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def read_delays(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """How old each topic's records were when a consumer group had read them, in whole seconds.

    A group has read a record at its earliest commit beyond it.  ``records`` are distinct.  Each is met by
    the commits of its own offset block in a window, and by the earliest commit of all later blocks.  Quantiles are
    nearest-rank, taken from the number of records per second of delay, so no task ranks a topic's records.
    """
    group = ["group_id", *_TP]
    commits = offsets.groupBy(*group, (F.col("committed_offset") - 1).alias("offset")).agg(F.min("committed_at").alias("at"))
    commits = commits.select(*group, "offset", F.lit(None).cast("timestamp").alias("timestamp"), "at", _block())
    stamped = records.select(*_TP, "offset", "timestamp", _block())
    readers = commits.select(*group).distinct()

    own_block = [*group, "_block"]
    blocks = stamped.select(*_TP, "_block").distinct().join(readers, _TP).withColumn("at", F.lit(None).cast("timestamp"))
    blocks = blocks.select(*own_block, "at").unionByName(commits.select(*own_block, "at")).groupBy(*own_block).agg(F.min("at").alias("at"))
    later = Window.partitionBy(*group).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = blocks.select(*own_block, F.min("at").over(later).alias("_beyond"))

    rows = stamped.join(readers, _TP).withColumn("at", F.lit(None).cast("timestamp")).unionByName(commits)
    inside = F.min("at").over(Window.partitionBy(*own_block).orderBy(F.desc("offset")))
    read = rows.withColumn("_inside", inside).where(F.col("timestamp").isNotNull()).join(beyond, own_block)
    age_us = F.unix_micros(F.least("_inside", "_beyond")) - F.unix_micros("timestamp")

    topic = Window.partitionBy("group_id", "topic")
    delays = (
        read.select("group_id", "topic", F.floor(age_us / F.lit(1_000_000)).cast("bigint").alias("delay"))
        .where(F.col("delay").isNotNull())
        .groupBy("group_id", "topic", "delay").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_up_to", F.sum("_n").over(topic.orderBy("delay")))
        .withColumn("_read", F.sum("_n").over(topic))
    )
    ranked = lambda percent: F.min(F.when(100 * F.col("_up_to") >= percent * F.col("_read"), F.col("delay")))
    measured = delays.groupBy("group_id", "topic").agg(
        F.max("_read").alias("_read"), ranked(50).alias("median_delay"), ranked(95).alias("p95_delay"), F.max("delay").alias("max_delay"))
    n_read = F.coalesce("_read", F.lit(0)).cast("bigint")
    return (
        readers.select("group_id", "topic").distinct()
        .join(records.groupBy("topic").agg(F.count(F.lit(1)).alias("_all")), "topic")
        .join(measured, ["group_id", "topic"], "left")
        .select("group_id", "topic", n_read.alias("n_read"), (F.col("_all") - n_read).alias("n_unread"), "median_delay", "p95_delay", "max_delay")
    )


def from_positions(records: DataFrame, positions: DataFrame, position_col: str) -> DataFrame:
    """Records at or after a per-partition position; partitions without one are kept whole.

    ``positions`` has one row per partition; adaptive execution broadcasts it once it has seen its size.
    """
    pos = positions.select(*_TP, F.col(position_col).alias("_pos"))
    return records.join(pos, _TP, "left").where(
        F.col("_pos").isNull() | (F.col("offset") >= F.col("_pos"))
    ).drop("_pos")


def timestamp_positions(records: DataFrame, start, end) -> DataFrame:
    """Per partition, the offsets where two timestamps fall.

    A timestamp's position is the smallest offset stamped at or after it, or one past the
    last offset when there is none.
    """
    start_c = F.lit(start).cast("timestamp")
    end_c = F.lit(end).cast("timestamp")
    return records.groupBy(*_TP).agg(
        F.min(F.when(F.col("timestamp") >= start_c, F.col("offset"))).alias("_s"),
        F.min(F.when(F.col("timestamp") >= end_c, F.col("offset"))).alias("_e"),
        (F.max("offset") + 1).alias("_end"),
    ).select(*_TP, F.coalesce("_s", "_end").alias("start_pos"), F.coalesce("_e", "_end").alias("end_pos"))


def offset_range(records: DataFrame, start, end) -> DataFrame:
    """Records whose offsets lie between the positions of two timestamps, per partition.

    The position table is an aggregate of the log itself, so rather than computing it
    twice to measure it, we leave the broadcast to adaptive execution, which sees its real
    size (one row per partition) once the aggregate has run.
    """
    pos = timestamp_positions(records, start, end)
    return records.join(pos, _TP).where(
        (F.col("offset") >= F.col("start_pos")) & (F.col("offset") < F.col("end_pos"))
    ).drop("start_pos", "end_pos")
