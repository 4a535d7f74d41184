"""What the message log can let go of, given how far its consumers have read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valustream.operators.log_health import latest_commits

_TP = ["topic", "partition"]


def safe_positions(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per partition, the offset that all consumer groups of its topic have reached, and who is there.

    A group reads a topic if it ever committed in it, and stands at the start of partitions where
    it did not.  Without any group nothing is safe to delete.  One row per partition of ``log``.
    """
    starts = log.groupBy(*_TP).agg(F.min("offset").alias("_start"))
    readers = offsets.select("group_id", "topic").distinct()
    standing = starts.join(readers, "topic", "left").join(latest_commits(offsets), ["group_id", *_TP], "left")
    position = F.coalesce("committed_offset", "_start")
    gathered = standing.groupBy(*_TP).agg(
        F.min(position).alias("safe_offset"),
        F.collect_list(F.struct(position.alias("position"), "group_id")).alias("_groups"),
    )
    behind = F.filter("_groups", lambda g: (g["position"] == F.col("safe_offset")) & g["group_id"].isNotNull())
    return gathered.select(*_TP, "safe_offset", F.array_sort(F.transform(behind, lambda g: g["group_id"])).alias("blocked_by"))


def retention_plan(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per partition, how many records and bytes every consumer group has read, and what holds back the rest.

    Payloads are reduced to their sizes before landed copies are removed, so no payload is shuffled.
    """
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    records = log.select(*_TP, "offset", size.cast("bigint").alias("_bytes")).distinct()
    read = F.col("offset") < F.col("safe_offset")
    return records.join(safe_positions(log, offsets), _TP).groupBy(*_TP, "safe_offset", "blocked_by").agg(
        F.count_if(read).alias("n_deletable"),
        F.coalesce(F.sum(F.when(read, F.col("_bytes"))), F.lit(0)).cast("bigint").alias("deletable_bytes"),
        F.count_if(~read).alias("n_kept"),
    )
