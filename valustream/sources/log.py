"""Reading the landed message log, as a batch table or as a stream.

The log holds one row per broker record: the Kafka envelope (key and value bytes, topic,
partition, offset, timestamp, timestamp type) and the landing ``segment``.  A record is
identified by ``(topic, partition, offset)``; landing may copy a record twice, and the two
rows are then identical, so every reader deduplicates on that triple.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valustream.schemas import ENVELOPE_COLUMNS, MESSAGE_LOG


def parse_topics(topics: str | Iterable[str] | None) -> list[str] | None:
    """Topic list from a comma list (surrounding spaces trimmed) or an iterable; None = all."""
    if topics is None:
        return None
    if isinstance(topics, str):
        items = [t.strip() for t in topics.split(",")]
    else:
        items = [t.strip() for t in topics]
    items = [t for t in items if t]
    return items or None


def read_log(spark: SparkSession, path: str, topics: str | Iterable[str] | None = None) -> DataFrame:
    """The message log as a batch DataFrame with the fixed log schema.

    A topic filter reaches the Parquet scan as a pushed filter, and only the columns a
    query uses are read.
    """
    df = spark.read.schema(MESSAGE_LOG).parquet(path)
    wanted = parse_topics(topics)
    if wanted is not None:
        df = df.where(F.col("topic").isin(wanted))
    return df


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Rows that share the triple are identical copies of one landed record, so a plain
    ``distinct`` over the projected raw columns is exact.  It plans as a hash aggregate
    (with map-side partial deduplication) rather than the sort that ``dropDuplicates``
    needs for binary columns.  The log has no floating-point columns, so no value is
    normalised on the way.  Project to the needed columns first: only those travel
    through the shuffle, which is hashed on the whole row and so cannot be skewed by hot
    scenarios or partitions.
    """
    return log.distinct()


def envelope(log: DataFrame) -> DataFrame:
    """Keep the broker envelope columns, in their usual order."""
    return log.select(*ENVELOPE_COLUMNS)
