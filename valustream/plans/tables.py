"""Where jobs find their input tables: a folder holding one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valustream.sources.log import distinct_records, read_log


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def log_records(spark: SparkSession, tables_dir: str, columns: list[str], topics=None) -> DataFrame:
    """Distinct records of ``mtm_messages``, projected to ``columns`` before the shuffle."""
    needed = list(dict.fromkeys(["topic", "partition", "offset"] + list(columns)))
    return distinct_records(read_log(spark, table_path(tables_dir, "mtm_messages"), topics).select(*needed))
