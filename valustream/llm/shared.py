"""Helpers the corpus operators share: word rules, document folds and written intermediates."""

from __future__ import annotations

import ctypes
import tempfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valustream.session import checkpoint_root, scratch_path

#: White space between words: the space and the control characters 9 to 13.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
#: Stands for a null doc_id inside Python tasks.
NO_ID = -(2**63)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: the CRC-32 of its id as text, modulo ``folds``; null ids are fold 0."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds, F.lit(0))


def spread_sample(rows: DataFrame, order: Column, most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest values of the hash ``order``, then of their columns.

    A first pass counts the rows, so that hardly more than these leave their tasks: all but a share
    of the hashes that holds half as many again are dropped where they lie.
    """
    share = min(1.0, 1.5 * most / max(rows.count(), 1))
    limit = int(-(2**63) + share * (2**64 - 2**11))
    return rows.withColumn("_order", order).where(F.col("_order") <= limit).orderBy("_order", *rows.columns).limit(most).drop("_order")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    The table survives lost executors and ends the plan's lineage.  A local session that
    names no checkpoint folder gets a temporary one; a cluster must name its own.
    """
    spark = df.sparkSession
    path = scratch_path(_with_checkpoint_dir(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _with_checkpoint_dir(spark: SparkSession) -> SparkSession:
    try:
        checkpoint_root(spark)
    except RuntimeError:
        if not spark.conf.get("spark.master", "").startswith("local") or "cluster" in spark.conf.get("spark.master", ""):
            raise
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="corpus-"))
    return spark


def release_memory() -> None:
    """Give a Python worker's unused memory back to the system.

    Workers outlive their tasks.  Without this, idle ones hold on to what their largest batch took
    while the workers of the next stage fill up.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def released(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``batches``, with memory given back at the end."""
    yield from batches
    release_memory()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
