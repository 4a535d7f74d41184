"""File sinks: whole tables, and tables that receive micro-batches idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MICRO_BATCH = "micro_batch"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table read back.

    Reading back cuts the lineage: later steps start from the files, not from a replay of
    the plan that produced them.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_batch(df: DataFrame, path: str, batch_col: str = "batch_id", micro_batch: int | None = None) -> None:
    """Write a micro-batch's rows into ``path`` partitioned by ``batch_col``.

    Only the partitions present in ``df`` are replaced (dynamic partition overwrite), so
    a replayed batch swaps its own rows and leaves every other batch alone.  Where several
    micro-batches can carry the same ``batch_col``, as when a segment lands in several files,
    pass ``micro_batch`` so that each keeps a partition of its own.
    """
    parts = [batch_col]
    if micro_batch is not None:
        df, parts = df.withColumn(MICRO_BATCH, F.lit(micro_batch).cast("bigint")), [batch_col, MICRO_BATCH]
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_batches(spark, path: str, schema) -> DataFrame:
    """Read a batch-partitioned folder back; a folder nothing was written to gives no rows."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path).drop(MICRO_BATCH)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def latest_by_key(changes: DataFrame, keys: list[str], order_col: str = "batch_id") -> DataFrame:
    """Resolve a change log to one row per key: the row with the greatest ``order_col``.

    This is how a last-write-wins store reads: each batch appends the rows it wrote, and a
    key's current value is its latest write.  ``max_by`` aggregates partially, so hot keys
    are cheap.
    """
    values = [c for c in changes.columns if c not in keys and c != order_col]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order_col)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
