"""Approximate summaries with bounded memory: distinct counts, quantiles, heavy hitters.

Each sketch is mergeable, so Spark builds it per task and merges partial sketches in a
small final stage; no task ever holds a group's raw values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valustream.schemas import N_DATES

QUANTILE_LEVELS = (0.05, 0.5, 0.95)


def approx_distinct_scenarios(valuations: DataFrame, group_col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct scenarios per group (relative std. dev. ``rsd``).

    With ``rsd = 0.01`` an estimate strays beyond 5 % with negligible probability, and
    sets below the sketch's sparse threshold are counted exactly.
    """
    return valuations.groupBy(group_col).agg(
        F.approx_count_distinct("scenario", rsd).cast("double").alias("approx_scenarios")
    )


def value_quantiles_by_date(valuations: DataFrame, levels=QUANTILE_LEVELS, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the finite vector elements per date 1..76.

    ``percentile_approx`` is a Greenwald-Khanna sketch; its rank error is at most
    ``1 / accuracy`` of the count, here 0.01 %.
    """
    elems = valuations.where(F.col("date").between(1, N_DATES)).select(
        "date", F.explode("mtms").alias("x")
    ).where(~F.isnan("x") & (F.abs("x") != F.lit(float("inf"))))
    per = elems.groupBy("date").agg(F.percentile_approx("x", list(levels), accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in levels])
    return per.select("date", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z")).select(
        "date", F.col("_z.q").alias("q"), F.col("_z.value").alias("value")
    )


def _misra_gries(counters: int):
    """Per-task Misra-Gries summary of the ``scenario`` column, at most ``counters`` keys.

    Each kept count underestimates the true count by at most ``n / (counters + 1)``, where
    ``n`` is the number of rows the task saw (Agarwal et al., Mergeable Summaries, 2012).
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, dtype=np.int64)
        counts = np.zeros(0, dtype=np.int64)
        seen = 0
        for batch in batches:
            col = batch.column(0).to_numpy(zero_copy_only=False)
            seen += len(col)
            k, c = np.unique(col, return_counts=True)
            keys = np.concatenate([keys, k])
            counts = np.concatenate([counts, c])
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, weights=counts).astype(np.int64)
            if len(keys) > counters:
                cut = np.partition(counts, len(counts) - counters - 1)[len(counts) - counters - 1]
                counts = counts - cut
                keep = counts > 0
                keys, counts = keys[keep], counts[keep]
        # The task's summary, then one row with a null scenario carrying its row count.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(keys, 0), pa.int64(), mask=np.append(np.zeros(len(keys), bool), True)),
             pa.array(np.append(counts, seen), pa.int64())],
            names=["scenario", "count"],
        )

    return summarise


def heavy_scenarios(valuations: DataFrame, support: float = 0.01, counters: int = 1000) -> DataFrame:
    """Scenarios holding at least ``support`` of all records, with estimated counts.

    Each task keeps a Misra-Gries summary of ``counters`` keys; the summaries are merged by
    summing.  The merged count of a scenario underestimates its true count by at most
    ``N / (counters + 1)`` (0.1 % of N by default) and never overestimates it.  Reporting
    merged counts of at least ``support - 1 / (counters + 1)`` of N then keeps every
    scenario at ``support`` and drops every one below ``support / 2`` as long as
    ``counters >= 2 / support``.
    """
    summaries = valuations.select("scenario").mapInArrow(_misra_gries(counters), "scenario bigint, count bigint")
    # The merged summaries are small (at most ``counters`` keys per task) and are read twice,
    # for N and for the report, so they are checkpointed once to the shared folder.
    merged = summaries.groupBy("scenario").agg(F.sum("count").alias("est")).checkpoint(eager=True)
    # The null-scenario group sums the tasks' row counts: N.
    total = merged.where(F.col("scenario").isNull()).select(F.max("est")).scalar()
    merged = merged.where(F.col("scenario").isNotNull())
    threshold = support - 1.0 / (counters + 1)
    return merged.where(F.col("est") >= F.lit(threshold) * total).select(
        "scenario", F.col("est").cast("double").alias("est_records")
    )
