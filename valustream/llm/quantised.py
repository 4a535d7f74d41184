"""Vectors of whole numbers, whose sums and inner products are exact on any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantised(vectors: DataFrame, column: str, steps: int) -> DataFrame:
    """``vectors`` with each entry ``c`` of ``column`` replaced by the long ``floor(steps * c)``.

    Rows whose vector is null or holds a null, NaN or infinite entry are left out.  An entry
    that no long can hold fails the job.
    """
    entries = F.col(column)
    broken = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.where(entries.isNotNull() & ~F.coalesce(broken, F.lit(True)))
    return usable.withColumn(column, F.transform(entries, lambda c: F.floor(c.cast("double") * steps).cast("long")))
