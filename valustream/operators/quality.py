"""Data-quality reports on decoded valuations: coverage, jobs, conflicts and profiles.

All aggregates here are partial-aggregation friendly: counts, minima and maxima, and sets
whose size is bounded by the date range or the number of broker partitions.  Exact
distinct counts over unbounded domains use Spark's two-level distinct aggregation, which
first spreads rows over the distinct values, so a hot scenario is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valustream.functions.avro import pack_doubles
from valustream.schemas import N_DATES


def _in_range_date():
    return F.when(F.col("date").between(1, N_DATES), F.col("date"))


def date_coverage(valuations: DataFrame) -> DataFrame:
    """Per scenario: records, dates held within 1..76, the missing dates and completeness."""
    per = valuations.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.collect_set(_in_range_date()).alias("_dates"),
    )
    every = F.sequence(F.lit(1), F.lit(N_DATES))
    return per.select(
        "scenario",
        "n_records",
        F.size("_dates").cast("int").alias("n_dates"),
        F.array_sort(F.array_except(every, "_dates")).alias("missing_dates"),
        (F.size("_dates") == N_DATES).alias("complete"),
    )


def incomplete_jobs(valuations: DataFrame) -> DataFrame:
    """Jobs (job id and scenario) whose dates within 1..76 number fewer than 76."""
    per = valuations.groupBy("job_id", "scenario").agg(F.collect_set(_in_range_date()).alias("_dates"))
    return per.where(F.size("_dates") < N_DATES).select(
        "job_id", "scenario",
        F.size("_dates").cast("int").alias("n_dates"),
        F.array_max("_dates").alias("last_date"),
    )


def job_summary(valuations: DataFrame) -> DataFrame:
    """Per job (job id, scenario, hop limit): records, dates, partitions and time span."""
    return valuations.groupBy("job_id", "scenario", "hop_limit").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.size(F.collect_set("date")).cast("int").alias("n_dates"),
        F.size(F.collect_set(F.struct("topic", "partition"))).cast("int").alias("n_partitions"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def partition_spread(valuations: DataFrame) -> DataFrame:
    """Per scenario: records, distinct jobs, distinct partitions and distinct topics."""
    return valuations.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("job_id").alias("n_jobs"),
        F.size(F.collect_set(F.struct("topic", "partition"))).cast("int").alias("n_partitions"),
        F.size(F.collect_set("topic")).cast("int").alias("n_topics"),
    )


def vector_lengths(valuations: DataFrame) -> DataFrame:
    """Per vector length: records and distinct scenarios."""
    return valuations.groupBy(F.size("mtms").cast("int").alias("n_elements")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("scenario").alias("n_scenarios"),
    )


def conflicting_valuations(valuations: DataFrame) -> DataFrame:
    """Scenario dates valued with at least two bit-distinct vectors."""
    keyed = valuations.select("scenario", "date", "job_id", F.size("mtms").alias("_n"), pack_doubles("mtms").alias("_v"))
    per = keyed.groupBy("scenario", "date").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("_n", "_v").alias("n_vectors"),
        F.count_distinct("job_id").alias("n_jobs"),
    )
    return per.where(F.col("n_vectors") >= 2)


def latest_per_scenario_date(valuations: DataFrame) -> DataFrame:
    """One valuation per (scenario, date): the most recently stamped record.

    Ties on the timestamp go to the greater ``(topic, partition, offset)``.  ``max_by`` is
    a plain aggregate, so a hot pair costs one partial row per task.
    """
    order = F.struct("timestamp", "topic", "partition", "offset")
    return valuations.groupBy("scenario", "date").agg(
        F.max_by(F.struct("job_id", "mtms", "timestamp"), order).alias("_r"),
        F.count(F.lit(1)).alias("n_records"),
    ).select(
        "scenario", "date",
        F.col("_r.job_id").alias("job_id"),
        F.col("_r.mtms").alias("mtms"),
        F.col("_r.timestamp").alias("timestamp"),
        "n_records",
    )
