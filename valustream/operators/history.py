"""Valuations over time: versions of each date's vector, and the shape of whole paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valustream.functions.avro import pack_doubles
from valustream.functions.vectors import is_finite_vector, vector_sum
from valustream.operators.messages import is_valid_valuation
from valustream.operators.quality import latest_per_scenario_date
from valustream.schemas import N_DATES


def valuation_versions(valuations: DataFrame) -> DataFrame:
    """Which vector each (scenario, date) had, from when until when.

    Records replace one another in order of timestamp; of those with equal timestamps the
    greatest ``(topic, partition, offset)`` counts.  Records that repeat the vector before them
    bit for bit extend its version.  ``valid_to`` is null for the current version.  All three
    steps share one window, so rows are shuffled and sorted once, by scenario and date.
    """
    in_order = Window.partitionBy("scenario", "date").orderBy("timestamp", "topic", "partition", "offset")
    lasting = valuations.withColumn("_next", F.lead("timestamp").over(in_order)).where("_next IS NULL OR _next > timestamp")
    packed = lasting.withColumn("_vector", pack_doubles("mtms"))
    changed = packed.withColumn("_before", F.lag("_vector").over(in_order)).where("_before IS NULL OR _before != _vector")
    return changed.select(
        "scenario", "date", F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(in_order).alias("valid_to"), "job_id", "mtms",
    )


def risk_summary(valuations: DataFrame) -> DataFrame:
    """Each scenario's path in figures: its end, its peak and its largest fall.

    A path holds the latest valuation of each date from 1 to 76 as the sum of its vector, without
    those that are not finite; so the array gathered for a scenario never exceeds 76 values.
    """
    latest = latest_per_scenario_date(valuations.where(F.col("date").between(1, N_DATES)))
    values = latest.where(is_finite_vector("mtms")).select("scenario", "date", vector_sum("mtms").alias("value"))
    paths = values.groupBy("scenario").agg(
        F.count(F.lit(1)).cast("int").alias("n_dates"),
        F.max_by("value", "date").alias("final_value"),
        F.max("value").alias("peak_value"),
        F.max_by("date", F.struct("value", -F.col("date"))).alias("peak_date"),
        F.array_sort(F.collect_list(F.struct("date", "value"))).alias("_path"),
    )
    start = F.struct(F.lit(float("-inf")).alias("peak"), F.lit(0.0).alias("fall"))
    fall = F.aggregate(
        "_path", start,
        lambda so_far, point: F.struct(
            F.greatest(so_far["peak"], point["value"]).alias("peak"),
            F.greatest(so_far["fall"], so_far["peak"] - point["value"]).alias("fall"),
        ),
        lambda so_far: so_far["fall"],
    )
    return paths.withColumn("largest_fall", fall).drop("_path")


def exposure_impact(valuations: DataFrame, staged: DataFrame) -> DataFrame:
    """Expected exposure per date as logged, and as it would be once ``staged`` is published.

    A staged valuation replaces the logged one of its scenario and date.  Both sides are
    aggregated by these keys before they are joined, so the join needs no shuffle of its own.
    """
    keys = ["scenario", "date"]
    in_range = F.col("date").between(1, N_DATES)
    logged = latest_per_scenario_date(valuations.where(in_range)).select(*keys, F.col("mtms").alias("_logged"))
    newest = F.max_by("mtms", F.struct("produced_at", "job_id", "mtms"))
    revised = staged.where(is_valid_valuation() & in_range).groupBy(*keys).agg(newest.alias("_staged"))

    def exposure(vector):
        return F.when(is_finite_vector(vector), F.greatest(vector_sum(vector), F.lit(0.0)))

    both = logged.join(revised, keys, "full_outer").select(
        "date", exposure(F.col("_logged")).alias("_before"), exposure(F.coalesce("_staged", "_logged")).alias("_after")
    )
    return both.where("_before IS NOT NULL OR _after IS NOT NULL").groupBy("date").agg(
        F.count("_before").alias("n_logged"), F.avg("_before").alias("logged_exposure"),
        F.count("_after").alias("n_revised"), F.avg("_after").alias("revised_exposure"),
    )
