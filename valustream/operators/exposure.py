"""Counterparty exposure profiles over the valuation dates.

For each scenario and date the valuation is the scenario's latest record for that date;
its exposure is the positive part of the vector's sum.  Expected exposure (EE) is the
mean exposure over scenarios, and potential future exposure (PFE) a high quantile of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valustream.functions.vectors import is_finite_vector, vector_sum
from valustream.operators.quality import latest_per_scenario_date
from valustream.schemas import N_DATES
from valustream.session import scratch_path
from valustream.sinks.files import write_table

SKETCH_ACCURACY = 10_000


def exposures(valuations: DataFrame) -> DataFrame:
    """``(scenario, date, exposure)`` for dates 1..76 with finite latest vectors."""
    in_range = valuations.where(F.col("date").between(1, N_DATES))
    latest = latest_per_scenario_date(in_range)
    return latest.where(is_finite_vector("mtms")).select(
        "scenario", "date", F.greatest(vector_sum("mtms"), F.lit(0.0)).alias("exposure")
    )


def expected_exposure(valuations: DataFrame) -> DataFrame:
    """Per date: scenarios valued and the mean of their exposures."""
    return exposures(valuations).groupBy("date").agg(
        F.count(F.lit(1)).alias("n_scenarios"),
        F.avg("exposure").alias("expected_exposure"),
    )


def potential_future_exposure(valuations: DataFrame, level: float = 0.975) -> DataFrame:
    """Per date: the nearest-rank ``level`` quantile of exposures over scenarios.

    The k-th smallest exposure with ``k = ceil(level * n)``, no interpolation.  A sketch of each
    date's exposures brackets that one within a few ten-thousandths of them; only the values inside the
    bracket are ranked, equal ones as one, on top of the number below it.  So no task ranks a whole date,
    and the result is exact.  The exposures are written once to the shared scratch folder and read twice.
    """
    ex = write_table(exposures(valuations), scratch_path(valuations.sparkSession, "exposures"))
    # The sketch's rank error is at most one in SKETCH_ACCURACY.
    bracket = [max(0.0, level - 2 / SKETCH_ACCURACY), min(1.0, level + 2 / SKETCH_ACCURACY)]
    dates = ex.groupBy("date").agg(F.count(F.lit(1)).alias("n_scenarios"), F.percentile_approx("exposure", bracket, SKETCH_ACCURACY).alias("_bracket"))
    # Null stands for every exposure below the bracket.
    value = F.when(F.col("exposure") >= F.col("_bracket")[0], F.col("exposure")).alias("pfe")
    inside = ex.join(dates, "date").where(F.col("exposure") <= F.col("_bracket")[1])
    counts = inside.groupBy("date", "n_scenarios", value).agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy("date").orderBy(F.asc_nulls_first("pfe")))
    # ceil(level * n) in integer arithmetic, exact for levels given to 1e-6.
    scale = 1_000_000
    k = F.greatest(F.floor((F.col("n_scenarios") * round(level * scale) + (scale - 1)) / scale), F.lit(1))
    reached = counts.withColumn("_k", up_to).where(F.col("pfe").isNotNull() & (F.col("_k") >= k))
    return reached.groupBy("date", "n_scenarios").agg(F.min("pfe").alias("pfe"))
