"""Per-scenario views of decoded valuations: groups, trajectories, counts and store rows.

A scenario's records are ordered by ``(date, mtms)``.  Spark's natural ordering of
``struct<date:int, mtms:array<double>>`` is exactly that order: arrays compare element by
element with a shorter prefix first, ``-0.0`` equals ``0.0`` and NaN sorts above every
other value.  So ``array_sort`` and window ``orderBy`` need no comparator.

Skew: one scenario may hold a large share of all records.  Counts and other algebraic
aggregates are computed with map-side partial aggregation, so a hot scenario costs one
small partial row per task.  The grouped outputs (one array per scenario) are sorted and
rendered per date and only joined at the end.  Each is still one row by definition; for
scenarios too large for one row use :func:`sink_rows` or :func:`trajectory_rows`, which keep
one row per record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valustream.functions.vectors import format_decoded_vector, scenario_text
from valustream.session import scratch_path
from valustream.sinks.files import write_table


def ordered_groups(
    valuations: DataFrame, keys: Sequence[str], element: Callable[[Column, Column], Column], record: Sequence[str] = ()
) -> DataFrame:
    """One row per group of ``keys``: ``element(date, mtms)`` of each record, in group order, as ``elements``.

    Records are sorted per group and date first; the sorted parts are then joined in date order.  So a
    hot group is spread over as many tasks as it has dates, and the last task only joins finished parts.
    Rows that are equal in the columns ``record`` are copies of one record and count once.
    """
    collect = F.collect_set if record else F.collect_list
    dated = valuations.groupBy(*keys, "date").agg(F.array_sort(collect(F.struct("mtms", *record))).alias("_records"))
    part = F.struct("date", F.transform("_records", lambda r: element(F.col("date"), r["mtms"])).alias("elements"))
    groups = dated.groupBy(*keys).agg(F.array_sort(F.collect_list(part)).alias("_parts"))
    return groups.select(*keys, F.flatten(F.transform("_parts", lambda p: p["elements"])).alias("elements"))


def texts(valuations: DataFrame, record: Sequence[str] = ()) -> DataFrame:
    """``(scenario, mtms)``: one vector text per decoded record of the scenario."""
    return ordered_groups(valuations, ["scenario"], lambda _, m: format_decoded_vector(m), record).withColumnRenamed("elements", "mtms")


def vectors(valuations: DataFrame, record: Sequence[str] = ()) -> DataFrame:
    """``(scenario, vectors)``: the scenario's numeric vectors."""
    return ordered_groups(valuations, ["scenario"], lambda _, m: m, record).withColumnRenamed("elements", "vectors")


def trajectories(valuations: DataFrame, record: Sequence[str] = ()) -> DataFrame:
    """``(scenario, points)``: the scenario's records as ``(date, mtms)`` points."""
    point = lambda date, m: F.struct(date.alias("date"), m.alias("mtms"))
    return ordered_groups(valuations, ["scenario"], point, record).withColumnRenamed("elements", "points")


def count_by_scenario(valuations: DataFrame) -> DataFrame:
    """Records (messages, not doubles) per scenario."""
    return valuations.groupBy("scenario").agg(F.count(F.lit(1)).alias("n_records"))


def positions(valuations: DataFrame, record: Sequence[str] = ()) -> DataFrame:
    """``(scenario, date, mtms, pos)``: each record with its 0-based position in its scenario's group.

    Groups are in ``(date, mtms)`` order, then in that of the columns ``record``.  Rows that are equal in these
    columns are copies of one record and count once.  Records are sorted per scenario and
    date, so a hot scenario is split across as many tasks as it has dates.  That result is written once to the
    shared scratch folder and read twice: for the number of records on earlier dates, and for the records.
    """
    collect = F.collect_set if record else F.collect_list
    dated = valuations.groupBy("scenario", "date").agg(F.array_sort(collect(F.struct("mtms", *record))).alias("records"))
    dated = write_table(dated.withColumn("n", F.size("records")), scratch_path(valuations.sparkSession, "ordered-records"))
    earlier = Window.partitionBy("scenario").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    starts = dated.select("scenario", "date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    # The scenario, date and start of a part are repeated for each of its records only after the join.
    return dated.join(starts, ["scenario", "date"]).select(
        "scenario", "date", "start", F.posexplode("records").alias("at", "record")
    ).select("scenario", "date", "record.mtms", (F.col("start") + F.col("at")).cast("int").alias("pos"))


def sink_rows(valuations: DataFrame, record: Sequence[str] = ()) -> DataFrame:
    """Store rows of each scenario group: ``(sc, pos, mtms)`` with the vector as text."""
    return positions(valuations, record).select(
        scenario_text("scenario").alias("sc"), "pos", format_decoded_vector("mtms").alias("mtms")
    )


def trajectory_rows(valuations: DataFrame, record: Sequence[str] = ()) -> DataFrame:
    """Ungrouped trajectories: ``(scenario, pos, date, mtms)``, one row per record."""
    return positions(valuations, record).select("scenario", "pos", "date", "mtms")


def last_records(valuations: DataFrame, batch_col: str | None = None, keys: list[str] | None = None) -> DataFrame:
    """The record a last-write-wins store keeps per key.

    Records are written in ``(date, mtms)`` order within a batch, and batches in order, so
    the survivor per key is the greatest ``(batch, date, mtms)``.  ``max_by`` over a struct
    is a plain aggregate with partial aggregation, so it is safe for hot keys.
    """
    keys = keys or ["scenario"]
    order = [F.col(batch_col)] if batch_col else []
    order += [F.col("date"), F.col("mtms")]
    return valuations.groupBy(*keys).agg(
        F.max_by(F.col("mtms"), F.struct(*order)).alias("mtms"),
        *([F.max(batch_col).alias(batch_col)] if batch_col else []),
    )
