"""Audits of the message log: where every record went, which job counts, and how far reruns moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valustream.functions.vectors import vector_sum
from valustream.operators.messages import decode
from valustream.plans.scenario_jobs import DECODED_RECORDS_SQL
from valustream.plans.tables import table_path
from valustream.schemas import N_DATES, RECORD_ID
from valustream.session import scratch_path
from valustream.sinks.files import write_table
from valustream.sources.log import read_log


def account_for_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals per landing segment and topic: every landed row has exactly one fate.

    A row is a copy of a landed record, undecodable, a producer's retry of a message already in its partition,
    replaced by a newer valuation of its scenario and date, or current.  Only totals meet in the end: survivors of
    each step are counted, and what is missing from one step to the next had the fate between them.
    """
    log = read_log(spark, table_path(tables_dir, "mtm_messages")).select("segment", *RECORD_ID, "timestamp", "key", "value")
    landed = log.groupBy(*log.columns).agg(F.count("*").alias("n_landed"))
    decoded = decode(landed, keep=landed.columns).drop("job_id", "hop_limit", "mtms")
    records = write_table(decoded, scratch_path(spark, "accounted-records"))

    place = ["segment", "topic"]
    seen = records.groupBy(*place).agg(
        F.sum("n_landed").alias("n_landed"), F.count("*").alias("n_records"), F.count_if(F.col("error").isNotNull()).alias("n_undecodable"))
    first = F.min(F.struct("offset", "segment", "timestamp", "scenario", "date")).alias("r")
    messages = records.where("error IS NULL").groupBy("topic", "partition", "key", "value").agg(first).select("topic", "partition", "r.*")
    newest = F.max(F.struct("timestamp", *RECORD_ID, "segment")).alias("r")
    current = messages.groupBy("scenario", "date").agg(newest).select("r.*")
    per_place = lambda df, name: df.groupBy(*place).agg(F.count("*").alias(name))
    totals = seen.join(per_place(messages, "_messages"), place, "left").join(per_place(current, "_current"), place, "left").fillna(0, ["_messages", "_current"])
    return totals.select(
        *place, "n_landed", (F.col("n_landed") - F.col("n_records")).alias("n_copies"), "n_undecodable",
        (F.col("n_records") - F.col("n_undecodable") - F.col("_messages")).alias("n_retries"),
        (F.col("_messages") - F.col("_current")).alias("n_replaced"), F.col("_current").alias("n_current"),
    )


def job_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record of every job and date from 1 to 76: (scenario, job_id, date, last, mtms, first_stamp).

    A job is a job id within a scenario.  Copies change neither a minimum nor a maximum, so they needn't be removed.
    """
    log = read_log(spark, table_path(tables_dir, "mtm_messages")).select(*RECORD_ID, "timestamp", "key", "value")
    recs = decode(log, keep=[*RECORD_ID, "timestamp"]).where(F.col("error").isNull() & F.col("date").between(1, N_DATES))
    newest = F.max(F.struct("timestamp", *RECORD_ID, "mtms")).alias("r")
    return recs.groupBy("scenario", "job_id", "date").agg(newest, F.min("timestamp").alias("first_stamp")).select(
        "scenario", "job_id", "date", F.col("r.timestamp").alias("last"), "r.mtms", "first_stamp")


def official_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One job's trajectory per scenario, so that no path mixes dates from different jobs.

    The official job covers the most dates; ties go to the one with the latest record, then to the greatest id.
    """
    points = F.array_sort(F.collect_list(F.struct("date", "mtms"))).alias("points")
    jobs = job_dates(spark, tables_dir).groupBy("scenario", "job_id").agg(F.count("*").cast("int").alias("n_dates"), F.max("last").alias("last"), points)
    best = F.max_by(F.struct("job_id", "n_dates", "points"), F.struct("n_dates", "last", "job_id")).alias("best")
    return jobs.groupBy("scenario").agg(best, F.count("*").alias("n_jobs")).select("scenario", "best.job_id", "best.n_dates", "n_jobs", "best.points")


def compare_job_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each rerun of a scenario moved from the job before it, over the dates both value.

    A job's value at a date is the sum of its latest vector there; sums that aren't finite are no values.  Jobs follow
    one another by their first record, then by id.  A scenario's first job gives no row.
    """
    value = vector_sum("mtms")
    finite = F.when(~F.isnan(value) & (F.abs(value) < float("inf")), F.struct("date", value.alias("value")))
    jobs = job_dates(spark, tables_dir).groupBy("scenario", "job_id").agg(
        F.min("first_stamp").alias("first_stamp"), F.map_from_entries(F.collect_list(finite)).alias("values"))
    before = Window.partitionBy("scenario").orderBy("first_stamp", "job_id")
    pairs = jobs.select(
        "scenario", "job_id", F.lag("job_id").over(before).alias("previous_job_id"), "values", F.lag("values").over(before).alias("previous")
    ).where("previous_job_id IS NOT NULL")
    common = F.array_sort(F.array_intersect(F.map_keys("values"), F.map_keys("previous")))
    moves = F.transform(common, lambda d: F.struct(F.abs(F.col("values")[d] - F.col("previous")[d]).alias("move"), (-d).alias("earlier")))
    moved = pairs.select("scenario", "job_id", "previous_job_id", moves.alias("moves"))
    n = F.size("moves")
    total = F.aggregate("moves", F.lit(0.0), lambda a, m: a + m["move"])
    largest = F.array_max("moves")
    return moved.select(
        "scenario", "job_id", "previous_job_id", n.alias("n_common"), F.size(F.filter("moves", lambda m: m["move"] > 0)).alias("n_moved"),
        F.when(n > 0, total / n).alias("mean_move"), largest["move"].alias("largest_move"), (-largest["earlier"]).alias("largest_move_date"),
    )


# Reference SQL (DuckDB) for the three reports.
_OK = f"(SELECT * FROM ({DECODED_RECORDS_SQL}) WHERE error IS NULL)"

ACCOUNT_SQL = f"""
WITH l AS (SELECT segment, topic, count(*) AS n_landed, count(*) - count(DISTINCT ("partition", "offset")) AS n_copies
           FROM mtm_messages GROUP BY ALL),
d AS (SELECT o.*, m.key, m.value FROM {_OK} o
      JOIN (SELECT DISTINCT topic, "partition", "offset", key, value FROM mtm_messages) m USING (topic, "partition", "offset")),
r AS (SELECT *, "offset" > min("offset") OVER (PARTITION BY topic, "partition", key, value) AS retry FROM d),
f AS (SELECT segment, topic, retry, NOT retry AND row_number() OVER (
             PARTITION BY scenario, date, retry ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) > 1 AS replaced FROM r),
t AS (SELECT segment, topic, count(*) AS ok, count(*) FILTER (retry) AS n_retries, count(*) FILTER (replaced) AS n_replaced FROM f GROUP BY ALL)
SELECT segment, topic, n_landed, n_copies, n_landed - n_copies - coalesce(ok, 0) AS n_undecodable, coalesce(n_retries, 0) AS n_retries,
       coalesce(n_replaced, 0) AS n_replaced, coalesce(ok - n_retries - n_replaced, 0) AS n_current
FROM l LEFT JOIN t USING (segment, topic)
"""

_JOB_DATES = f"""
(SELECT *, min("timestamp") OVER (PARTITION BY scenario, job_id) AS first_stamp,
        row_number() OVER (PARTITION BY scenario, job_id, date ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
 FROM {_OK} WHERE date BETWEEN 1 AND 76)
"""

OFFICIAL_SQL = f"""
WITH j AS (SELECT scenario, job_id, count(*)::INTEGER AS n_dates, max("timestamp") AS last, list({{'date': date, 'mtms': mtms}} ORDER BY date) AS points
           FROM {_JOB_DATES} WHERE rn = 1 GROUP BY ALL),
r AS (SELECT *, count(*) OVER (PARTITION BY scenario) AS n_jobs,
             row_number() OVER (PARTITION BY scenario ORDER BY n_dates DESC, last DESC, job_id DESC) AS k FROM j)
SELECT scenario, job_id, n_dates, n_jobs, points FROM r WHERE k = 1
"""

RERUNS_SQL = f"""
WITH v AS (SELECT scenario, job_id, first_stamp, date, coalesce(list_sum(mtms), 0.0) AS value FROM {_JOB_DATES} WHERE rn = 1),
j AS (SELECT scenario, job_id, lag(job_id) OVER (PARTITION BY scenario ORDER BY first_stamp, job_id) AS previous_job_id
      FROM (SELECT DISTINCT scenario, job_id, first_stamp FROM v)),
f AS (SELECT * FROM v WHERE isfinite(value)),
m AS (SELECT j.scenario, j.job_id, a.date, abs(a.value - b.value) AS move
      FROM j JOIN f a ON a.scenario = j.scenario AND a.job_id = j.job_id
      JOIN f b ON b.scenario = j.scenario AND b.job_id = j.previous_job_id AND b.date = a.date)
SELECT j.scenario, j.job_id, j.previous_job_id, count(m.date)::INTEGER AS n_common, count(*) FILTER (m.move > 0)::INTEGER AS n_moved,
       avg(m.move) AS mean_move, max(m.move) AS largest_move, arg_max(m.date, (m.move, -m.date)) AS largest_move_date
FROM j LEFT JOIN m ON m.scenario = j.scenario AND m.job_id = j.job_id
WHERE j.previous_job_id IS NOT NULL GROUP BY ALL
"""
