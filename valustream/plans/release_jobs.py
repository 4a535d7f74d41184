"""Jobs that decide which staged valuations go out to the log, and publish them.

Both compare the staged valuations with everything the log holds, records published earlier to
``log_path`` included.  So a run that failed can simply be repeated: it publishes what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valustream.functions.avro import encode_key, encode_value
from valustream.operators.messages import decodable, encode, is_valid_valuation
from valustream.plans.scenario_jobs import DECODED_RECORDS_SQL
from valustream.plans.tables import read_table, table_path
from valustream.schemas import MESSAGE_LOG, N_DATES
from valustream.session import scratch_path
from valustream.sinks.files import write_table
from valustream.sinks.log import publish, read_published
from valustream.sources.log import read_log

JOB = ["job_id", "scenario", "hop_limit"]


def _log(spark: SparkSession, tables_dir: str, log_path: str) -> DataFrame:
    """The landed log together with what was published to ``log_path``."""
    columns = MESSAGE_LOG.fieldNames()
    return read_log(spark, table_path(tables_dir, "mtm_messages")).select(*columns).unionByName(read_published(spark, log_path).select(*columns))


def _in_range(date: str = "date"):
    return F.col(date).between(1, N_DATES)


def repair_incomplete_trajectories(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Fill the dates that scenarios of the log lack with their newest staged valuations.

    A gap is a date from 1 to 76 without any decodable record of a scenario that has others.  It is filled
    with the valid staged row produced last; ties go to the greatest job id, hop limit and vector.  The rows are
    published to topic ``mtms`` at ``log_path`` (a fresh log without one) and returned.
    """
    log_path = log_path or scratch_path(spark, "repaired-log")
    log = _log(spark, tables_dir, log_path)
    # A set of at most 76 dates per scenario, gathered where the records lie: copies and hot scenarios cost nothing.
    held = decodable(log.select("key", "value")).groupBy("scenario").agg(F.collect_set(F.when(_in_range(), F.col("date"))).alias("dates"))
    newest = F.max(F.struct("produced_at", "job_id", "hop_limit", "mtms")).alias("row")
    staged = read_table(spark, tables_dir, "mtm_valuations").where(is_valid_valuation() & _in_range()).groupBy("scenario", "date").agg(newest)
    gaps = staged.join(held, "scenario").where(~F.array_contains("dates", F.col("date")))
    fills = write_table(gaps.select("scenario", "date", "row.job_id", "row.hop_limit", "row.mtms", "row.produced_at"), scratch_path(spark, "repairs"))
    publish(encode(fills), log, log_path)
    return fills


def release_staged_jobs(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Publish the staged valuations of complete jobs and hold back all others.

    A job is complete if its valid rows cover every date from 1 to 76.  Its messages are its distinct dates
    and vectors, those of other dates included.  What topic ``mtms`` already holds with the same values isn't
    sent again, however it was encoded.  Returns one row per job: whether it was ``released``, its
    ``missing_dates``, its messages and how many of them this run published.
    """
    log_path = log_path or scratch_path(spark, "released-log")
    log = _log(spark, tables_dir, log_path)
    known = F.col("job_id").isNotNull() & F.col("scenario").isNotNull() & F.col("hop_limit").isNotNull()
    staged = read_table(spark, tables_dir, "mtm_valuations").where(known)
    message = [encode_key(*JOB).alias("key"), encode_value("date", "mtms").alias("value")]
    # One encoding of each message, so equal bytes mean equal bits of every value.
    messages = write_table(staged.where(is_valid_valuation()).select(*JOB, "date", *message).distinct(), scratch_path(spark, "staged-messages"))
    every_date = F.sequence(F.lit(1), F.lit(N_DATES))
    dates = messages.groupBy(*JOB).agg(F.collect_set(F.when(_in_range(), F.col("date"))).alias("dates"), F.count("*").alias("n"))
    jobs = staged.select(*JOB).distinct().join(dates, JOB, "left").select(
        *JOB, F.array_except(every_date, F.coalesce("dates", F.array().cast("array<int>"))).alias("missing_dates"), "n")
    jobs = jobs.withColumn("released", F.size("missing_dates") == 0)

    sent = decodable(log.where("topic = 'mtms'").select("key", "value")).select(*message).distinct()
    released = jobs.where("released").select(*JOB)
    going = write_table(messages.join(released, JOB, "left_semi").join(sent, ["key", "value"], "left_anti"), scratch_path(spark, "released-messages"))
    published = going.groupBy(*JOB).agg(F.count("*").alias("n_published"))
    report = jobs.join(published, JOB, "left").select(
        *JOB, "released", "missing_dates", F.when(F.col("released"), F.col("n")).otherwise(0).alias("n_messages"),
        F.coalesce("n_published", F.lit(0)).alias("n_published"))
    report = write_table(report, scratch_path(spark, "release-report"))
    publish(going.select("key", "value"), log, log_path)
    return report


# Reference SQL (DuckDB) for both reports, as a first run gives them.
_VALID = ("job_id IS NOT NULL AND scenario IS NOT NULL AND hop_limit IS NOT NULL AND date IS NOT NULL "
          "AND mtms IS NOT NULL AND len(list_filter(mtms, lambda y: y IS NULL)) = 0")

REPAIR_SQL = f"""
WITH d AS (SELECT * FROM ({DECODED_RECORDS_SQL}) WHERE error IS NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY scenario, date
                                   ORDER BY produced_at DESC NULLS LAST, job_id DESC, hop_limit DESC, mtms DESC) AS rn
      FROM mtm_valuations WHERE {_VALID} AND date BETWEEN 1 AND 76)
SELECT scenario, date, job_id, hop_limit, mtms, produced_at FROM s
WHERE rn = 1 AND scenario IN (SELECT scenario FROM d) AND (scenario, date) NOT IN (SELECT (scenario, date) FROM d)
"""

# A vector's text tells all doubles apart, -0.0 from 0.0 too.
RELEASE_SQL = f"""
WITH d AS (SELECT DISTINCT job_id, scenario, hop_limit, date, mtms::VARCHAR AS vector FROM ({DECODED_RECORDS_SQL})
           WHERE error IS NULL AND topic = 'mtms'),
j AS (SELECT DISTINCT job_id, scenario, hop_limit FROM mtm_valuations
      WHERE job_id IS NOT NULL AND scenario IS NOT NULL AND hop_limit IS NOT NULL),
m AS (SELECT DISTINCT job_id, scenario, hop_limit, date, mtms::VARCHAR AS vector FROM mtm_valuations WHERE {_VALID}),
n AS (SELECT m.*, d.date IS NULL AS unsent FROM m LEFT JOIN d USING (job_id, scenario, hop_limit, date, vector)),
g AS (SELECT job_id, scenario, hop_limit, list(DISTINCT date) AS dates, count(*) AS n, count(*) FILTER (unsent) AS unsent FROM n GROUP BY ALL),
r AS (SELECT j.*, list_filter(range(1, 77)::INTEGER[], lambda x: NOT list_contains(coalesce(dates, []), x)) AS missing, n, unsent
      FROM j LEFT JOIN g USING (job_id, scenario, hop_limit))
SELECT job_id, scenario, hop_limit, len(missing) = 0 AS released, missing AS missing_dates,
       CASE WHEN len(missing) = 0 THEN n ELSE 0 END AS n_messages, CASE WHEN len(missing) = 0 THEN unsent ELSE 0 END AS n_published
FROM r
"""
