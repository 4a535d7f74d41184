"""Batch jobs over the decoded message log, one function per report.

Every job takes ``(spark, tables_dir)``, reads ``mtm_messages`` from that folder and works
on its *decodable records*: one row per ``(topic, partition, offset)`` whose key and value
both decode.  Producer retries are separate records and are kept.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valustream.functions.avro import decode_key
from valustream.operators import exposure, quality, scenarios, sketches
from valustream.operators.messages import decodable
from valustream.plans.tables import log_records, table_path
from valustream.schemas import RECORD_ID
from valustream.sources.log import distinct_records, read_log


def decoded_records(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Decodable records with the decoded fields plus ``extra`` envelope columns."""
    extra = list(extra or [])
    recs = log_records(spark, tables_dir, extra + ["key", "value"])
    return decodable(recs, keep=list(dict.fromkeys(["topic", "partition", "offset"] + extra)))


def landed_valuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable rows of the log where they lie, copies included, with their record ids."""
    raw = read_log(spark, table_path(tables_dir, "mtm_messages")).select(*RECORD_ID, "key", "value")
    return decodable(raw, keep=RECORD_ID)


def group_by_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per scenario, one vector text per record in ``(date, mtms)`` order."""
    return scenarios.texts(landed_valuations(spark, tables_dir), RECORD_ID)


def group_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scenario, its numeric vectors in ``(date, mtms)`` order."""
    return scenarios.vectors(landed_valuations(spark, tables_dir), RECORD_ID)


def build_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scenario, its records as date-ordered ``(date, mtms)`` points."""
    return scenarios.trajectories(landed_valuations(spark, tables_dir), RECORD_ID)


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable records per scenario.

    Every row is decoded where it lies, and copies are removed by counting distinct record
    ids per scenario: Spark's two-level distinct aggregation shuffles only
    ``(scenario, topic, partition, offset)``, never the payload bytes, and spreads a hot
    scenario over tasks by record id before the final, pre-aggregated count.
    """
    return landed_valuations(spark, tables_dir).groupBy("scenario").agg(F.count_distinct(*RECORD_ID).alias("n_records"))


def count_by_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per scenario (partial aggregation, safe for hot scenarios)."""
    return record_counts(spark, tables_dir)


def project_valuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(scenario, date, mtms)`` of every decodable record."""
    return decoded_records(spark, tables_dir).select("scenario", "date", "mtms")


def explode_sink_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One store row per record: scenario text, position in its group and vector text."""
    return scenarios.sink_rows(landed_valuations(spark, tables_dir), RECORD_ID)


def trajectory_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trajectories one point per row: ``(scenario, pos, date, mtms)``.

    The same points as :func:`build_trajectory`, numbered 0.. in ``(date, mtms)`` order,
    without gathering a scenario into one row: the form to use when a scenario is too
    large for one row, since its points are numbered per date across many tasks.
    """
    return scenarios.trajectory_rows(landed_valuations(spark, tables_dir), RECORD_ID)


def top_scenarios_by_records(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` scenarios with the most records, with their share of all records.

    The per-scenario counts (one row per scenario, however large the log) are checkpointed
    to the shared folder once, so the top-n and the grand total both read them instead of
    decoding the log twice.
    """
    counts = record_counts(spark, tables_dir).checkpoint(eager=True)
    total = counts.select(F.sum("n_records")).scalar()
    top = counts.orderBy(F.col("n_records").desc(), F.col("scenario").asc()).limit(n)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "scenario", "n_records",
        (F.col("n_records") / total).alias("share"),
    )


def _rank_window():
    from pyspark.sql import Window

    # The input is already cut to n rows, so a global window here is tiny.
    return Window.orderBy(F.col("n_records").desc(), F.col("scenario").asc())


def scenario_partition_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scenario: records, jobs, partitions and topics."""
    return quality.partition_spread(decoded_records(spark, tables_dir))


def scenario_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scenario: which of the 76 dates are present and which are missing."""
    return quality.date_coverage(decoded_records(spark, tables_dir))


def incomplete_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs that stopped before covering all 76 dates."""
    return quality.incomplete_jobs(decoded_records(spark, tables_dir))


def job_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: records, dates, partitions and time span."""
    return quality.job_summary(decoded_records(spark, tables_dir, ["timestamp"]))


def vector_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and scenarios per vector length."""
    return quality.vector_lengths(decoded_records(spark, tables_dir))


def conflicting_valuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenario dates valued with different vectors."""
    return quality.conflicting_valuations(decoded_records(spark, tables_dir))


def latest_valuation_per_scenario_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently stamped valuation of each (scenario, date)."""
    return quality.latest_per_scenario_date(decoded_records(spark, tables_dir, ["timestamp"]))


def expected_exposure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected exposure per date."""
    return exposure.expected_exposure(decoded_records(spark, tables_dir, ["timestamp"]))


def potential_future_exposure(spark: SparkSession, tables_dir: str, level: float = 0.975) -> DataFrame:
    """Potential future exposure per date at the given quantile level."""
    return exposure.potential_future_exposure(decoded_records(spark, tables_dir, ["timestamp"]), level)


def approx_value_quantiles_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5 %, 50 % and 95 % quantiles of vector elements per date."""
    return sketches.value_quantiles_by_date(decoded_records(spark, tables_dir))


def approx_heavy_scenarios(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Scenarios holding at least 1 % of all records, from mergeable per-task summaries."""
    return sketches.heavy_scenarios(decoded_records(spark, tables_dir), support)


def sample_scenarios(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every record of a repeatable random sample of scenarios.

    A scenario is kept when a hash of the seed and its id, read as a uniform number in
    [0, 1), falls below ``fraction``; the choice depends on nothing else, so splits,
    retries and reruns keep the same scenarios.  Keys are decoded and scenarios chosen before
    landed copies are removed, so only the sample is shuffled.
    """
    log = read_log(spark, table_path(tables_dir, "mtm_messages")).select("topic", "partition", "offset", "key", "value")
    keyed = log.where("key IS NOT NULL AND value IS NOT NULL").withColumn("_scenario", decode_key("key")["scenario"])
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("_scenario")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chosen = keyed.where(F.col("_scenario").isNotNull() & (u < F.lit(float(fraction)))).drop("_scenario")
    return decodable(distinct_records(chosen)).select("scenario", "date", "mtms")


# Reference SQL (DuckDB dialect, tables as views under their own names).  The decoding of
# the log is itself stated in SQL, in ``decoded_records.sql`` beside this module; each
# report below reads its result.
DECODED_RECORDS_SQL = (Path(__file__).with_name("decoded_records.sql")).read_text()
_OK = f"(SELECT * FROM ({DECODED_RECORDS_SQL}) WHERE error IS NULL)"

PROJECT_VALUATIONS_SQL = f"SELECT scenario, date, mtms FROM {_OK}"

COUNT_BY_SCENARIO_SQL = f"SELECT scenario, count(*) AS n_records FROM {_OK} GROUP BY scenario"

TOP_SCENARIOS_SQL = f"""
WITH c AS (SELECT scenario, count(*) AS n_records FROM {_OK} GROUP BY scenario)
SELECT row_number() OVER (ORDER BY n_records DESC, scenario)::INTEGER AS rank, scenario, n_records,
       n_records / (SELECT sum(n_records) FROM c) AS share
FROM c ORDER BY n_records DESC, scenario LIMIT 10
"""

SCENARIO_PARTITION_SPREAD_SQL = f"""
SELECT scenario, count(*) AS n_records, count(DISTINCT job_id) AS n_jobs,
       count(DISTINCT (topic, "partition"))::INTEGER AS n_partitions, count(DISTINCT topic)::INTEGER AS n_topics
FROM {_OK} GROUP BY scenario
"""

SCENARIO_DATE_COVERAGE_SQL = f"""
WITH s AS (SELECT scenario, count(*) AS n_records,
                  coalesce(list(DISTINCT date) FILTER (WHERE date BETWEEN 1 AND 76), []) AS dates
           FROM {_OK} GROUP BY scenario)
SELECT scenario, n_records, len(dates)::INTEGER AS n_dates,
       list_filter(range(1, 77), lambda d: NOT list_contains(dates, d))::INTEGER[] AS missing_dates,
       len(dates) = 76 AS complete
FROM s
"""

INCOMPLETE_JOBS_SQL = f"""
SELECT job_id, scenario, count(DISTINCT date) FILTER (WHERE date BETWEEN 1 AND 76)::INTEGER AS n_dates,
       max(date) FILTER (WHERE date BETWEEN 1 AND 76) AS last_date
FROM {_OK} GROUP BY job_id, scenario
HAVING count(DISTINCT date) FILTER (WHERE date BETWEEN 1 AND 76) < 76
"""

JOB_SUMMARY_SQL = f"""
SELECT job_id, scenario, hop_limit, count(*) AS n_records, count(DISTINCT date)::INTEGER AS n_dates,
       count(DISTINCT (topic, "partition"))::INTEGER AS n_partitions, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM {_OK} GROUP BY job_id, scenario, hop_limit
"""

VECTOR_LENGTH_PROFILE_SQL = f"""
SELECT len(mtms)::INTEGER AS n_elements, count(*) AS n_records, count(DISTINCT scenario) AS n_scenarios
FROM {_OK} GROUP BY len(mtms)
"""

_LATEST = f"""
(SELECT *, row_number() OVER (PARTITION BY scenario, date ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn,
        count(*) OVER (PARTITION BY scenario, date) AS n_records
 FROM {_OK})
"""

LATEST_VALUATION_SQL = f"""
SELECT scenario, date, job_id, mtms, "timestamp", n_records FROM {_LATEST} WHERE rn = 1
"""

_EXPOSURES = f"""
(SELECT scenario, date, greatest(coalesce(list_sum(mtms), 0.0), 0.0) AS exposure FROM {_LATEST}
 WHERE rn = 1 AND date BETWEEN 1 AND 76 AND len(list_filter(mtms, lambda x: isnan(x) OR isinf(x))) = 0)
"""

EXPECTED_EXPOSURE_SQL = f"""
SELECT date, count(*) AS n_scenarios, avg(exposure) AS expected_exposure FROM {_EXPOSURES} GROUP BY date
"""

PFE_SQL = f"""
WITH r AS (SELECT date, exposure, row_number() OVER (PARTITION BY date ORDER BY exposure) AS k,
                  count(*) OVER (PARTITION BY date) AS n FROM {_EXPOSURES})
SELECT date, n AS n_scenarios, exposure AS pfe FROM r WHERE k = (975 * n + 999) // 1000
"""

# Group order: date, then vector (DuckDB, like Spark, sorts NaN highest and -0.0 with 0.0).
GROUP_VECTORS_SQL = f"SELECT scenario, list(mtms ORDER BY date, mtms) AS vectors FROM {_OK} GROUP BY scenario"

BUILD_TRAJECTORY_SQL = f"""
SELECT scenario, list({{'date': date, 'mtms': mtms}} ORDER BY date, mtms) AS points FROM {_OK} GROUP BY scenario
"""

TRAJECTORY_POINTS_SQL = f"""
SELECT scenario, (row_number() OVER (PARTITION BY scenario ORDER BY date, mtms) - 1)::INTEGER AS pos, date, mtms
FROM {_OK}
"""

# Vectors compare bit for bit: DuckDB's text of a double is unique per value and keeps -0.0.
CONFLICTING_VALUATIONS_SQL = f"""
SELECT scenario, date, count(*) AS n_records,
       count(DISTINCT list_transform(mtms, lambda x: x::VARCHAR)) AS n_vectors, count(DISTINCT job_id) AS n_jobs
FROM {_OK} GROUP BY scenario, date
HAVING count(DISTINCT list_transform(mtms, lambda x: x::VARCHAR)) >= 2
"""

# Java double text of every element, joined by spaces (decoded vectors hold no nulls).
JAVA_DOUBLE_TEXT_SQL = "\n".join(
    line for line in (Path(__file__).with_name("java_double_text.sql")).read_text().splitlines()
    if not line.startswith("--")
)
VECTOR_TEXT_SQL = f"array_to_string(list_transform(mtms, lambda x: {JAVA_DOUBLE_TEXT_SQL}), ' ')"
_TEXTS = f"(SELECT *, {VECTOR_TEXT_SQL} AS vtext FROM {_OK})"

GROUP_BY_SCENARIO_SQL = f"SELECT scenario, list(vtext ORDER BY date, mtms) AS mtms FROM {_TEXTS} GROUP BY scenario"

EXPLODE_SINK_ROWS_SQL = f"""
SELECT scenario::VARCHAR AS sc, (row_number() OVER (PARTITION BY scenario ORDER BY date, mtms) - 1)::INTEGER AS pos,
       vtext AS mtms
FROM {_TEXTS}
"""
