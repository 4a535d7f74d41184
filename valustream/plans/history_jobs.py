"""Reports on how valuations and the log change over time, one function per report.

Every job takes ``(spark, tables_dir)``.  The reference SQL beside each is in DuckDB's dialect,
with the tables as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valustream.operators import history, retention
from valustream.plans.scenario_jobs import DECODED_RECORDS_SQL, decoded_records
from valustream.plans.tables import read_table, table_path
from valustream.sources.log import read_log


def valuation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each scenario's and date's vector, with the time it was valid."""
    return history.valuation_versions(decoded_records(spark, tables_dir, ["timestamp"]))


def trajectory_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each scenario's path ends, its peak and its largest fall."""
    return history.risk_summary(decoded_records(spark, tables_dir, ["timestamp"]))


def staged_exposure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How publishing the staged valuations would change each date's expected exposure."""
    return history.exposure_impact(decoded_records(spark, tables_dir, ["timestamp"]), read_table(spark, tables_dir, "mtm_valuations"))


def log_retention_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every consumer group has read and can be deleted, and which groups hold back the rest."""
    return retention.retention_plan(read_log(spark, table_path(tables_dir, "mtm_messages")), read_table(spark, tables_dir, "consumer_offsets"))


_OK = f"(SELECT * FROM ({DECODED_RECORDS_SQL}) WHERE error IS NULL)"
_FINITE = "len(list_filter(mtms, lambda x: isnan(x) OR isinf(x))) = 0"
_LATEST = f"""
(SELECT scenario, date, mtms FROM {_OK} WHERE date BETWEEN 1 AND 76
 QUALIFY row_number() OVER (PARTITION BY scenario, date ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1)
"""

# Vectors compare by the text of their elements, which is unique per value and keeps -0.0.
VALUATION_HISTORY_SQL = f"""
WITH r AS (SELECT *, list_transform(mtms, lambda x: x::VARCHAR) AS v FROM {_OK}
           QUALIFY row_number() OVER (PARTITION BY scenario, date, "timestamp" ORDER BY topic DESC, "partition" DESC, "offset" DESC) = 1),
c AS (SELECT * FROM r QUALIFY lag(v) OVER (PARTITION BY scenario, date ORDER BY "timestamp") IS DISTINCT FROM v)
SELECT scenario, date, "timestamp" AS valid_from,
       lead("timestamp") OVER (PARTITION BY scenario, date ORDER BY "timestamp") AS valid_to, job_id, mtms
FROM c
"""

RISK_SUMMARY_SQL = f"""
WITH v AS (SELECT scenario, date, coalesce(list_sum(mtms), 0.0) AS value FROM {_LATEST} WHERE {_FINITE}),
f AS (SELECT *, max(value) OVER (PARTITION BY scenario ORDER BY date) - value AS fall FROM v)
SELECT scenario, count(*)::INTEGER AS n_dates, arg_max(value, date) AS final_value, max(value) AS peak_value,
       first(date ORDER BY value DESC, date) AS peak_date, max(fall) AS largest_fall
FROM f GROUP BY scenario
"""

EXPOSURE_IMPACT_SQL = f"""
WITH staged AS (
  SELECT scenario, date, mtms AS new FROM mtm_valuations
  WHERE job_id IS NOT NULL AND scenario IS NOT NULL AND hop_limit IS NOT NULL AND date BETWEEN 1 AND 76
    AND mtms IS NOT NULL AND len(list_filter(mtms, lambda x: x IS NULL)) = 0
  QUALIFY row_number() OVER (PARTITION BY scenario, date ORDER BY produced_at DESC NULLS LAST, job_id DESC, mtms DESC) = 1),
vectors AS (
  SELECT date, true AS logged, mtms FROM {_LATEST}
  UNION ALL
  SELECT date, false, coalesce(new, mtms) FROM {_LATEST} FULL JOIN staged USING (scenario, date)),
e AS (SELECT date, logged, greatest(coalesce(list_sum(mtms), 0.0), 0.0) AS exposure FROM vectors WHERE {_FINITE})
SELECT date, count(*) FILTER (WHERE logged) AS n_logged, avg(exposure) FILTER (WHERE logged) AS logged_exposure,
       count(*) FILTER (WHERE NOT logged) AS n_revised, avg(exposure) FILTER (WHERE NOT logged) AS revised_exposure
FROM e GROUP BY date
"""

RETENTION_PLAN_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM mtm_messages),
s AS (SELECT topic, "partition", min("offset") AS start FROM r GROUP BY ALL),
g AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
c AS (SELECT group_id, topic, "partition", committed_offset FROM consumer_offsets
      QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, committed_offset DESC) = 1),
p AS (SELECT s.topic, s."partition", group_id, coalesce(committed_offset, start) AS position,
             min(coalesce(committed_offset, start)) OVER (PARTITION BY s.topic, s."partition") AS safe_offset
      FROM s LEFT JOIN g USING (topic) LEFT JOIN c USING (group_id, topic, "partition")),
b AS (SELECT topic, "partition", safe_offset,
             coalesce(list(group_id ORDER BY group_id) FILTER (WHERE position = safe_offset AND group_id IS NOT NULL), []) AS blocked_by
      FROM p GROUP BY ALL)
SELECT topic, "partition", safe_offset, blocked_by, count(*) FILTER (WHERE "offset" < safe_offset) AS n_deletable,
       coalesce(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) FILTER (WHERE "offset" < safe_offset), 0)::BIGINT
         AS deletable_bytes,
       count(*) FILTER (WHERE "offset" >= safe_offset) AS n_kept
FROM r JOIN b USING (topic, "partition") GROUP BY ALL
"""
