"""Batch jobs on the landed message log itself: payloads, decoding, health and offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valustream.operators import log_health
from valustream.operators.messages import DECODED_FIELDS, decode, quarantine, select_payload as _payload
from valustream.plans.scenario_jobs import DECODED_RECORDS_SQL
from valustream.plans.tables import log_records, read_table, table_path
from valustream.schemas import ENVELOPE_COLUMNS, MESSAGE_LOG
from valustream.session import scratch_path
from valustream.sinks.files import read_batches, write_table
from valustream.sources.log import distinct_records, parse_topics, read_log


def select_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value bytes of every record, without the broker metadata."""
    return _payload(log_records(spark, tables_dir, ["key", "value"]))


def decode_messages(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every record decoded into typed columns, or marked with the reason it does not decode.

    With ``strict`` the job fails at the first undecodable record instead.
    """
    recs = log_records(spark, tables_dir, ["key", "value"])
    return decode(recs, strict=strict, keep=["topic", "partition", "offset"])


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Records whose key or value is missing or undecodable, written to a quarantine table."""
    bad = quarantine(log_records(spark, tables_dir, ["key", "value"]))
    return write_table(bad, out_path or scratch_path(spark, "quarantine"))


def dedupe_replayed_records(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The log with each landed copy of a record removed, written as a new log table."""
    dedup = distinct_records(read_log(spark, table_path(tables_dir, "mtm_messages")))
    return write_table(dedup.select(*MESSAGE_LOG.fieldNames()), out_path or scratch_path(spark, "dedup-log"))


def ingest_message_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the whole log once into a typed valuations table and a quarantine table.

    One write parts the records by ``readable``: the valuations lie in ``readable=true``, and what doesn't decode
    in ``readable=false``, with its reason and raw bytes.  It overwrites, so rerunning over the same log
    leaves both tables unchanged.  Returns the valuations.
    """
    out_dir = out_dir or scratch_path(spark, "ingest")
    recs = log_records(spark, tables_dir, ["key", "value", "timestamp"])
    envelope = ["topic", "partition", "offset", "timestamp"]
    decoded = decode(recs, keep=[*envelope, "key", "value"])
    unreadable = F.col("error").isNotNull()
    rows = decoded.select(
        *envelope, *DECODED_FIELDS, F.col("error").alias("reason"),
        *[F.when(unreadable, F.col(c)).alias(c) for c in ("key", "value")], (~unreadable).alias("readable"),
    )
    return write_table(rows, out_dir, partition_by=["readable"]).where("readable = 'true'").select(*envelope, *DECODED_FIELDS)


def retry_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the producer wrote more than once within a topic."""
    raw = read_log(spark, table_path(tables_dir, "mtm_messages")).select("topic", "partition", "offset", "key", "value")
    return log_health.retry_duplicates(raw)


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset and time ranges, undecodable records."""
    return log_health.topic_partition_summary(log_records(spark, tables_dir, ["key", "value", "timestamp"]))


def partition_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing inside each partition."""
    return log_health.offset_gaps(read_log(spark, table_path(tables_dir, "mtm_messages")))


def late_arrivals_report(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Records stamped well before a record already earlier in the same partition."""
    return log_health.late_arrivals(read_log(spark, table_path(tables_dir, "mtm_messages")), threshold_seconds)


def payload_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload sizes and missing payloads per topic."""
    return log_health.payload_sizes(log_records(spark, tables_dir, ["key", "value"]))


def consumer_group_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer group's lag per partition."""
    offsets = read_table(spark, tables_dir, "consumer_offsets")
    log = read_log(spark, table_path(tables_dir, "mtm_messages")).select("topic", "partition", "offset")
    return log_health.consumer_lag(offsets, log)


def consumer_read_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old log records are by the time each consumer group has read them."""
    return log_health.read_delays(read_table(spark, tables_dir, "consumer_offsets"), log_records(spark, tables_dir, ["timestamp"]))


def resume_from_committed_offsets(
    spark: SparkSession,
    tables_dir: str,
    group: str = "mtm-store-writer",
    topics=None,
    out_path: str | None = None,
    commits_path: str | None = None,
) -> DataFrame:
    """Every record at or after a consumer group's latest committed position.

    Partitions the group never committed are read from their earliest offset.  The
    records are written first; only then are the new positions (one past the last record
    read per partition) appended as commits, so a crash in between rereads rather than
    skips.  With a ``commits_path`` the next run reads them from there and goes on after them.
    """
    offsets = read_table(spark, tables_dir, "consumer_offsets")
    if commits_path:
        offsets = offsets.unionByName(read_batches(spark, commits_path, offsets.schema))
    positions = log_health.latest_commits(offsets, group)
    log = read_log(spark, table_path(tables_dir, "mtm_messages"), topics).select(*ENVELOPE_COLUMNS)
    picked = log_health.from_positions(log, positions, "committed_offset").select(*ENVELOPE_COLUMNS)
    out = write_table(distinct_records(picked), out_path or scratch_path(spark, f"resume-{group}"))
    new_commits = out.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata"),
    )
    new_commits.write.mode("append").parquet(commits_path or scratch_path(spark, f"commits-{group}"))
    return out


def bounded_offset_backfill(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2026-10-06 00:00:00",
    end: str = "2026-10-08 00:00:00",
    topics=None,
) -> DataFrame:
    """A one-off batch of the records between the offsets of two timestamps, per partition."""
    log = read_log(spark, table_path(tables_dir, "mtm_messages"), topics).select(*ENVELOPE_COLUMNS)
    return distinct_records(log_health.offset_range(log, start, end).select(*ENVELOPE_COLUMNS))


def replay_backfill(spark: SparkSession, tables_dir: str, topics: str = "mtms") -> DataFrame:
    """The whole log of the listed topics as one bounded batch, envelope columns only."""
    return log_records(spark, tables_dir, ENVELOPE_COLUMNS, parse_topics(topics)).select(*ENVELOPE_COLUMNS)


# Reference SQL (DuckDB dialect, tables as views under their own names) for the reports
# whose answer plain SQL states without decoding payloads.  Tests run it side by side
# with the Spark jobs.
_DISTINCT = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM mtm_messages'

PAYLOAD_SQL = f"SELECT key, value FROM ({_DISTINCT})"

DEDUPED_LOG_SQL = (
    'SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", segment '
    f"FROM ({_DISTINCT})"
)

PAYLOAD_SIZES_SQL = f"""
SELECT topic, count(*) AS n_records,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(key)), 0)::BIGINT AS key_bytes,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       coalesce(max(octet_length(value)), 0)::INTEGER AS max_value_bytes
FROM ({_DISTINCT}) GROUP BY topic
"""

OFFSET_GAPS_SQL = """
WITH n AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM mtm_messages))
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt > "offset" + 1
"""

LATE_ARRIVALS_SQL = f"""
WITH p AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM ({_DISTINCT}))
SELECT topic, "partition", "offset", "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) // 1000000 AS lateness_seconds
FROM p WHERE epoch_us(prior_max) - epoch_us("timestamp") > 3600000000
"""

RETRY_DUPLICATES_SQL = f"""
WITH r AS (SELECT * FROM ({_DISTINCT}) WHERE key IS NOT NULL AND value IS NOT NULL),
g AS (SELECT topic, key, value, count(*) AS n_copies, count(DISTINCT "partition")::INTEGER AS n_partitions
      FROM r GROUP BY topic, key, value HAVING count(*) >= 2),
f AS (SELECT topic, key, value, "partition", "offset",
             row_number() OVER (PARTITION BY topic, key, value ORDER BY "partition", "offset") AS rn FROM r)
SELECT g.topic, f."partition", f."offset" AS first_offset, g.n_copies, g.n_partitions
FROM g JOIN f USING (topic, key, value) WHERE f.rn = 1
"""

_LATEST_COMMITS = """
SELECT group_id, topic, "partition", committed_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_offsets) WHERE rn = 1
"""

CONSUMER_LAG_SQL = f"""
WITH c AS ({_LATEST_COMMITS}),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM mtm_messages GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.end_offset, e.end_offset - c.committed_offset AS lag
FROM c LEFT JOIN e USING (topic, "partition")
"""

READ_DELAY_SQL = f"""
WITH r AS ({_DISTINCT}),
g AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
m AS (SELECT g.group_id, r.topic, r."partition", r."offset", r."timestamp", min(c.committed_at) AS read_at
      FROM r JOIN g USING (topic) LEFT JOIN consumer_offsets c
        ON c.group_id = g.group_id AND c.topic = r.topic AND c."partition" = r."partition" AND c.committed_offset > r."offset"
      GROUP BY ALL),
d AS (SELECT *, floor((epoch_us(read_at) - epoch_us("timestamp")) / 1000000.0)::BIGINT AS delay FROM m),
s AS (SELECT group_id, topic, count(delay) AS n_read, count(*) - count(delay) AS n_unread,
             list(delay ORDER BY delay) FILTER (WHERE delay IS NOT NULL) AS x FROM d GROUP BY ALL)
SELECT group_id, topic, n_read, n_unread, x[(n_read + 1) // 2] AS median_delay,
       x[(95 * n_read + 99) // 100] AS p95_delay, x[n_read] AS max_delay
FROM s
"""

RESUME_SQL = f"""
WITH c AS (SELECT * FROM ({_LATEST_COMMITS}) WHERE group_id = 'mtm-store-writer')
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r."timestampType"
FROM ({_DISTINCT}) r LEFT JOIN c USING (topic, "partition")
WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset
"""

BACKFILL_SQL = f"""
WITH r AS ({_DISTINCT}),
p AS (SELECT topic, "partition",
             coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-10-06 00:00:00+00'), max("offset") + 1) AS s,
             coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-10-08 00:00:00+00'), max("offset") + 1) AS e
      FROM r GROUP BY topic, "partition")
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r."timestampType"
FROM r JOIN p USING (topic, "partition") WHERE r."offset" >= p.s AND r."offset" < p.e
"""

# Reports that need decoding read the SQL statement of the decoder.
DECODE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", job_id, scenario, hop_limit, date, mtms, error FROM ({DECODED_RECORDS_SQL})
"""

QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", error AS reason, lower(hex(key)) AS key_hex, lower(hex(value)) AS value_hex
FROM ({DECODED_RECORDS_SQL}) WHERE error IS NOT NULL
"""

TOPIC_PARTITION_SUMMARY_SQL = f"""
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts, count(error) AS n_bad
FROM ({DECODED_RECORDS_SQL}) GROUP BY topic, "partition"
"""

INGEST_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", job_id, scenario, hop_limit, date, mtms
FROM ({DECODED_RECORDS_SQL}) WHERE error IS NULL
"""
