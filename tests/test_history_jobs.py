"""Reports over time against their reference SQL, and small cases worked out by hand."""

import datetime as dt

import pytest

from sqlcompare import same_rows
from valustream.operators import history, retention
from valustream.plans import history_jobs

CASES = [
    (history_jobs.valuation_history, history_jobs.VALUATION_HISTORY_SQL),
    (history_jobs.trajectory_risk_summary, history_jobs.RISK_SUMMARY_SQL),
    (history_jobs.staged_exposure_impact, history_jobs.EXPOSURE_IMPACT_SQL),
    (history_jobs.log_retention_plan, history_jobs.RETENTION_PLAN_SQL),
]
VALUATIONS = "scenario long, date int, timestamp timestamp, topic string, partition int, offset long, job_id string, mtms array<double>"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    same_rows(job(spark, odd_dir), odd_dir, sql)


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 10, 5, hour)


def test_a_vector_that_returns_starts_a_new_version(spark):
    vectors = [(1, [1.0]), (2, [1.0]), (3, [0.0]), (4, [-0.0]), (5, [1.0]), (5, [2.0])]
    rows = [(7, 1, _at(hour), "mtms", 0, n, f"job-{n}", vector) for n, (hour, vector) in enumerate(vectors)]
    got = history.valuation_versions(spark.createDataFrame(rows, VALUATIONS)).orderBy("valid_from").collect()
    assert [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.job_id) for r in got] == [
        (1, 3, "job-0"), (3, 4, "job-2"), (4, 5, "job-3"), (5, None, "job-5")]


def test_largest_fall_is_from_an_earlier_value(spark):
    values = {1: [2.0], 2: [5.0], 3: [4.0], 5: [5.0], 9: [1.0, 0.5], 10: [float("nan")], 77: [99.0]}
    rows = [(7, date, _at(1), "mtms", 0, date, "job", vector) for date, vector in values.items()]
    got = history.risk_summary(spark.createDataFrame(rows, VALUATIONS)).first()
    assert tuple(got) == (7, 5, 1.5, 5.0, 2, 3.5)


def test_nothing_is_deletable_before_every_group_has_read_it(spark):
    log = spark.createDataFrame([(t, 0, n, b"k", b"vv") for t in ("read", "unread") for n in (5, 6, 7, 7)],
                                "topic string, partition int, offset long, key binary, value binary")
    commits = spark.createDataFrame([("a", "read", 0, 8, _at(1)), ("b", "read", 0, 6, _at(1)), ("b", "read", 0, 7, _at(2))],
                                    "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    got = {r.topic: tuple(r)[2:] for r in retention.retention_plan(log, commits).collect()}
    assert got == {"read": (7, ["b"], 2, 6, 1), "unread": (5, [], 0, 0, 3)}
