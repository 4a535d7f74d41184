"""Publishing, repairing and releasing: offsets follow the target log, and repeated runs add nothing."""

from __future__ import annotations

from collections import Counter

import pytest

import avro_plain as ref
from sqlcompare import same_rows
from valustream.plans import release_jobs
from valustream.schemas import MESSAGE_LOG, VALUATION
from valustream.sinks.log import publish, read_published


@pytest.mark.parametrize("job,sql", [(release_jobs.repair_incomplete_trajectories, release_jobs.REPAIR_SQL),
                                     (release_jobs.release_staged_jobs, release_jobs.RELEASE_SQL)])
@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_reports_match_reference_sql(spark, request, job, sql, tables):
    tables = request.getfixturevalue(tables)
    same_rows(job(spark, tables), tables, sql)


def test_a_second_repair_publishes_nothing(spark, odd_dir, scratch):
    log = scratch("log")
    first = release_jobs.repair_incomplete_trajectories(spark, odd_dir, log).collect()
    assert first
    assert read_published(spark, log).count() == len(first)
    assert release_jobs.repair_incomplete_trajectories(spark, odd_dir, log).count() == 0
    assert read_published(spark, log).count() == len(first)


@pytest.fixture()
def tables(spark, scratch):
    """Made-up tables: job a is complete, b lacks date 5, and the log holds a's date 1 in another encoding."""
    path = scratch("tables")
    staged = [(j, 1, 1, d, [float(d)], None) for j, last in (("a", 79), ("b", 77)) for d in range(1, last) if (j, d) != ("b", 5)]
    staged += [staged[0], ("c", 2, 1, None, [1.0], None), ("a", 1, 1, 3, [-0.0], None), ("a", 1, 1, 3, [0.0], None), (None, 1, 1, 5, [5.0], None)]
    spark.createDataFrame(staged, VALUATION).write.parquet(f"{path}/mtm_valuations.parquet")
    log = [(ref.encode_key("a", 1, 1), ref.encode_value(1, [1.0]) + b"\x00", "mtms", 2, 40, None, 0, 3),
           (ref.encode_key("a", 1, 1), ref.encode_value(2, [2.0]), "other", 0, 7, None, 0, 3)]
    spark.createDataFrame(log, MESSAGE_LOG).write.parquet(f"{path}/mtm_messages.parquet")
    return path


def test_only_complete_jobs_are_released_and_only_once(spark, tables, scratch):
    log = scratch("log")
    report = {r.job_id: (r.released, list(r.missing_dates), r.n_messages, r.n_published) for r in release_jobs.release_staged_jobs(spark, tables, log).collect()}
    assert report == {"a": (True, [], 80, 79), "b": (False, [5], 0, 0), "c": (False, list(range(1, 77)), 0, 0)}
    sent = read_published(spark, log).collect()
    assert sorted(r.offset for r in sent) == list(range(41, 41 + 79)) and {(r.topic, r.partition, r.segment) for r in sent} == {("mtms", 2, 4)}
    again = {r.job_id: r.n_published for r in release_jobs.release_staged_jobs(spark, tables, log).collect()}
    assert again == {"a": 0, "b": 0, "c": 0}
    assert read_published(spark, log).count() == 79


def test_an_interrupted_publication_is_completed(spark, scratch):
    """Three equal messages of which one had been sent, and one that hadn't."""
    log = scratch("log")
    existing = spark.createDataFrame([(None, None, "mtms", 0, 9, None, 0, 0)], MESSAGE_LOG)
    same, other = (b"k", b"v"), (b"k", b"w")
    messages = lambda rows: spark.createDataFrame([tuple(map(bytearray, r)) for r in rows], "key binary, value binary")
    publish(messages([same]), existing, log, publish_id="x")
    publish(messages([same, same, same, other]), existing, log, publish_id="x")
    rows = read_published(spark, log).collect()
    assert Counter((bytes(r.key), bytes(r.value)) for r in rows) == {same: 3, other: 1}
    assert sorted(r.offset for r in rows) == [10, 11, 12, 13]
