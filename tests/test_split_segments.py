"""Segments that land in several files, late or with copies, give the same results as in one file."""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from test_streaming import HAND, land, msg
from valustream.sinks import store as stores
from valustream.streaming import jobs, keyed_state
from valustream.streaming.source import log_stream


@pytest.fixture(scope="module")
def whole(spark, odd_dir):
    """The log with one file per segment."""
    from valustream.session import scratch_path

    landing = scratch_path(spark, "whole")
    land(spark, spark.read.parquet(f"{odd_dir}/mtm_messages.parquet"), landing)
    return landing


@pytest.fixture(scope="module")
def parts(spark, odd_dir):
    """The log in three parts that together hold every record; half of all records are in two of them."""
    log = spark.read.parquet(f"{odd_dir}/mtm_messages.parquet")
    part = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(6))
    return [log.where(part.isin(*own)) for own in ((0, 1, 2), (2, 3, 4), (4, 5, 0))]


def _result(df):
    return Counter(map(str, df.collect()))


def _store(spark, scratch, **columns):
    name = stores.provision(spark, "split_" + uuid.uuid4().hex[:8], "tests", location=scratch("store"), **columns)
    return stores.KeyedStore(spark, name, keys=list(columns.get("key_columns", {"sc": ""})))


def _groups(spark, landing, out, cp, _):
    jobs.scenario_grouping(spark, landing, out, cp)
    ordered = jobs.read_groups(spark, out).select("batch_id", "scenario", "n_records", "mtms")
    return ordered.unionByName(jobs.read_batch_counts(spark, out).select("batch_id", "n_records"), allowMissingColumns=True)


def _envelopes(spark, landing, out, cp, _):
    jobs.envelope_stream(spark, landing, out, cp)
    return jobs.read_envelopes(spark, out)


def _ingested(spark, landing, out, cp, _):
    jobs.ingest_stream(spark, landing, out, cp)
    return jobs.read_ingested(spark, out)


def _stored(spark, landing, out, cp, store):
    jobs.upsert_stream(spark, landing, store, cp, keys=["sc"])
    return store.read()


def _counted(spark, landing, out, cp, _):
    keyed_state.record_counts_stream(spark, landing, out, cp, by_scenario=True)
    return keyed_state.read_record_counts(spark, out, by_scenario=True)


def _state(kind):
    def run(spark, landing, out, cp, _):
        keyed_state.stateful_stream(spark, landing, out, cp, kind)
        return keyed_state.read_state(spark, out, kind)

    return run


JOBS = {"groups": _groups, "envelopes": _envelopes, "ingested": _ingested, "stored": _stored, "counted": _counted,
        **{k: _state(k) for k in ("running_counts", "trajectories", "dedupe", "sessions")}}


@pytest.mark.parametrize("job", JOBS)
def test_three_files_with_copies_equal_one(spark, scratch, whole, parts, job):
    """The job runs after each part has landed, so every segment is reopened twice, after all later ones."""
    want = _result(JOBS[job](spark, whole, scratch("out"), scratch("cp"), _store(spark, scratch)))
    landing, out, cp, store = scratch("landing"), scratch("out"), scratch("cp"), _store(spark, scratch)
    for part in parts:
        land(spark, part, landing)
        got = JOBS[job](spark, landing, out, cp, store)
    assert _result(got) == want


def test_a_late_record_is_counted_also_in_the_background(spark, scratch):
    landing, out, cp = scratch("landing"), scratch("out"), scratch("cp")
    for segment in range(6):
        land(spark, [msg(segment, segment, "a", 7, 1, [1.0])], landing)
        keyed_state.stateful_stream(spark, landing, out, cp, "running_counts")
    land(spark, [msg(0, 90, "a", 7, 1, [1.0]), msg(0, 0, "a", 7, 1, [1.0])], landing)
    query = keyed_state.stateful_stream(spark, landing, out, cp, "running_counts", wait=False)
    query.awaitTermination()
    assert query.exception() is None
    assert [r.n_records for r in keyed_state.read_state(spark, out, "running_counts").collect()] == [7]


def test_seen_offsets():
    seen = keyed_state.SeenOffsets()
    start = 3 * keyed_state.BLOCK
    assert seen.add(np.array([start, start + 5, start])).tolist() == [True, True, False]
    again = keyed_state.SeenOffsets(seen.packed())
    assert again.add(np.array([start + 4, start + 5])).tolist() == [True, False]
    again.add(np.arange(start, start + keyed_state.BLOCK))
    assert len(again.packed()) < 100


# complete trajectories ------------------------------------------------------------------------

def _path(segment, job, sc, dates, first, topic="mtms"):
    return [msg(segment, first + d, job, sc, d, [float(d), segment], topic=topic) for d in dates]


def test_complete_trajectories_are_released_once(spark, scratch):
    """Job a completes in segment 2 and goes on; b repeats a date; c never completes; d ignores odd dates."""
    segments = [
        _path(0, "a", 1, range(1, 40), 0) + _path(0, "b", 1, range(1, 77), 100) + [msg(0, 99, "b", 1, 5, [-1.0])] + _path(0, "c", 1, range(1, 76), 200),
        _path(1, "a", 1, range(30, 76), 300) + _path(1, "b", 1, [5], 400) + _path(1, "d", 2, range(0, 79), 500),
        _path(2, "a", 1, range(75, 79), 600) + _path(2, "c", 2, [76], 700),
        _path(3, "a", 1, range(1, 77), 800),
    ]
    landing, out, cp = scratch("landing"), scratch("out"), scratch("cp")
    for rows in segments:
        land(spark, rows + rows[:3], landing)
        keyed_state.stateful_stream(spark, landing, out, cp, "complete_trajectories")
    rows = keyed_state.read_state(spark, out, "complete_trajectories").collect()
    assert {(r.job_id, r.scenario, r.hop_limit, r.batch_id) for r in rows} == {("a", 1, 1, 2), ("b", 1, 1, 0), ("d", 2, 1, 1)}
    assert len(rows) == 3
    points = {r.job_id: [(p.date, list(p.mtms)) for p in r.points] for r in rows}
    assert points["a"] == [(d, [d, 0 if d < 40 else 1 if d < 76 else 2]) for d in range(1, 77)]
    assert points["b"] == [(d, [-1.0] if d == 5 else [d, 0]) for d in range(1, 77)]
    # A row a record, as Python gathers so many rows, however long, before it hands them over.
    assert spark.read.parquet(f"{out}/updates").count() == 3 * 76


def test_odd_complete_trajectories(spark, scratch, whole, odd_dir):
    out, cp = scratch("out"), scratch("cp")
    keyed_state.stateful_stream(spark, log_stream(spark, whole, files_per_batch=5), out, cp, "complete_trajectories")
    got = {(r.job_id, r.scenario, r.hop_limit): (r.batch_id, [(p.date, brute.bits(p.mtms)) for p in r.points])
           for r in keyed_state.read_state(spark, out, "complete_trajectories").collect()}
    jobs_seen = defaultdict(dict)
    for r in sorted(brute.decodable(odd_dir), key=lambda r: (r["segment"], r["topic"], r["partition"], r["offset"])):
        if 1 <= r["date"] <= 76:
            jobs_seen[r["job_id"], r["scenario"], r["hop_limit"]].setdefault(r["date"], (r["segment"], brute.bits(r["mtms"])))
    assert got == {k: (max(s for s, _ in d.values()), [(x, d[x][1]) for x in sorted(d)]) for k, d in jobs_seen.items() if len(d) == 76}


# store writers --------------------------------------------------------------------------------

def _recorder(folder):
    os.makedirs(folder, exist_ok=True)

    def record(rows):
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
            f.writelines(json.dumps([r.batch_id, r.sc, r.pos, r.mtms]) + "\n" for r in rows)

    return record


def _recorded(folder):
    return sorted(json.loads(line) for name in os.listdir(folder) for line in open(f"{folder}/{name}"))


WRITTEN = [[0, "-1", 0, ""], [0, "7", 0, "0.5 0.25"], [0, "7", 1, "0.5 0.25"], [0, "7", 2, "1.0 -2.0"], [1, "7", 0, "1.0E-4"], [1, "9", 0, "3.0 4.0 5.0"]]


def test_a_writer_gets_every_record_with_its_position(spark, scratch):
    landing, folder = scratch("landing"), scratch("writes")
    land(spark, HAND, landing)
    jobs.write_groups(spark, landing, _recorder(folder), scratch("cp"))
    assert _recorded(folder) == WRITTEN


def test_a_failed_write_fails_the_job_and_is_repeated(spark, scratch):
    landing, folder, cp = scratch("landing"), scratch("writes"), scratch("cp")
    land(spark, HAND, landing)
    record = _recorder(folder)

    def fail_on_batch_1(rows):
        rows = list(rows)
        if any(r.batch_id == 1 for r in rows):
            raise OSError("the store is full")
        record(rows)

    with pytest.raises(Exception, match="the store is full"):
        jobs.write_groups(spark, landing, fail_on_batch_1, cp)
    assert _recorded(folder) == WRITTEN[:4]
    again = scratch("writes")
    jobs.write_groups(spark, landing, _recorder(again), cp)
    assert _recorded(again) == WRITTEN


def test_cassandra_writer_binds_values_and_orders_writes():
    """A made-up session that applies writes by their write time, as Cassandra does."""
    from pyspark.sql import Row

    table = {}

    class Session:
        def prepare(self, statement):
            assert statement == "INSERT INTO tests (sc, mtms) VALUES (?, ?) USING TIMESTAMP ?"
            return statement

        def execute(self, _, values):
            table[values[0]] = max(table.get(values[0], (0, "")), (values[2], values[1]))

    write = stores.CassandraWriter(Session, "tests")
    write(Row(batch_id=b, sc=sc, pos=pos, mtms=m) for b, sc, pos, m in reversed(WRITTEN))
    assert {sc: m for sc, (_, m) in table.items()} == {"-1": "", "7": "1.0E-4", "9": "3.0 4.0 5.0"}
    with pytest.raises(ValueError):
        stores.CassandraWriter(Session, "tests; DROP TABLE tests")


def test_replayed_vectors_are_packed_and_stay(spark, scratch):
    landing, counts = scratch("landing"), scratch("counts")
    rows = HAND + [msg(1, 20, "b", 9, 76, [3.0, 4.0, 5.0]), msg(1, 21, "b", 8, 1, [0.0]), msg(1, 22, "b", 8, 1, [-0.0]), msg(2, 1, "a", 9, 1, [], topic="other")]
    land(spark, rows, landing)
    store = _store(spark, scratch, value_columns={"mtms": "BINARY"})
    want = {"7": [1e-4], "-1": [], "9": [3.0, 4.0, 5.0], "8": [-0.0]}
    for _ in range(2):
        jobs.upsert_stream(spark, landing, store, scratch("cp"), keys=["sc"], topics="mtms", packed=True, counts_path=counts)
        assert {r.sc: bytes(r.mtms) for r in store.read().collect()} == {k: struct.pack(f">{len(v)}d", *v) for k, v in want.items()}
    assert {r.batch_id: r.n_records for r in spark.read.parquet(counts).collect()} == {0: 4, 1: 5}
