"""Streaming jobs on hand-built streams and on the landed odd-rows log."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import avro_plain as ref
import brute
from valustream.schemas import MESSAGE_LOG
from valustream.sinks import store as stores
from valustream.streaming import jobs, keyed_state

T0 = dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)


def land(spark, rows, landing, segments=None):
    """Write log rows to ``landing`` as one file per segment with rising modification times."""
    df = spark.createDataFrame(rows, MESSAGE_LOG) if isinstance(rows, list) else rows
    if segments is not None:
        df = df.where(F.col("segment").isin(list(segments)))
    df.repartition("segment").write.mode("append").partitionBy("segment").parquet(landing)
    for root, _, files in os.walk(landing):
        name = os.path.basename(root)
        if name.startswith("segment="):
            seg = int(name.split("=")[1])
            for f in files:
                if f.endswith(".parquet"):
                    os.utime(os.path.join(root, f), (1_700_000_000 + 10 * seg,) * 2)


def msg(segment, offset, job, sc, date, mtms, minutes=0, topic="mtms", partition=0):
    return (ref.encode_key(job, sc, 1), ref.encode_value(date, mtms), topic, partition, offset,
            T0 + dt.timedelta(minutes=minutes), 0, segment)


# The hand-made stream: batch 0 holds an out-of-order date, a plain record, the same
# record from another job, a negative id with an empty vector and one landed copy; batch
# 1 holds a late date in exponent form and a longer vector.
HAND = [
    msg(0, 10, "a", 7, 3, [1.0, -2.0]),
    msg(0, 11, "a", 7, 2, [0.5, 0.25]),
    msg(0, 12, "b", 7, 2, [0.5, 0.25]),
    msg(0, 13, "a", -1, 1, []),
    msg(0, 13, "a", -1, 1, []),
    msg(1, 14, "a", 7, 1, [0.0001]),
    msg(1, 15, "a", 9, 76, [3.0, 4.0, 5.0]),
]


def test_hand_made_grouping(spark, scratch):
    landing, out, cp = scratch("landing"), scratch("out"), scratch("cp")
    land(spark, HAND, landing)
    jobs.scenario_grouping(spark, landing, out, cp)
    got = {(r.batch_id, r.scenario): (r.n_records, list(r.mtms)) for r in jobs.read_groups(spark, out).collect()}
    assert got == {
        (0, 7): (3, ["0.5 0.25", "0.5 0.25", "1.0 -2.0"]),
        (0, -1): (1, [""]),
        (1, 7): (1, ["1.0E-4"]),
        (1, 9): (1, ["3.0 4.0 5.0"]),
    }
    counts = {r.batch_id: r.n_records for r in jobs.read_batch_counts(spark, out).collect()}
    assert counts == {0: 4, 1: 2}


def test_hand_made_store_last_batch_wins(spark, scratch):
    landing, cp = scratch("landing"), scratch("cp")
    land(spark, HAND, landing)
    name = stores.provision(spark, "hand_store", "tests", location=scratch("ks"))
    st = stores.KeyedStore(spark, name, keys=["sc"])
    jobs.upsert_stream(spark, landing, st, cp, keys=["sc"])
    assert {r.sc: r.mtms for r in st.read().collect()} == {"7": "1.0E-4", "-1": "", "9": "3.0 4.0 5.0"}


def test_store_writer_needs_no_pass_to_remove_copies(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "_distinct", None)
    landing, cp, written = scratch("landing"), scratch("cp"), {}
    land(spark, HAND, landing)
    keep = lambda rows, batch: written.update({(batch, r.sc, r.date): r.mtms for r in rows.collect()})
    jobs.upsert_stream(spark, landing, keep, cp, keys=["sc", "date"])
    assert written == {(0, "7", 3): "1.0 -2.0", (0, "7", 2): "0.5 0.25", (0, "-1", 1): "", (1, "7", 1): "1.0E-4", (1, "9", 76): "3.0 4.0 5.0"}


def test_restart_and_replay_add_nothing(spark, scratch):
    landing, out, cp = scratch("landing"), scratch("out"), scratch("cp")
    land(spark, HAND, landing, [0])
    jobs.scenario_grouping(spark, landing, out, cp)
    first = sorted(map(tuple, jobs.read_groups(spark, out).collect()))
    jobs.scenario_grouping(spark, landing, out, cp)  # restart with nothing new
    assert sorted(map(tuple, jobs.read_groups(spark, out).collect())) == first
    land(spark, HAND, landing, [1])
    jobs.scenario_grouping(spark, landing, out, cp)
    assert len(jobs.read_groups(spark, out).collect()) == 4
    # A crash after the write but before the commit: Spark replays the batch on restart,
    # which rewrites its own partition and adds nothing.
    commits = sorted(int(f) for f in os.listdir(os.path.join(cp, "commits")) if f.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(os.path.join(cp, "commits", name)):
            os.remove(os.path.join(cp, "commits", name))
    jobs.scenario_grouping(spark, landing, out, cp)
    assert len(jobs.read_groups(spark, out).collect()) == 4
    # Another checkpoint may not write into this output.
    with pytest.raises(ValueError, match="belongs to checkpoint"):
        jobs.scenario_grouping(spark, landing, out, scratch("cp"))


@pytest.fixture(scope="module")
def odd_run(spark, odd_dir):
    from valustream.session import scratch_path

    landing = scratch_path(spark, "odd-landing")
    land(spark, spark.read.parquet(f"{odd_dir}/mtm_messages.parquet"), landing)
    return landing


@pytest.fixture(scope="module")
def odd_recs(odd_dir):
    return brute.decodable(odd_dir)


def test_odd_grouping_per_segment(spark, scratch, odd_run, odd_recs):
    out, cp = scratch("out"), scratch("cp")
    jobs.scenario_grouping(spark, odd_run, out, cp)
    got = {(r.batch_id, r.scenario): (r.n_records, sorted(r.mtms)) for r in jobs.read_groups(spark, out).collect()}
    want = defaultdict(list)
    for r in odd_recs:
        want[(r["segment"], r["scenario"])].append(brute.text(r["mtms"]))
    assert got == {k: (len(v), sorted(v)) for k, v in want.items()}


def test_odd_stateful(spark, scratch, odd_run, odd_recs):
    out, cp = scratch("out"), scratch("cp")
    keyed_state.stateful_stream(spark, odd_run, out, cp, "running_counts")
    got = {r.scenario: (r.n_records, r.last_batch) for r in keyed_state.read_state(spark, out, "running_counts").collect()}
    per = defaultdict(list)
    for r in odd_recs:
        per[r["scenario"]].append(r["segment"])
    assert got == {sc: (len(s), max(s)) for sc, s in per.items()}

    out, cp = scratch("out"), scratch("cp")
    keyed_state.stateful_stream(spark, odd_run, out, cp, "trajectories")
    traj = {r.scenario: Counter((p.date, brute.bits(p.mtms)) for p in r.points) for r in keyed_state.read_state(spark, out, "trajectories").collect()}
    assert traj == {sc: Counter((r["date"], brute.bits(r["mtms"])) for r in odd_recs if r["scenario"] == sc) for sc in per}


def test_odd_dedupe_and_sessions(spark, scratch, odd_run, odd_dir, odd_recs):
    out, cp = scratch("out"), scratch("cp")
    keyed_state.stateful_stream(spark, odd_run, out, cp, "dedupe")
    got = {(r.topic, bytes(r.key), bytes(r.value)): (r.first_segment, r.n_seen) for r in keyed_state.read_state(spark, out, "dedupe").collect()}
    want = {}
    for r in brute.distinct_records(odd_dir):
        if r["key"] is None or r["value"] is None:
            continue
        k = (r["topic"], r["key"], r["value"])
        seg, n = want.get(k, (r["segment"], 0))
        want[k] = (min(seg, r["segment"]), n + 1)
    assert got == want

    out, cp = scratch("out"), scratch("cp")
    keyed_state.stateful_stream(spark, odd_run, out, cp, "sessions")
    got_s = {(r.job_id, r.session_start.replace(tzinfo=None)): (r.session_end.replace(tzinfo=None), r.n_records)
             for r in keyed_state.read_state(spark, out, "sessions").collect()}
    per_job = defaultdict(list)
    for r in odd_recs:
        per_job[r["job_id"]].append(r["timestamp"].replace(tzinfo=None))
    want_s = {}
    gap = dt.timedelta(minutes=30)
    for job, ts in per_job.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t < last + gap:
                last, n = t, n + 1
            else:
                want_s[(job, start)] = (last + gap, n)
                start, last, n = t, t, 1
        want_s[(job, start)] = (last + gap, n)
    assert got_s == want_s


def test_odd_watermark(spark, scratch, odd_run, odd_dir):
    out, cp = scratch("out"), scratch("cp")
    jobs.windowed_counts_stream(spark, odd_run, out, cp)
    recs = brute.distinct_records(odd_dir)
    by_seg = defaultdict(list)
    for r in recs:
        by_seg[r["segment"]].append(r)
    seen_max, late, counts = None, {}, Counter()
    for seg in sorted(by_seg):
        wm = None if seen_max is None else seen_max - dt.timedelta(hours=2)
        for r in by_seg[seg]:
            if wm is not None and r["timestamp"] <= wm:
                late[(r["topic"], r["partition"], r["offset"])] = (seg, wm.replace(tzinfo=None))
            else:
                start = r["timestamp"].replace(minute=0, second=0, microsecond=0)
                counts[(r["topic"], start.replace(tzinfo=None))] += 1
        m = max(r["timestamp"] for r in by_seg[seg])
        seen_max = m if seen_max is None else max(seen_max, m)
    got = {(r.topic, r.window_start.replace(tzinfo=None)): r.n_records for r in jobs.read_window_counts(spark, out).collect()}
    assert got == dict(counts)
    got_late = {(r.topic, r.partition, r.offset): (r.batch_id, r.watermark.replace(tzinfo=None)) for r in jobs.read_late(spark, out).collect()}
    assert got_late == late


def test_odd_subscribe_skips_backlog(spark, scratch, odd_dir):
    landing, out, cp = scratch("landing"), scratch("out"), scratch("cp")
    log = spark.read.parquet(f"{odd_dir}/mtm_messages.parquet")
    land(spark, log, landing, [0])
    jobs.envelope_stream(spark, landing, out, cp, topics="mtms", from_latest=True)
    land(spark, log, landing, range(1, 12))
    jobs.envelope_stream(spark, landing, out, cp, topics="mtms", from_latest=True)
    got = {(r.topic, r.partition, r.offset) for r in jobs.read_envelopes(spark, out).collect()}
    recs = brute.distinct_records(odd_dir)
    start = {}
    for r in recs:
        if r["segment"] == 0 and r["topic"] == "mtms":
            start[r["partition"]] = max(start.get(r["partition"], -1), r["offset"])
    want = {(r["topic"], r["partition"], r["offset"]) for r in recs
            if r["topic"] == "mtms" and r["segment"] >= 1 and r["offset"] > start.get(r["partition"], -math.inf)}
    assert got == want


def test_envelope_only_stream_uses_micro_batch_ids(spark, scratch):
    """A stream with the broker's envelope columns only (as Kafka delivers) can feed a job."""
    from valustream.schemas import ENVELOPE_COLUMNS
    from valustream.streaming.source import log_stream

    landing, out, cp = scratch("landing"), scratch("out"), scratch("cp")
    land(spark, HAND, landing)
    broker_like = log_stream(spark, landing, files_per_batch=1).select(*ENVELOPE_COLUMNS)
    jobs.scenario_grouping(spark, broker_like, out, cp)
    got = {(r.batch_id, r.scenario): list(r.mtms) for r in jobs.read_groups(spark, out).collect()}
    assert got == {
        (0, 7): ["0.5 0.25", "0.5 0.25", "1.0 -2.0"],
        (0, -1): [""],
        (1, 7): ["1.0E-4"],
        (1, 9): ["3.0 4.0 5.0"],
    }


def test_empty_batches_give_no_rows(spark, scratch):
    # Segment 2 holds only another topic's records, so under the topic filter its batch is empty.
    rows = HAND + [msg(2, 1, "z", 3, 1, [1.0], topic="mtms-intraday")]
    landing, out, cp = scratch("landing"), scratch("out"), scratch("cp")
    land(spark, rows, landing)
    jobs.scenario_grouping(spark, landing, out, cp, topics="mtms")
    assert {r.batch_id for r in jobs.read_groups(spark, out).collect()} == {0, 1}
    assert {r.batch_id: r.n_records for r in jobs.read_batch_counts(spark, out).collect()} == {0: 4, 1: 2}


def test_record_counts_per_batch_without_decoding(spark, scratch):
    # Made-up garbage value in batch 1: counted, since nothing is decoded.
    rows = HAND + [(ref.encode_key("a", 1, 1), b"\xff", "mtms", 0, 16, T0, 0, 1)]
    landing, out, cp = scratch("landing"), scratch("out"), scratch("cp")
    land(spark, rows, landing)
    query = keyed_state.record_counts_stream(spark, landing, out, cp)
    assert {r.batch_id: r.n_records for r in keyed_state.read_record_counts(spark, out).collect()} == {0: 4, 1: 3}
    received = [p["observedMetrics"]["received"]["records"] for p in query.recentProgress if p.get("observedMetrics")]
    assert sum(received) == 7


def test_exposure_profile_follows_newer_valuations(spark, scratch):
    landing, out, cp = scratch("landing"), scratch("out"), scratch("cp")
    rows = [
        msg(0, 1, "a", 7, 1, [10.0, -4.0]),
        msg(0, 2, "a", 8, 1, [-3.0]),
        msg(0, 3, "a", 7, 77, [5.0]),  # no valuation date
        msg(1, 4, "a", 7, 1, [2.0], minutes=5),
        msg(1, 4, "a", 7, 1, [2.0], minutes=5),
        msg(1, 5, "a", 8, 1, [99.0], minutes=-5),  # older than what counts
        msg(2, 6, "a", 8, 1, [math.nan], minutes=9),
        msg(2, 7, "a", 9, 2, []),
        (None, b"x", "mtms", 0, 8, T0, 0, 3),
    ]
    want = {(0, 1): (2, 3.0), (1, 1): (2, 1.0), (2, 1): (1, 2.0), (2, 2): (1, 0.0), (3, 1): (1, 2.0), (3, 2): (1, 0.0)}
    land(spark, rows, landing, [0, 1])
    keyed_state.exposure_stream(spark, landing, out, cp)
    land(spark, rows, landing, [2, 3])
    for _ in range(2):  # the second restart finds nothing new
        keyed_state.exposure_stream(spark, landing, out, cp)
        profile = keyed_state.read_exposure_profile(spark, out, landing)
        assert {(r.batch_id, r.date): (r.n_scenarios, r.expected_exposure) for r in profile.collect()} == want
