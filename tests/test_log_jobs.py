"""Jobs on the raw log, staged valuations and the store, against brute-force answers."""

from __future__ import annotations

import datetime as dt
import struct
from collections import Counter, defaultdict

import pytest

import avro_plain as ref
import brute
from valustream.plans import log_jobs as lj


@pytest.fixture(scope="module")
def records(odd_dir):
    return brute.distinct_records(odd_dir)


def _ts(x):
    return x.replace(tzinfo=None) if x is not None else None


def test_decode_and_quarantine(spark, odd_dir, records):
    got = {(r.topic, r.partition, r.offset): r for r in lj.decode_messages(spark, odd_dir).collect()}
    assert len(got) == len(records)
    bad = {}
    for r in records:
        err, f = ref.classify(r["key"], r["value"])
        g = got[(r["topic"], r["partition"], r["offset"])]
        assert g.error == err
        if err is None:
            assert (g.job_id, g.scenario, g.hop_limit, g.date) == f[:4] and brute.bits(g.mtms) == brute.bits(f[4])
        else:
            assert (g.job_id, g.scenario, g.hop_limit, g.date, g.mtms) == (None,) * 5
            bad[(r["topic"], r["partition"], r["offset"])] = (
                err, None if r["key"] is None else r["key"].hex(), None if r["value"] is None else r["value"].hex()
            )
    q = {(r.topic, r.partition, r.offset): (r.reason, r.key_hex, r.value_hex) for r in lj.quarantine_bad_payloads(spark, odd_dir).collect()}
    assert q == bad


def test_strict_decode_fails(spark, odd_dir):
    with pytest.raises(Exception, match="undecodable record"):
        lj.decode_messages(spark, odd_dir, strict=True).collect()


def test_payload_and_dedupe(spark, odd_dir, records):
    got = Counter((r.key, r.value) for r in lj.select_payload(spark, odd_dir).collect())
    assert got == Counter((r["key"], r["value"]) for r in records)
    ded = lj.dedupe_replayed_records(spark, odd_dir).collect()
    assert len(ded) == len(records)
    assert {(r.topic, r.partition, r.offset) for r in ded} == {(r["topic"], r["partition"], r["offset"]) for r in records}
    sizes = {r.topic: tuple(r)[1:] for r in lj.payload_size_stats(spark, odd_dir).collect()}
    by_topic = defaultdict(list)
    for r in records:
        by_topic[r["topic"]].append(r)
    for t, rs in by_topic.items():
        vals = [len(r["value"]) for r in rs if r["value"] is not None]
        assert sizes[t] == (
            len(rs), sum(r["key"] is None for r in rs), sum(r["value"] is None for r in rs),
            sum(len(r["key"]) for r in rs if r["key"] is not None), sum(vals), max(vals) if vals else 0,
        )


def test_retries(spark, odd_dir, records):
    groups = defaultdict(list)
    for r in records:
        if r["key"] is not None and r["value"] is not None:
            groups[(r["topic"], r["key"], r["value"])].append((r["partition"], r["offset"]))
    want = {}
    for (t, _, _), po in groups.items():
        if len(po) >= 2:
            p, o = min(po)
            want[(t, p, o)] = (len(po), len({x for x, _ in po}))
    got = {(r.topic, r.partition, r.first_offset): (r.n_copies, r.n_partitions) for r in lj.retry_duplicate_messages(spark, odd_dir).collect()}
    assert got == want


def test_partition_summary_gaps_and_lateness(spark, odd_dir, records):
    by_tp = defaultdict(list)
    for r in records:
        by_tp[(r["topic"], r["partition"])].append(r)
    summary = {(r.topic, r.partition): r for r in lj.topic_partition_summary(spark, odd_dir).collect()}
    gaps_want, late_want = set(), {}
    for tp, rs in by_tp.items():
        s = summary[tp]
        offs = sorted(r["offset"] for r in rs)
        nbad = sum(ref.classify(r["key"], r["value"])[0] is not None for r in rs)
        assert (s.n_records, s.min_offset, s.max_offset, s.n_bad) == (len(rs), offs[0], offs[-1], nbad)
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                gaps_want.add((*tp, a + 1, b - 1, b - a - 1))
        prior = None
        for r in sorted(rs, key=lambda r: r["offset"]):
            if prior is not None and (prior - r["timestamp"]).total_seconds() > 3600:
                late_want[(*tp, r["offset"])] = (_ts(prior), int((prior - r["timestamp"]) // dt.timedelta(seconds=1)))
            prior = r["timestamp"] if prior is None else max(prior, r["timestamp"])
    gaps = {tuple(r) for r in lj.partition_offset_gaps(spark, odd_dir).collect()}
    assert gaps == gaps_want
    late = {(r.topic, r.partition, r.offset): (_ts(r.prior_max), r.lateness_seconds) for r in lj.late_arrivals_report(spark, odd_dir).collect()}
    assert late == late_want


def _positions(odd_dir, group=None):
    best = {}
    for c in brute.rows(odd_dir, "consumer_offsets"):
        if group is not None and c["group_id"] != group:
            continue
        k = (c["group_id"], c["topic"], c["partition"])
        o = (c["committed_at"], c["committed_offset"])
        if k not in best or o > best[k]:
            best[k] = o
    return {k: v[1] for k, v in best.items()}


def test_lag_and_resume(spark, odd_dir, records):
    ends = defaultdict(lambda: None)
    for r in records:
        k = (r["topic"], r["partition"])
        ends[k] = max(ends[k] or -1, r["offset"] + 1)
    pos = _positions(odd_dir)
    got = {(r.group_id, r.topic, r.partition): (r.committed_offset, r.end_offset, r.lag) for r in lj.consumer_group_lag(spark, odd_dir).collect()}
    want = {k: (v, ends[k[1:]], None if ends[k[1:]] is None else ends[k[1:]] - v) for k, v in pos.items()}
    assert got == want
    mine = {k[1:]: v for k, v in _positions(odd_dir, "mtm-store-writer").items()}
    want_r = {(r["topic"], r["partition"], r["offset"]) for r in records
              if (r["topic"], r["partition"]) not in mine or r["offset"] >= mine[(r["topic"], r["partition"])]}
    got_r = {(r.topic, r.partition, r.offset) for r in lj.resume_from_committed_offsets(spark, odd_dir).collect()}
    assert got_r == want_r


def test_backfill(spark, odd_dir, records):
    start = dt.datetime(2026, 10, 6, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 10, 8, tzinfo=dt.timezone.utc)
    by_tp = defaultdict(list)
    for r in records:
        by_tp[(r["topic"], r["partition"])].append(r)
    want = set()
    for tp, rs in by_tp.items():
        last = max(r["offset"] for r in rs) + 1
        s = min((r["offset"] for r in rs if r["timestamp"] >= start), default=last)
        e = min((r["offset"] for r in rs if r["timestamp"] >= end), default=last)
        want |= {(*tp, r["offset"]) for r in rs if s <= r["offset"] < e}
    got = {(r.topic, r.partition, r.offset) for r in lj.bounded_offset_backfill(spark, odd_dir).collect()}
    assert got == want


def _valid(v):
    return all(v[c] is not None for c in ("job_id", "scenario", "hop_limit", "date", "mtms")) and None not in v["mtms"]
