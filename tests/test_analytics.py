"""Trajectory clustering and anomaly scoring on made-up logs with a known answer."""

from __future__ import annotations

import datetime as dt
import math

import avro_plain as ref
from valustream.plans import analytics_jobs
from valustream.schemas import MESSAGE_LOG

T0 = dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)


def _write_log(spark, path, points):
    rows = []
    for i, (sc, date, mtms) in enumerate(points):
        rows.append((ref.encode_key(f"job-{sc}", sc, 1), ref.encode_value(date, mtms), "mtms", sc % 3, i,
                     T0 + dt.timedelta(seconds=i), 0, 0))
    spark.createDataFrame(rows, MESSAGE_LOG).write.parquet(f"{path}/mtm_messages.parquet")


def test_clusters_separate_rising_from_falling_paths(spark, scratch):
    # Made-up paths: scenarios 0-9 rise with the date, 10-19 fall, each with a small wobble.
    points = []
    for sc in range(20):
        for d in range(1, 77):
            trend = d if sc < 10 else 77 - d
            points.append((sc, d, [trend + 0.1 * math.sin(sc + d), 0.0]))
    path = scratch("clusters")
    _write_log(spark, path, points)
    got = {r.scenario: (r.cluster, r.n_dates, r.distance) for r in analytics_jobs.trajectory_clusters(spark, path, k=2).collect()}
    assert set(got) == set(range(20))
    rising = {got[s][0] for s in range(10)}
    falling = {got[s][0] for s in range(10, 20)}
    assert len(rising) == 1 and len(falling) == 1 and rising != falling
    assert all(v[1] == 76 and v[2] >= 0 for v in got.values())


def test_anomaly_score_flags_the_mispriced_record(spark, scratch):
    # Made-up valuations: every scenario near 1.0 on every date, except one record at 50.
    points = []
    for sc in range(30):
        for d in range(1, 11):
            value = 50.0 if (sc, d) == (7, 4) else 1.0 + 0.01 * ((sc * 7 + d) % 5)
            points.append((sc, d, [value]))
    points.append((99, 1, [float("nan")]))
    path = scratch("anomaly")
    _write_log(spark, path, points)
    rows = analytics_jobs.valuation_anomaly_scores(spark, path).collect()
    assert len(rows) == len(points)
    ranked = sorted((r for r in rows if math.isfinite(r.score)), key=lambda r: -r.score)
    assert (ranked[0].scenario, ranked[0].date) == (7, 4)
    assert [r.score for r in rows if r.scenario == 99] == [float("inf")]
