"""Per-scenario jobs over the odd-rows log, against brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

import brute
from valustream.plans import scenario_jobs as sj


@pytest.fixture(scope="module")
def recs(odd_dir):
    return brute.decodable(odd_dir)


def _tie_groups(points):
    """Sorted points cut into runs that compare equal."""
    out, cur = [], []
    for p in brute.sort_points(points):
        if cur and brute.cmp_points(cur[-1], p) != 0:
            out.append(cur)
            cur = []
        cur.append(p)
    if cur:
        out.append(cur)
    return out


def _check_order(points_expected, got_items, render):
    """``got_items`` equals the sorted expected points, up to the order within ties."""
    pos = 0
    for group in _tie_groups(points_expected):
        want = Counter(render(p) for p in group)
        have = Counter(got_items[pos:pos + len(group)])
        assert want == have
        pos += len(group)
    assert pos == len(got_items)


def _by_scenario(recs):
    g = defaultdict(list)
    for r in recs:
        g[r["scenario"]].append((r["date"], r["mtms"]))
    return g


def test_group_by_scenario(spark, odd_dir, recs):
    got = {r.scenario: r.mtms for r in sj.group_by_scenario(spark, odd_dir).collect()}
    want = _by_scenario(recs)
    assert set(got) == set(want)
    for sc, pts in want.items():
        _check_order(pts, got[sc], lambda p: brute.text(p[1]))


def test_build_trajectory_and_vectors(spark, odd_dir, recs):
    want = _by_scenario(recs)
    traj = {r.scenario: [(p.date, brute.bits(p.mtms)) for p in r.points] for r in sj.build_trajectory(spark, odd_dir).collect()}
    vecs = {r.scenario: [brute.bits(v) for v in r.vectors] for r in sj.group_vectors(spark, odd_dir).collect()}
    assert set(traj) == set(want) == set(vecs)
    for sc, pts in want.items():
        _check_order(pts, traj[sc], lambda p: (p[0], brute.bits(p[1])))
        _check_order(pts, vecs[sc], lambda p: brute.bits(p[1]))


def test_count_and_explode(spark, odd_dir, recs):
    want = Counter(r["scenario"] for r in recs)
    got = {r.scenario: r.n_records for r in sj.count_by_scenario(spark, odd_dir).collect()}
    assert got == dict(want)
    rows = sj.explode_sink_rows(spark, odd_dir).collect()
    per = defaultdict(dict)
    for r in rows:
        assert r.pos not in per[r.sc]
        per[r.sc][r.pos] = r.mtms
    groups = _by_scenario(recs)
    assert set(per) == {str(s) for s in groups}
    for sc, pts in groups.items():
        items = [per[str(sc)][i] for i in range(len(pts))]
        _check_order(pts, items, lambda p: brute.text(p[1]))


def test_project_valuations(spark, odd_dir, recs):
    got = Counter((r.scenario, r.date, brute.bits(r.mtms)) for r in sj.project_valuations(spark, odd_dir).collect())
    assert got == Counter((r["scenario"], r["date"], brute.bits(r["mtms"])) for r in recs)


def test_top_scenarios(spark, odd_dir, recs):
    counts = Counter(r["scenario"] for r in recs)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = sj.top_scenarios_by_records(spark, odd_dir).orderBy("rank").collect()
    assert [(r.rank, r.scenario, r.n_records) for r in got] == [(i + 1, s, n) for i, (s, n) in enumerate(ranked)]
    assert all(math.isclose(r.share, r.n_records / len(recs)) for r in got)


def test_spread_coverage_jobs(spark, odd_dir, recs):
    by_sc = defaultdict(list)
    for r in recs:
        by_sc[r["scenario"]].append(r)
    spread = {r.scenario: (r.n_records, r.n_jobs, r.n_partitions, r.n_topics) for r in sj.scenario_partition_spread(spark, odd_dir).collect()}
    assert spread == {
        sc: (len(rs), len({r["job_id"] for r in rs}), len({(r["topic"], r["partition"]) for r in rs}), len({r["topic"] for r in rs}))
        for sc, rs in by_sc.items()
    }
    cov = {r.scenario: (r.n_records, r.n_dates, list(r.missing_dates), r.complete) for r in sj.scenario_date_coverage(spark, odd_dir).collect()}
    for sc, rs in by_sc.items():
        dates = {r["date"] for r in rs if 1 <= r["date"] <= 76}
        missing = [d for d in range(1, 77) if d not in dates]
        assert cov[sc] == (len(rs), len(dates), missing, not missing)
    jobs = defaultdict(set)
    for r in recs:
        jobs[(r["job_id"], r["scenario"])].add(r["date"])
    want = {}
    for k, ds in jobs.items():
        inr = {d for d in ds if 1 <= d <= 76}
        if len(inr) < 76:
            want[k] = (len(inr), max(inr) if inr else None)
    got = {(r.job_id, r.scenario): (r.n_dates, r.last_date) for r in sj.incomplete_jobs(spark, odd_dir).collect()}
    assert got == want


def test_job_summary(spark, odd_dir, recs):
    jobs = defaultdict(list)
    for r in recs:
        jobs[(r["job_id"], r["scenario"], r["hop_limit"])].append(r)
    got = {(r.job_id, r.scenario, r.hop_limit): (r.n_records, r.n_dates, r.n_partitions, r.first_ts, r.last_ts)
           for r in sj.job_summary(spark, odd_dir).collect()}
    assert set(got) == set(jobs)
    for k, rs in jobs.items():
        n, nd, npart, first, last = got[k]
        assert (n, nd, npart) == (len(rs), len({r["date"] for r in rs}), len({(r["topic"], r["partition"]) for r in rs}))
        assert first.replace(tzinfo=None) == min(r["timestamp"] for r in rs).replace(tzinfo=None)


def test_vector_lengths_and_conflicts(spark, odd_dir, recs):
    lens = defaultdict(list)
    for r in recs:
        lens[len(r["mtms"])].append(r["scenario"])
    got = {r.n_elements: (r.n_records, r.n_scenarios) for r in sj.vector_length_profile(spark, odd_dir).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in lens.items()}
    pairs = defaultdict(list)
    for r in recs:
        pairs[(r["scenario"], r["date"])].append(r)
    want = {}
    for k, rs in pairs.items():
        nv = len({brute.bits(r["mtms"]) for r in rs})
        if nv >= 2:
            want[k] = (len(rs), nv, len({r["job_id"] for r in rs}))
    got = {(r.scenario, r.date): (r.n_records, r.n_vectors, r.n_jobs) for r in sj.conflicting_valuations(spark, odd_dir).collect()}
    assert got == want


def _latest(recs):
    best = {}
    counts = Counter()
    for r in recs:
        k = (r["scenario"], r["date"])
        counts[k] += 1
        order = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return best, counts


def test_latest_per_scenario_date(spark, odd_dir, recs):
    best, counts = _latest(recs)
    got = {(r.scenario, r.date): (r.job_id, brute.bits(r.mtms), r.n_records)
           for r in sj.latest_valuation_per_scenario_date(spark, odd_dir).collect()}
    assert got == {k: (v[1]["job_id"], brute.bits(v[1]["mtms"]), counts[k]) for k, v in best.items()}


def test_exposures(spark, odd_dir, recs):
    best, _ = _latest([r for r in recs if 1 <= r["date"] <= 76])
    per_date = defaultdict(list)
    for (sc, d), (_, r) in best.items():
        if all(math.isfinite(x) for x in r["mtms"]):
            per_date[d].append(max(sum(r["mtms"]), 0.0))
    ee = {r.date: (r.n_scenarios, r.expected_exposure) for r in sj.expected_exposure_profile(spark, odd_dir).collect()}
    assert set(ee) == set(per_date)
    for d, xs in per_date.items():
        assert ee[d][0] == len(xs)
        assert math.isclose(ee[d][1], sum(xs) / len(xs), rel_tol=1e-9, abs_tol=1e-9)
    pfe = {r.date: (r.n_scenarios, r.pfe) for r in sj.potential_future_exposure(spark, odd_dir).collect()}
    for d, xs in per_date.items():
        k = math.ceil(0.975 * len(xs))
        assert pfe[d][0] == len(xs)
        assert math.isclose(pfe[d][1], sorted(xs)[k - 1], rel_tol=1e-9, abs_tol=1e-12)


def test_approximations(spark, odd_dir, recs):
    counts = Counter(r["scenario"] for r in recs)
    n = len(recs)
    heavy = {r.scenario: r.est_records for r in sj.approx_heavy_scenarios(spark, odd_dir).collect()}
    for sc, c in counts.items():
        if c >= 0.01 * n:
            assert sc in heavy
        if c < 0.005 * n:
            assert sc not in heavy
    for sc, est in heavy.items():
        assert abs(est - counts[sc]) <= 0.005 * n
    elems = defaultdict(list)
    for r in recs:
        if 1 <= r["date"] <= 76:
            elems[r["date"]].extend(x for x in r["mtms"] if math.isfinite(x))
    for r in sj.approx_value_quantiles_by_date(spark, odd_dir).collect():
        xs = elems[r.date]
        below = sum(1 for x in xs if x < r.value)
        at_or_below = sum(1 for x in xs if x <= r.value)
        assert below <= (r.q + 0.01) * len(xs) and at_or_below >= (r.q - 0.01) * len(xs)


def test_sample_is_whole_scenarios(spark, odd_dir, recs):
    got = sj.sample_scenarios(spark, odd_dir, fraction=0.3, seed=7).collect()
    kept = {r.scenario for r in got}
    by_sc = Counter(r["scenario"] for r in recs)
    assert Counter(r.scenario for r in got) == Counter({s: by_sc[s] for s in kept})
    again = {r.scenario for r in sj.sample_scenarios(spark, odd_dir, fraction=0.3, seed=7).collect()}
    assert again == kept
    s, f = len(by_sc), 0.3
    assert abs(len(kept) - s * f) <= 4 * math.sqrt(s * f * (1 - f))


def test_trajectory_points_number_each_scenario(spark, odd_dir, recs):
    rows = sj.trajectory_points(spark, odd_dir).collect()
    per = defaultdict(dict)
    for r in rows:
        per[r.scenario][r.pos] = (r.date, brute.bits(r.mtms))
    groups = _by_scenario(recs)
    assert set(per) == set(groups)
    for sc, pts in groups.items():
        items = [per[sc][i] for i in range(len(pts))]
        _check_order(pts, items, lambda p: (p[0], brute.bits(p[1])))
