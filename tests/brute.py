"""Brute-force answers computed in plain Python, one record at a time.

Slow and obviously correct: each function reads the Parquet tables with pyarrow and
follows the definition of a report literally.  Tests compare the Spark jobs with these.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from functools import cmp_to_key

import pyarrow.parquet as pq

import avro_plain as ref


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def distinct_records(tables_dir: str) -> list[dict]:
    seen = {}
    for r in rows(tables_dir, "mtm_messages"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def decodable(tables_dir: str) -> list[dict]:
    out = []
    for r in distinct_records(tables_dir):
        err, f = ref.classify(r["key"], r["value"])
        if err is None:
            job, sc, hop, date, mtms = f
            out.append({**r, "job_id": job, "scenario": sc, "hop_limit": hop, "date": date, "mtms": mtms})
    return out


def _cmp_double(a: float, b: float) -> int:
    # NaN above everything, -0.0 equal to 0.0.
    if math.isnan(a) or math.isnan(b):
        return (math.isnan(a) - math.isnan(b))
    return (a > b) - (a < b)


def cmp_vectors(a, b) -> int:
    for x, y in zip(a, b):
        c = _cmp_double(x, y)
        if c:
            return c
    return (len(a) > len(b)) - (len(a) < len(b))


def cmp_points(p, q) -> int:
    if p[0] != q[0]:
        return (p[0] > q[0]) - (p[0] < q[0])
    return cmp_vectors(p[1], q[1])


def sort_points(points):
    return sorted(points, key=cmp_to_key(cmp_points))


def text(mtms) -> str:
    return " ".join(ref.java_double(x) for x in mtms)


def group_by_scenario(tables_dir: str) -> dict[int, list[str]]:
    groups = defaultdict(list)
    for r in decodable(tables_dir):
        groups[r["scenario"]].append((r["date"], r["mtms"]))
    return {sc: [text(m) for _, m in sort_points(ps)] for sc, ps in groups.items()}


def bits(mtms) -> tuple:
    return tuple(struct.pack("<d", x) for x in mtms)
