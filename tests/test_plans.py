"""Plan shapes, and results that must not depend on partitioning."""

from __future__ import annotations

import re
import struct

import avro_plain as ref
from valustream.plans import scenario_jobs as sj
from valustream.schemas import MESSAGE_LOG, RECORD_ID
from valustream.operators import scenarios
from valustream.operators.messages import decodable


def test_groups_are_sorted_per_date_and_joined_last(spark, small_dir):
    """Two shuffles: by scenario and date, where records are sorted, then by scenario."""
    plan = sj.group_by_scenario(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", re.sub(r"#\d+L?", "", plan))
    assert shuffles == ["scenario", "scenario, date"]


def test_messages_are_decoded_once(spark, small_dir):
    """The filter on undecodable messages and the columns after it share one pass through Python."""
    recs = decodable(spark.read.parquet(f"{small_dir}/mtm_messages.parquet"))
    assert recs._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_groups_do_not_depend_on_partitioning(spark, small_dir):
    raw = sj.landed_valuations(spark, small_dir)

    def result(df):
        return {r.scenario: sorted(r.mtms) for r in scenarios.texts(df, RECORD_ID).collect()}

    base = result(raw)
    assert result(raw.repartition(13)) == base
    assert result(raw.union(raw).repartition(3, "offset")) == base  # every record landed twice


def test_hot_scenario_counts(spark, scratch):
    # Made-up log: one scenario holds most records, others one each, plus landed copies.
    rows = []
    for i in range(300):
        sc = 5 if i % 3 else 1000 + i
        rows.append((ref.encode_key("job", sc, 1), ref.encode_value(1 + i % 76, [float(i)]), "mtms", i % 4, i, None, 0, 0))
    rows += rows[:50]
    df = spark.createDataFrame(rows, MESSAGE_LOG).repartition(7)
    path = scratch("hot-log")
    df.write.parquet(f"{path}/mtm_messages.parquet")
    got = {r.scenario: r.n_records for r in sj.count_by_scenario(spark, path).collect()}
    assert got[5] == 200 and sum(got.values()) == 300
    rows_out = sj.explode_sink_rows(spark, path).where("sc = '5'").collect()
    assert sorted(r.pos for r in rows_out) == list(range(200))
    dec = decodable(spark.read.parquet(f"{path}/mtm_messages.parquet").distinct()).where("scenario = 5").count()
    assert dec == 200
    assert struct.pack("<d", 1.0)


def test_offsets_stay_contiguous_with_many_identical_messages(spark):
    from collections import defaultdict

    from valustream.sinks.log import assign_offsets

    # Made-up log: topic mtms has partitions 0-2 ending at offsets 9, 19 and 29.
    existing = spark.createDataFrame(
        [(None, None, "mtms", p, 10 * p + 9, None, 0, 0) for p in range(3)] + [(None, None, "other", 7, 99, None, 0, 0)],
        MESSAGE_LOG,
    )
    same = (ref.encode_key("job", 1, 1), ref.encode_value(1, [0.5]))
    msgs = [same] * 500 + [(ref.encode_key(f"j{i}", i, 1), ref.encode_value(2, [1.0])) for i in range(100)]
    out = assign_offsets(spark.createDataFrame(msgs, "key binary, value binary").repartition(5), existing, "mtms", buckets=16).collect()
    assert len(out) == 600
    by_part = defaultdict(list)
    key_part = {}
    for r in out:
        assert key_part.setdefault(bytes(r.key), r.partition) == r.partition
        by_part[r.partition].append(r.offset)
    for p, offs in by_part.items():
        assert sorted(offs) == list(range(10 * p + 10, 10 * p + 10 + len(offs)))
