"""The keyed last-write-wins store: provisioning, change sets and replays."""

from __future__ import annotations

import uuid

import pytest

from valustream.sinks import store as stores
from valustream.sinks.files import overwrite_batch, read_batches
from valustream.sinks.log import assign_offsets


def test_change_sets_and_replays(spark, scratch):
    ns = "store_" + uuid.uuid4().hex[:8]
    name = stores.provision(spark, ns, "tests", location=scratch("ks"))
    st = stores.KeyedStore(spark, name, keys=["sc"])
    st.load_base(spark.createDataFrame([("1", "a"), ("2", None), ("3", "c")], "sc string, mtms string"))
    st.write_changes(spark.createDataFrame([("1", "a1"), ("4", "d")], "sc string, mtms string"), 0)
    st.write_changes(spark.createDataFrame([("1", "a2")], "sc string, mtms string"), 1)
    want = {"1": "a2", "2": None, "3": "c", "4": "d"}
    assert {r.sc: r.mtms for r in st.read().collect()} == want
    st.write_changes(spark.createDataFrame([("1", "a2")], "sc string, mtms string"), 1)  # replayed batch
    assert {r.sc: r.mtms for r in st.read().collect()} == want
    # Provisioning again keeps the rows; with the drop the table comes back empty.
    stores.provision(spark, ns, "tests")
    assert st.changes().count() > 0
    stores.provision(spark, ns, "tests", drop_table=True)
    assert st.changes().count() == 0


def test_merges_keep_each_other(spark, scratch):
    name = stores.provision(spark, "merges_" + uuid.uuid4().hex[:8], "tests", location=scratch("merges"))
    st = stores.KeyedStore(spark, name, keys=["sc"])
    for sc in ("1", "2", "2"):
        st.write_changes(spark.createDataFrame([(sc, "0.5")], "sc string, mtms string"), st.next_change())
    assert {r.sc for r in st.read().collect()} == {"1", "2"}


def test_micro_batches_of_one_segment_are_all_kept(spark, scratch):
    path = scratch("segment")
    for micro_batch in (0, 1, 1):
        rows = spark.createDataFrame([(0, f"record {micro_batch}")], "batch_id int, record string")
        overwrite_batch(rows, path, micro_batch=micro_batch)
    kept = read_batches(spark, path, "record string, batch_id int")
    assert sorted(kept.collect()) == [("record 0", 0), ("record 1", 0)]


def test_publishing_to_a_topic_without_partitions_fails(spark):
    log = spark.createDataFrame([], "topic string, partition int, offset bigint, segment int")
    messages = spark.createDataFrame([(bytearray(b"k"), bytearray(b"v"))], "key binary, value binary")
    with pytest.raises(ValueError, match="no partitions"):
        assign_offsets(messages, log, "new-topic")
