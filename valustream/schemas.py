"""Schemas of the message log, the decoded messages and the tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# Broker envelope of a message, as Spark's Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# The landed message log: the envelope plus the landing segment of each record.
MESSAGE_LOG = T.StructType(ENVELOPE.fields + [T.StructField("segment", T.IntegerType())])

# The three columns that identify one record of the log.
RECORD_ID = ["topic", "partition", "offset"]

KEY_STRUCT = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("scenario", T.LongType()),
    T.StructField("hop_limit", T.IntegerType()),
])
VALUE_STRUCT = T.StructType([
    T.StructField("date", T.IntegerType()),
    T.StructField("mtms", T.ArrayType(T.DoubleType())),
])

# The message schemas in Avro form, for from_avro/to_avro on clusters that have spark-avro.
KEY_AVRO_SCHEMA = """{"type": "record", "name": "MtmTradeMessageKey", "fields": [
  {"name": "jobId", "type": "string"},
  {"name": "scenario", "type": "long"},
  {"name": "hopLimit", "type": "int"}]}"""
VALUE_AVRO_SCHEMA = """{"type": "record", "name": "MtmTradeMessageValue", "fields": [
  {"name": "date", "type": "int"},
  {"name": "mtms", "type": {"type": "array", "items": "double"}}]}"""

# Typed valuations as staged for publishing.
VALUATION = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("scenario", T.LongType()),
    T.StructField("hop_limit", T.IntegerType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("mtms", T.ArrayType(T.DoubleType())),
    T.StructField("produced_at", T.TimestampType()),
])

# The keyed scenario store: scenario id as decimal text, last vector written as text.
SCENARIO_STORE = T.StructType([
    T.StructField("sc", T.StringType(), False),
    T.StructField("mtms", T.StringType()),
])

# Number of valuation dates in a full scenario.
N_DATES = 76

# Reasons a record of the log is set aside, in the order they are checked.
NULL_KEY, BAD_KEY, NULL_VALUE, BAD_VALUE = "null_key", "bad_key", "null_value", "bad_value"
