"""Column functions that decode and encode valuation messages.

Each function wraps the vectorised codec in :mod:`valustream.functions.avro_codec` as an
Arrow UDF, so Spark ships whole Arrow batches of key or value bytes to Python and gets
whole batches of typed columns back.  Keys and values are separate expressions, so a
query that needs only the key never decodes a value.

On a cluster with the ``spark-avro`` module, :func:`decode_key_spark_avro` and
:func:`decode_value_spark_avro` decode the same bytes with ``from_avro``.  The Arrow codec
stays the default because it applies the strict width rules for ints and longs (Java
Avro truncates over-wide varints) and needs no extra module.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valustream.functions import avro_codec
from valustream.schemas import KEY_STRUCT, VALUE_STRUCT


@F.arrow_udf(KEY_STRUCT)
def _decode_key_udf(key: pa.Array) -> pa.Array:
    return avro_codec.decode_keys(key)


@F.arrow_udf(VALUE_STRUCT)
def _decode_value_udf(value: pa.Array) -> pa.Array:
    return avro_codec.decode_values(value)


# Spark copies a deterministic function into each filter on its result, and so decodes twice.
@F.arrow_udf(KEY_STRUCT)
def _decode_key_once(key: pa.Array) -> pa.Array:
    return avro_codec.decode_keys(key)


@F.arrow_udf(VALUE_STRUCT)
def _decode_value_once(value: pa.Array) -> pa.Array:
    return avro_codec.decode_values(value)


_decode_key_once = _decode_key_once.asNondeterministic()
_decode_value_once = _decode_value_once.asNondeterministic()


@F.arrow_udf(T.ArrayType(VALUE_STRUCT))
def _decode_record_list_udf(records: pa.Array) -> pa.Array:
    return avro_codec.decode_record_lists(records)


@F.arrow_udf(T.BinaryType())
def _encode_key_udf(job_id: pa.Array, scenario: pa.Array, hop_limit: pa.Array) -> pa.Array:
    return avro_codec.encode_keys(job_id, scenario, hop_limit)


@F.arrow_udf(T.BinaryType())
def _encode_value_udf(date: pa.Array, mtms: pa.Array) -> pa.Array:
    return avro_codec.encode_values(date, mtms)


@F.arrow_udf(T.BinaryType())
def _pack_udf(mtms: pa.Array) -> pa.Array:
    return avro_codec.pack_big_endian(mtms)


def decode_key(key: Column | str, once: bool = False) -> Column:
    """``struct<job_id, scenario, hop_limit>`` of an Avro key; null when null or undecodable.

    With ``once``, filters on the result don't decode again; it can't stand inside an aggregate then.
    """
    return (_decode_key_once if once else _decode_key_udf)(_c(key))


def decode_value(value: Column | str, once: bool = False) -> Column:
    """``struct<date, mtms>`` of an Avro value, like :func:`decode_key`."""
    return (_decode_value_once if once else _decode_value_udf)(_c(value))


def decode_record_list(records: Column | str) -> Column:
    """Decode an ``array<struct<topic, partition, offset, value>>`` of records into their
    ``struct<date, mtms>`` values, dropping copies of a record and undecodable values."""
    return _decode_record_list_udf(_c(records))


def encode_key(job_id: Column | str, scenario: Column | str, hop_limit: Column | str) -> Column:
    """Avro key bytes of non-null fields.  Reject rows with nulls before calling."""
    return _encode_key_udf(_c(job_id), _c(scenario), _c(hop_limit))


def encode_value(date: Column | str, mtms: Column | str) -> Column:
    """Avro value bytes of a non-null date and a vector without null elements."""
    return _encode_value_udf(_c(date), _c(mtms))


def pack_doubles(mtms: Column | str) -> Column:
    """Big-endian IEEE-754 bytes of a vector, 8 per element; ``[]`` gives empty bytes."""
    return _pack_udf(_c(mtms))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_key_spark_avro(key: Column | str) -> Column:
    """:func:`decode_key` through Spark's ``from_avro`` (needs the spark-avro module).

    JVM-side and codegen-friendly, but with Java Avro's width rules: an over-wide int or
    long varint is truncated rather than rejected.  Undecodable keys give null.
    """
    from pyspark.sql.avro.functions import from_avro

    from valustream.schemas import KEY_AVRO_SCHEMA

    s = from_avro(_c(key), KEY_AVRO_SCHEMA, {"mode": "PERMISSIVE"})
    return F.when(s.isNotNull(), F.struct(
        s["jobId"].alias("job_id"), s["scenario"].alias("scenario"), s["hopLimit"].alias("hop_limit")
    ))


def decode_value_spark_avro(value: Column | str) -> Column:
    """:func:`decode_value` through Spark's ``from_avro`` (needs the spark-avro module)."""
    from pyspark.sql.avro.functions import from_avro

    from valustream.schemas import VALUE_AVRO_SCHEMA

    s = from_avro(_c(value), VALUE_AVRO_SCHEMA, {"mode": "PERMISSIVE"})
    return F.when(s.isNotNull(), F.struct(s["date"].alias("date"), s["mtms"].alias("mtms")))
