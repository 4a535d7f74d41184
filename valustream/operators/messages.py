"""Operators on messages: keep the payload, decode, project, encode and validate.

``decode`` and ``encode`` are the Avro message codec as column operations over a whole
table or stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valustream.functions.avro import decode_key, decode_value, encode_key, encode_value
from valustream.functions.vectors import has_null_element
from valustream.schemas import BAD_KEY, BAD_VALUE, NULL_KEY, NULL_VALUE

DECODED_FIELDS = ["job_id", "scenario", "hop_limit", "date", "mtms"]
VALUATION_REQUIRED = ["job_id", "scenario", "hop_limit", "date", "mtms"]


def select_payload(log: DataFrame) -> DataFrame:
    """Keep each record's key and value bytes and drop the broker metadata."""
    return log.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def decode(records: DataFrame, strict: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Decode the Avro key and value of each record into five typed columns and ``error``.

    ``error`` is the first of ``null_key``, ``bad_key``, ``null_value`` and ``bad_value``
    that applies, else null; the five fields are set only when ``error`` is null.  Columns
    in ``keep`` (default: all but key and value) are carried through.  With ``strict`` the
    job fails at the first record that does not decode.
    """
    if keep is None:
        keep = [c for c in records.columns if c not in ("key", "value")]
    k = F.col("_key")
    v = F.col("_value")
    error = (
        F.when(F.col("key").isNull(), F.lit(NULL_KEY))
        .when(k.isNull(), F.lit(BAD_KEY))
        .when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(v.isNull(), F.lit(BAD_VALUE))
    )
    staged = records.select(*keep, "key", "value", decode_key("key").alias("_key"), decode_value("value").alias("_value"))
    staged = staged.withColumn("error", error)
    if strict:
        staged = staged.where(_fail_on_error())
    ok = F.col("error").isNull()
    return staged.select(
        *keep,
        F.when(ok, k.job_id).alias("job_id"),
        F.when(ok, k.scenario).alias("scenario"),
        F.when(ok, k.hop_limit).alias("hop_limit"),
        F.when(ok, v.date).alias("date"),
        F.when(ok, v.mtms).alias("mtms"),
        "error",
    )


def _fail_on_error() -> Column:
    message = F.concat_ws(
        " ", F.lit("undecodable record:"), F.col("error"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in ("topic", "partition", "offset")],
    )
    return F.when(F.col("error").isNull(), F.lit(True)).otherwise(F.raise_error(message))


def decodable(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records whose key and value both decode, with the five decoded fields.

    ``records`` must already be one row per ``(topic, partition, offset)``; the columns in
    ``keep`` (default: all but key and value) are carried through.
    """
    if keep is None:
        keep = [c for c in records.columns if c not in ("key", "value")]
    k = decode_key("key", once=True).alias("_key")
    v = decode_value("value", once=True).alias("_value")
    # Null payloads never decode: filtering them first keeps them out of the Python workers,
    # and the filter reaches the Parquet scan.
    present = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    staged = present.select(*keep, k, v).where(F.col("_key").isNotNull() & F.col("_value").isNotNull())
    return staged.select(
        *keep,
        F.col("_key.job_id").alias("job_id"),
        F.col("_key.scenario").alias("scenario"),
        F.col("_key.hop_limit").alias("hop_limit"),
        F.col("_value.date").alias("date"),
        F.col("_value.mtms").alias("mtms"),
    )


def project_valuations(decoded: DataFrame) -> DataFrame:
    """Reduce decoded messages to valuations: scenario, date and vector."""
    return decoded.select("scenario", "date", "mtms")


def quarantine(records: DataFrame) -> DataFrame:
    """Records whose key or value is missing or does not decode, with raw bytes and a reason."""
    decoded = decode(records, keep=["topic", "partition", "offset", "key", "value"])
    return decoded.where(F.col("error").isNotNull()).select(
        "topic", "partition", "offset",
        F.col("error").alias("reason"),
        F.lower(F.hex("key")).alias("key_hex"),
        F.lower(F.hex("value")).alias("value_hex"),
    )


def valuation_problems(valuations: DataFrame) -> Column:
    """Sorted list of schema problems of a staged valuation row (empty when valid)."""
    checks = [
        F.when(F.col("job_id").isNull(), F.lit("null_job_id")),
        F.when(F.col("scenario").isNull(), F.lit("null_scenario")),
        F.when(F.col("hop_limit").isNull(), F.lit("null_hop_limit")),
        F.when(F.col("date").isNull(), F.lit("null_date")),
        F.when(F.col("mtms").isNull(), F.lit("null_mtms")),
        F.when(F.coalesce(has_null_element("mtms"), F.lit(False)), F.lit("null_element")),
    ]
    return F.array_sort(F.array_compact(F.array(*checks)))


def is_valid_valuation() -> Column:
    """True for a staged row whose five message fields are present, with no null element."""
    cond = F.lit(True)
    for c in VALUATION_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond & ~F.coalesce(has_null_element("mtms"), F.lit(True))


def validate_valuations(valuations: DataFrame) -> DataFrame:
    """Rows that break the message schema, with their problems."""
    return (
        valuations.select("job_id", "scenario", "date", valuation_problems(valuations).alias("problems"))
        .where(F.size("problems") > 0)
    )


def rejected_valuations(valuations: DataFrame) -> DataFrame:
    """Invalid staged rows with the names of their missing fields, for a rejects table."""
    return valuations.withColumn("problems", valuation_problems(valuations)).where(F.size("problems") > 0)


def encode(valuations: DataFrame, strict: bool = False) -> DataFrame:
    """Encode valid staged valuations as Avro ``key`` and ``value`` bytes, one message per row.

    Invalid rows produce no message (see :func:`rejected_valuations` to keep them aside);
    with ``strict`` the first invalid row fails the job instead.
    """
    if strict:
        problems = valuation_problems(valuations)
        checked = valuations.where(
            F.when(F.size(problems) == 0, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid valuation row: "), F.array_join(problems, ",")))
            )
        )
    else:
        checked = valuations.where(is_valid_valuation())
    return checked.select(
        encode_key("job_id", "scenario", "hop_limit").alias("key"),
        encode_value("date", "mtms").alias("value"),
    )


def encode_with(valuations: DataFrame, keep: list[str]) -> DataFrame:
    """Encode valid rows, carrying ``keep`` columns next to ``key`` and ``value``."""
    return valuations.where(is_valid_valuation()).select(
        *keep,
        encode_key("job_id", "scenario", "hop_limit").alias("key"),
        encode_value("date", "mtms").alias("value"),
    )
