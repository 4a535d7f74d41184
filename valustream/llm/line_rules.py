"""Quality rules on lines that many documents of a host share, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valustream.llm.shared import SPACES

SYMBOLS = "#*$%&|<>"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES))


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: _trimmed(x) != "")


def _normalised(line: Column) -> Column:
    return F.lower(F.regexp_replace(_trimmed(line), BETWEEN_WORDS, " "))


def base_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with its word, symbol and repetition counts; a null text counts as empty.

    Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, replacing columns of
    these names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    word_chars = F.length(F.translate(text, SPACES, ""))
    n = F.col("n_words").cast("int")
    counted = (
        docs.withColumn("word_chars", word_chars.cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("_words", F.when(F.col("word_chars") > 0, F.split(_trimmed(text), BETWEEN_WORDS)).otherwise(F.array().cast("array<string>")))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_hashes", F.transform(_lines(text), lambda x: F.xxhash64(x)))
        .withColumn("n_dup_lines", (F.size("_hashes") - F.size(F.array_distinct("_hashes"))).cast("long"))
    )
    # A window is one long: the top bits of its hash, and its position in the low bits.
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(n + F.lit(2))).cast("int")) - F.lit(1)
    at = lambda i: F.get(F.col("_words"), i.cast("int"))
    window = lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2)).bitwiseAND(F.bitwise_not(F.col("_low"))).bitwiseOR(i.cast("long"))
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), window)).otherwise(F.array().cast("array<bigint>"))
    pos = lambda x: x.bitwiseAND(F.col("_low"))

    def same(x, y):
        p, q = pos(x), pos(y)
        equal = at(p) == at(q)
        for k in (1, 2):
            equal = equal & (at(p + k) == at(q + k))
        return F.coalesce((x.bitwiseXOR(y) <= F.col("_low")) & (x.bitwiseXOR(y) >= 0) & equal, F.lit(False))

    def twice(x, i):
        return same(x, F.get(F.col("_windows"), i - 1)) | same(x, F.get(F.col("_windows"), i + 1))

    # A generator's output keeps a later filter from copying these expressions into one another,
    # which would evaluate each array again for every element of the next.
    once = lambda column: F.explode(F.array(column))
    covered = F.transform(F.col("_found"), lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(F.col("_found"), i + 1) - x, F.lit(3).cast("long"))))
    return (
        counted.withColumn("_low", low)
        .withColumn("_windows", F.sort_array(windows))
        .withColumn("_found", F.sort_array(F.transform(F.filter("_windows", twice), pos)))
        .withColumn("n_repeat_words", once(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)))
        .drop("_words", "_hashes", "_low", "_windows", "_found")
    )


def frequent_lines(lines: DataFrame, hosts: DataFrame, min_documents: int, share: float) -> DataFrame:
    """Lines (host, line) in at least ``min_documents`` and a ``share`` of the host's documents.

    Documents of equal text count once, so a copied document does not condemn its own lines.
    """
    return (
        lines.select("host", "line", "content").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_documents)
        .join(hosts, "host")
        .where(F.col("n") >= F.col("documents") * F.lit(share))
        .select("host", "line")
    )


def line_quality(docs: DataFrame, host: str = "source", min_documents: int = 20, share: float = 0.01, most_removed: float = 0.5) -> DataFrame:
    """Verdict on each document after removing the lines its host repeats.

    Lines are compared in lower case with single spaces.  A document fails the base rules with
    fewer than 50 words or with over half of them in repeated 3-word windows; it is depleted
    if shared lines hold more than ``most_removed`` of its words.  Returns doc_id, the base
    measures, n_removed_words, base_failed and kept, one row per input row.  Null hosts form a
    host of their own.
    """
    content = F.xxhash64("text", F.length("text"))
    name = F.xxhash64(F.col(host), F.col(host).isNull())
    rows = docs.select("doc_id", "text", name.alias("host"), content.alias("content"))
    line = F.transform(_lines(F.col("text")), lambda x, i: F.struct(
        F.xxhash64(_normalised(x)).alias("line"), i.alias("at"),
        F.size(F.split(_trimmed(x), BETWEEN_WORDS)).alias("words")))
    lines = rows.select("doc_id", "host", "content", F.inline(line))
    hosts = rows.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    shared = frequent_lines(lines, hosts, min_documents, share)
    # Equal rows name the same lines; distinct counts their words once.
    removed = lines.join(shared, ["host", "line"]).select("doc_id", "host", "content", "at", "words").distinct()
    removed = removed.groupBy("doc_id", "host", "content").agg(F.sum("words").alias("_removed")).select(
        F.col("doc_id").alias("_d"), F.col("host").alias("_h"), F.col("content").alias("_c"), "_removed")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        base_measures(rows).drop("text")
        .join(removed, F.col("doc_id").eqNullSafe(F.col("_d")) & (F.col("host") == F.col("_h")) & (F.col("content") == F.col("_c")), "left")
        .withColumn("n_removed_words", F.coalesce("_removed", F.lit(0)).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_removed_words") <= F.lit(most_removed) * F.col("n_words")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_words", "base_failed", "kept")
    )
