"""Allow and block lists for web addresses.

An address is looked up the way browsers look up dangerous sites: it is expanded into every
host suffix with every path prefix that a rule could name, the short hash prefixes of these
expressions are joined with those of the rules, and the full digests confirm what the short
ones suggest.  Only hashes meet in the join, whatever the length of the addresses.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Hexadecimal digits of a digest that the join compares: 32 bits.
PREFIX_DIGITS = 8


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return _lower(host), path


def _labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit("[.]")) + 1


def _hashed(rules: DataFrame) -> DataFrame:
    """One row per rule text with its digest; of equal texts, a blocking one counts."""
    text = F.when(F.instr("rule", "/") > 0, F.col("rule")).otherwise(F.concat("rule", F.lit("/")))
    host = _lower(F.substring_index(text, "/", 1))
    path = F.substr(text, F.length(host) + 1)
    return (
        rules.where(F.col("rule").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .select(host.alias("rule_host"), path.alias("rule_path"), "verdict")
        .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("digest", F.sha2("rule", 256))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Every row of ``pages`` with its ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    ``rules`` has the columns ``rule``, a host with a path such as ``example.org/en/``, and
    ``verdict``, ``allow`` or ``block``; other rows of it are ignored.  A rule fits its host and
    all subdomains where the address's path starts with the rule's path.  The longest fitting rule
    wins; of equally long ones, that with the longer host.  Addresses that no rule fits, null and
    broken ones among them, get a null rule and the verdict ``otherwise``.  Columns of ``pages``
    named like one of the four new ones are replaced; repeated rows stay.
    """
    hashed = _hashed(rules)
    # How many host labels and path characters rules have: one entry per length in use.
    shapes = hashed.select(_labels(F.col("rule_host")).alias("labels"), F.length("rule_path").alias("length")).distinct().collect()
    host, path = host_and_path(F.col(url))
    new = ("host", "path", "rule", "verdict")
    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in new]).alias("_page"), host.alias("host"), path.alias("path"))

    expressions = F.array_compact(F.array(*[
        F.when((_labels(F.col("host")) >= s.labels) & (F.length("path") >= s.length),
               F.sha2(F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.length)), 256))
        for s in shapes
    ]).cast("array<string>"))
    short = lambda digest: F.substring(digest, 1, PREFIX_DIGITS)
    looked_up = judged.select("host", "path").where("path != ''").distinct().select("host", "path", F.explode(expressions).alias("found"))
    fits = looked_up.withColumn("prefix", short("found")).join(hashed.withColumn("prefix", short("digest")), "prefix").where("found = digest")
    winner = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length("rule_host")))
    decided = fits.groupBy("host", "path").agg(winner.alias("_decided"))
    return judged.join(decided, ["host", "path"], "left").select(
        "_page.*", "host", "path", F.col("_decided.rule").alias("rule"), F.coalesce("_decided.verdict", F.lit(otherwise)).alias("verdict"))
