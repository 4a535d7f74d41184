"""Vector texts have the fewest digits that read back to the same double, in Java's form."""

import math
import random

from valustream.functions.vectors import format_decoded_vector, format_vector


def _digits(text: str) -> int:
    return len(text.lower().split("e")[0].replace(".", "").strip("-0"))


def test_shortest_digits(spark):
    """Large and tiny doubles of which some Java versions print more digits than needed."""
    rng = random.Random(1)
    values = [float(f"{rng.choice('-+')}{rng.randrange(10 ** (d - 1), 10**d)}e{e - d}") for e in [*range(14, 28), -321, -310, -5, 0, 7] for d in (1, 2, 5, 15, 16, 17) for _ in range(40)]
    values += [2e23, 8.41e21, 8.240142217920447e18]
    rows = spark.createDataFrame([([x, 0.5],) for x in values], "v array<double>").select(format_vector("v").alias("a"), format_decoded_vector("v").alias("b")).collect()
    for x, r in zip(values, rows, strict=True):
        text, half = r.a.split(" ")
        assert r.a == r.b and half == "0.5" and float(text) == x
        assert _digits(text) <= max(2, _digits(repr(x)))
    assert [r.a.split(" ")[0] for r in rows[-3:]] == ["2.0E23", "8.41E21", "8.240142217920447E18"]


def test_special_values(spark):
    row = spark.createDataFrame([([5e-324, math.nan, -math.inf, -0.0, 1e16, 1e-4, 1e7],)], "v array<double>").select(format_vector("v")).first()
    assert row[0] == "4.9E-324 NaN -Infinity -0.0 1.0E16 1.0E-4 1.0E7"
