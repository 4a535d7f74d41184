"""Built-in column expressions on valuation vectors (``array<double>``).

Everything here is a Catalyst expression, so it runs in the JVM with whole-stage code
generation; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valustream.functions.avro import pack_doubles


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_null_element(mtms: Column | str) -> Column:
    """True when the vector holds a null element (null when the vector is null)."""
    return F.exists(_c(mtms), lambda x: x.isNull())


def _may_be_long(x: Column) -> Column:
    """True for doubles whose text from Java before 19 can have more digits than needed."""
    size = F.abs(x)
    return ((size >= 1e16) & (size < 1e25)) | ((size > 0) & (size < 1e-300))


def _shortest_text(x: Column) -> Column:
    """Java text of a double from :func:`_may_be_long` with as few digits, two at least, as read back to it."""
    full = F.format_string("%.16e", x)
    exponent = F.regexp_extract(full, "e.*", 0)
    # For every number of digits, the last one rounded and cut off.
    tries = [t for n in range(1, 17) for t in (F.format_string(f"%.{n}e", x), F.concat(F.regexp_extract(full, rf"^-?\d\.\d{{{n}}}", 0), exponent))]
    found = F.element_at(F.filter(F.array(*tries), lambda t: t.cast("double") == x), 1)
    return F.regexp_replace(found, r"e\+?", "E")


def _text(mtms: Column) -> Column:
    """A vector's elements as text; only vectors that may hold a critical double leave the fast path."""
    exact = F.transform(mtms, lambda x: F.when(_may_be_long(x), _shortest_text(x)).otherwise(x.cast("string")))
    text = F.array_join(mtms.cast("array<string>"), " ")
    return F.when(text.contains("E1") | text.contains("E2") | text.contains("E-3"), F.array_join(exact, " ")).otherwise(text)


def format_vector(mtms: Column | str) -> Column:
    """Space-separated text of a vector, each element in Java's ``Double.toString`` form.

    ``[0.5, 1e-4, 1e7, nan, -0.0]`` gives ``"0.5 1.0E-4 1.0E7 NaN -0.0"`` and ``[]`` gives
    ``""``.  Each element has the fewest digits that read back to the same double.  The result is
    null when the vector is null or holds a null element, since ``array_join`` would
    otherwise skip the null silently.
    """
    m = _c(mtms)
    text = _text(m)
    return F.when(has_null_element(m), F.lit(None).cast("string")).otherwise(text)


def format_decoded_vector(mtms: Column | str) -> Column:
    """:func:`format_vector` for vectors that come out of the decoder.

    A decoded vector never holds a null element, so the null-element check is skipped.
    """
    return _text(_c(mtms))


def parse_vector_text(text: Column | str) -> Column:
    """Read space-separated Java double text back into ``array<double>``.

    ``""`` gives ``[]`` and null gives null.  If any piece fails to parse (including the
    empty pieces that doubled spaces make) the whole result is null.
    """
    t = _c(text)
    parsed = F.transform(F.split(t, " "), _try_double)
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t == "", F.array().cast("array<double>"))
        .when(F.exists(parsed, lambda x: x.isNull()), F.lit(None))
        .otherwise(parsed)
    )


def _try_double(piece: Column) -> Column:
    # Java's text form only: optional sign, digits with a point and an optional exponent,
    # or NaN / Infinity.  Spark's cast alone would also accept forms such as "1d" or " 1".
    java_form = piece.rlike(r"^-?(NaN|Infinity|[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?)$")
    return F.when(java_form, piece.try_cast("double"))


def parse_scenario_text(sc: Column | str) -> Column:
    """Scenario id from its decimal text; null unless it is a signed 64-bit decimal."""
    s = _c(sc)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("bigint"))


def scenario_text(scenario: Column | str) -> Column:
    """Scenario id as decimal text, with a leading ``-`` for negatives and no padding."""
    return _c(scenario).cast("string")


def packed_vector(mtms: Column | str) -> Column:
    """Vector as 8 big-endian bytes per element (its IEEE-754 bits)."""
    return pack_doubles(_c(mtms))


def vector_sum(mtms: Column | str) -> Column:
    """Sum of a vector's elements; 0.0 for an empty vector."""
    return F.aggregate(_c(mtms), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def is_finite_vector(mtms: Column | str) -> Column:
    """True when no element is NaN or infinite."""
    return ~F.exists(_c(mtms), lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
