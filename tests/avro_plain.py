"""A plain-Python Avro decoder and encoder for the two message schemas.

It reads one record at a time and is slow, which is the point: it is written straight
from the Avro specification and serves as the brute-force answer the vectorised codec
is checked against.
"""

from __future__ import annotations

import struct


class Undecodable(ValueError):
    pass


def _varint(b: bytes, p: int, max_bytes: int, bits: int):
    value = 0
    for k in range(max_bytes):
        if p >= len(b):
            raise Undecodable("truncated varint")
        x = b[p]
        p += 1
        value |= (x & 0x7F) << (7 * k)
        if not x & 0x80:
            if value >> bits:
                raise Undecodable("varint too wide")
            return value, p
    raise Undecodable("varint too long")


def _zz(v: int) -> int:
    return (v >> 1) ^ -(v & 1)


def read_int(b, p):
    v, p = _varint(b, p, 5, 32)
    return _zz(v), p


def read_long(b, p):
    v, p = _varint(b, p, 10, 64)
    return _zz(v), p


def decode_key(b: bytes):
    if not b:
        raise Undecodable("empty")
    n, p = read_long(b, 0)
    if n < 0 or p + n > len(b):
        raise Undecodable("bad string length")
    try:
        job = b[p:p + n].decode("utf-8")
    except UnicodeDecodeError as e:
        raise Undecodable("not utf-8") from e
    p += n
    sc, p = read_long(b, p)
    hop, p = read_int(b, p)
    return job, sc, hop


def decode_value(b: bytes):
    if not b:
        raise Undecodable("empty")
    date, p = read_int(b, 0)
    out = []
    while True:
        c, p = read_long(b, p)
        if c == 0:
            break
        if c < 0:
            _, p = read_long(b, p)
            c = -c
        if p + 8 * c > len(b):
            raise Undecodable("truncated block")
        out.extend(struct.unpack("<%dd" % c, b[p:p + 8 * c]))
        p += 8 * c
    return date, out


def classify(key, value):
    """Error reason of a record, or None with the five decoded fields."""
    if key is None:
        return "null_key", None
    try:
        k = decode_key(key)
    except Undecodable:
        return "bad_key", None
    if value is None:
        return "null_value", None
    try:
        v = decode_value(value)
    except Undecodable:
        return "bad_value", None
    return None, (*k, *v)


def _w_long(v: int) -> bytes:
    u = ((v << 1) ^ (v >> 63)) & 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while True:
        if u >> 7:
            out.append((u & 0x7F) | 0x80)
            u >>= 7
        else:
            out.append(u)
            return bytes(out)


def encode_key(job: str, sc: int, hop: int) -> bytes:
    raw = job.encode("utf-8")
    return _w_long(len(raw)) + raw + _w_long(sc) + _w_long(hop)


def encode_value(date: int, mtms) -> bytes:
    body = _w_long(date)
    if mtms:
        body += _w_long(len(mtms)) + struct.pack("<%dd" % len(mtms), *mtms)
    return body + b"\x00"


def java_double(x: float) -> str:
    """Java's Double.toString text of a double, from Python's shortest round-trip digits."""
    import math
    from decimal import Decimal

    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    t = Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(map(str, t.digits))
    exp10 = len(digits) + t.exponent - 1  # scientific exponent of the first digit
    if 1e-3 <= abs(x) < 1e7:
        point = exp10 + 1
        if point <= 0:
            return sign + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return sign + digits + "0" * (point - len(digits)) + ".0"
        return sign + digits[:point] + "." + digits[point:]
    mant = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mant}E{exp10}"
