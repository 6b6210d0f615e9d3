"""Binary encodings of published window results, as column expressions.

Output-topic keys are the UTF-8 event type followed by the window start as 8
big-endian bytes of epoch milliseconds. Mean durations are published as the
4 big-endian bytes of an IEEE-754 single-precision float. Everything is built
from arithmetic and hex functions, so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch milliseconds a timestamp can hold; it counts microseconds in 64 bits.
MAX_TS_MILLIS = ((1 << 63) - 1) // 1000
MIN_TS_MILLIS = -MAX_TS_MILLIS


def utf8_text(value: Column) -> Column:
    """Text of UTF-8 bytes; NULL if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def long_to_be_bytes(value: Column) -> Column:
    """8 big-endian two's-complement bytes of a BIGINT."""
    return F.unhex(F.lpad(F.hex(value), 16, "0"))


def windowed_key(event_type: Column, window_start: Column) -> Column:
    """UTF-8 bytes of the event type followed by the window start in epoch ms."""
    return F.concat(F.encode(event_type, "UTF-8"), long_to_be_bytes(F.unix_millis(window_start)))


def key_event_type(key: Column) -> Column:
    """Event type of a windowed key: UTF-8 of all bytes but the last 8 (NULL under 9 bytes)."""
    n = F.octet_length(key)
    return F.when(n >= 9, utf8_text(F.substring(key, F.lit(1), n - 8)))


def key_window_start(key: Column) -> Column:
    """Window start of a windowed key: last 8 bytes as signed big-endian epoch ms."""
    n = F.octet_length(key)
    millis = F.conv(F.hex(F.substring(key, n - 7, F.lit(8))), 16, -10).cast("bigint")
    in_range = (millis >= MIN_TS_MILLIS) & (millis <= MAX_TS_MILLIS)
    return F.when((n >= 9) & in_range, F.timestamp_millis(millis))


def float_bits(value: Column) -> Column:
    """IEEE-754 single-precision bits (as BIGINT in [0, 2^32)) of ``value`` rounded to float.

    Rounds to the nearest float, ties to even, then splits the exact float into
    sign, exponent and mantissa. Finite values only.
    """
    f = value.cast("float").cast("double")
    a = F.abs(f)
    sign = F.when(f < 0, F.lit(1 << 31)).otherwise(F.lit(0)).cast("bigint")
    e0 = F.floor(F.log2(a)).cast("int")
    # log2 may be off by one next to powers of two; correct it exactly
    e1 = F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1).otherwise(e0)
    e = F.when(F.pow(F.lit(2.0), e1 + 1) <= a, e1 + 1).otherwise(e1)
    normal = ((e + 127).cast("bigint") * F.lit(1 << 23)) + ((a / F.pow(F.lit(2.0), e) - 1.0) * F.lit(float(1 << 23))).cast("bigint")
    subnormal = (a / F.pow(F.lit(2.0), F.lit(-149))).cast("bigint")
    magnitude = F.when(a == 0, F.lit(0).cast("bigint")).when(e >= -126, normal).otherwise(subnormal)
    return sign + magnitude


def float_hex(value: Column) -> Column:
    """8 upper-case hex digits of the big-endian float bits of ``value``."""
    return F.lpad(F.hex(float_bits(value)), 8, "0")


def float_from_bytes(payload: Column) -> Column:
    """The float held in exactly 4 big-endian bytes, as DOUBLE (NULL for other lengths)."""
    bits = F.conv(F.hex(payload), 16, 10).cast("bigint")
    sign = F.when(F.shiftright(bits, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    mantissa = bits.bitwiseAND(0x7FFFFF).cast("double")
    magnitude = (
        F.when(exponent == 0, mantissa * F.pow(F.lit(2.0), F.lit(-149)))
        .when(exponent == 255, F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .otherwise((F.lit(1.0) + mantissa / F.lit(float(1 << 23))) * F.pow(F.lit(2.0), exponent - 127))
    )
    return F.when(F.octet_length(payload) == 4, sign * magnitude)
