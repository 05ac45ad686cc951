"""Decoding 256-bit big-endian words held as binary.

Spark has no 256-bit integer.  A word is decoded exactly into
``decimal(38,0)`` when its value is below 10^38: the upper 16 bytes must be
zero and the lower 16 bytes are read as two unsigned 64-bit limbs with
``conv`` and combined.  Anything larger cannot be represented; by default the
decoding raises inside the expression (so only rows the caller selected can
fail), or in lenient mode yields NULL and a flag.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BYTES = 32
SELECTOR_BYTES = 4
ADDRESS_BYTES = 20

# (10^38 - 1) split as quotient and remainder by 2^64: the largest limb pair
# that still fits decimal(38,0).
_MAX_HI = Decimal(5421010862427522170)
_MAX_LO = Decimal(687399551400673279)
_TWO_64 = Decimal(2**64)


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def _padded_hex(b: Column) -> Column:
    """64 hex digits of a 1..32-byte value, left-padded; NULL otherwise."""
    n = F.length(b)
    return F.when((n >= 1) & (n <= WORD_BYTES), F.lpad(F.hex(b), 2 * WORD_BYTES, "0"))


def _limbs(h: Column) -> tuple[Column, Column, Column]:
    top_zero = F.substring(h, 1, 32) == F.lit("0" * 32)
    hi = F.conv(F.substring(h, 33, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(h, 49, 16), 16, 10).cast("decimal(20,0)")
    return top_zero, hi, lo


def word_fits(b: "str | Column") -> Column:
    """True when a 1..32-byte value is below 10^38; NULL for empty/NULL/long."""
    h = _padded_hex(_col(b))
    top_zero, hi, lo = _limbs(h)
    return top_zero & ((hi < F.lit(_MAX_HI)) | ((hi == F.lit(_MAX_HI)) & (lo <= F.lit(_MAX_LO))))


def word_overflows(b: "str | Column") -> Column:
    """True when the value cannot be decoded: longer than 32 bytes or >= 10^38.

    Empty and NULL input are not overflow (they decode to NULL).
    """
    b = _col(b)
    return F.coalesce((F.length(b) > WORD_BYTES) | ~word_fits(b), F.lit(False))


def word_value(b: "str | Column") -> Column:
    """Exact unsigned value of 1..32 bytes as decimal(38,0); NULL if it cannot be."""
    h = _padded_hex(_col(b))
    top_zero, hi, lo = _limbs(h)
    fits = top_zero & ((hi < F.lit(_MAX_HI)) | ((hi == F.lit(_MAX_HI)) & (lo <= F.lit(_MAX_LO))))
    value = hi.cast("decimal(38,0)") * F.lit(_TWO_64).cast("decimal(20,0)") + lo
    return F.when(fits, value.cast("decimal(38,0)"))


def decode_uint(
    b: "str | Column",
    *,
    guard: Column | None = None,
    lenient: bool = False,
    what: str = "word",
) -> Column:
    """Decode an unsigned big-endian integer, failing loudly on overflow.

    ``guard`` restricts the failure to rows it holds for (the caller's
    selection), since Catalyst does not promise to evaluate filters before
    projections.  With ``lenient`` the overflowing value is simply NULL.
    """
    b = _col(b)
    value = word_value(b)
    if lenient:
        return value
    bad = word_overflows(b)
    if guard is not None:
        bad = bad & F.coalesce(guard, F.lit(False))
    message = F.concat(
        F.lit(f"{what} does not fit decimal(38,0): 0x"), F.lower(F.hex(b))
    )
    return F.when(bad, F.raise_error(message).cast("decimal(38,0)")).otherwise(value)


def topic_address(t: "str | Column") -> Column:
    """The address in an indexed topic: its last 20 bytes."""
    t = _col(t)
    return F.when(F.length(t) >= ADDRESS_BYTES, F.substring(t, -ADDRESS_BYTES, ADDRESS_BYTES))


def selector(data: "str | Column") -> Column:
    """The 4-byte method selector of call data; NULL when data is shorter."""
    d = _col(data)
    return F.when(F.length(d) >= SELECTOR_BYTES, F.substring(d, 1, SELECTOR_BYTES))


def starts_with_selector(data: "str | Column", sel: bytes) -> Column:
    """``data`` begins with ``sel``.

    Written as a byte range plus the exact prefix test: the range can reach
    the Parquet reader as pushed filters, the prefix test is the meaning.
    """
    d = _col(data)
    exact = F.substring(d, 1, len(sel)) == F.lit(sel)
    lower = d >= F.lit(sel)
    upper_int = int.from_bytes(sel, "big") + 1
    if upper_int >= 256 ** len(sel):
        return lower & exact
    upper = upper_int.to_bytes(len(sel), "big")
    return lower & (d < F.lit(upper)) & exact


def call_arg(data: "str | Column", index: int = 0) -> Column:
    """The ``index``-th 32-byte argument word; NULL when data is too short."""
    d = _col(data)
    start = SELECTOR_BYTES + WORD_BYTES * index
    return F.when(F.length(d) >= start + WORD_BYTES, F.substring(d, start + 1, WORD_BYTES))
