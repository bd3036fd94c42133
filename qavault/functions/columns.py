"""Column expressions shared by the loaders and the analytics.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000. Spark's trim() removes only the space, so loaders trim
# with this set.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Export timestamps: date, 'T' or a space, time, optional fraction.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(c: Column | str) -> Column:
    """32-byte SHA-256 digest of the UTF-8 text of a value; null stays null.

    Integers hash their decimal text, so the key of id 7 is sha256('7').
    """
    return F.unhex(F.sha2(col_of(c).cast("string"), 256))


def composite_hash_key(a: Column | str, b: Column | str) -> Column:
    """Digest of ``'{a}_{b}'``; order matters and a null end gives null."""
    return hash_key(F.concat(col_of(a).cast("string"), F.lit("_"), col_of(b).cast("string")))


def hex_key(c: Column | str) -> Column:
    """Lower-case hex text of a binary key, for display and comparison."""
    return F.lower(F.hex(col_of(c)))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def strip_and_cap(c: Column | str, cap: int | None) -> Column:
    """Strip white space, then keep the first ``cap`` code points."""
    s = strip_ws(c)
    return s if cap is None else F.substring(s, 1, cap)


def parse_timestamp_lenient(c: Column | str) -> Column:
    """Parse export date text to ``timestamp_ntz``; malformed text gives null.

    Accepts ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS`` and an optional
    fraction (kept to the microsecond). Impossible calendar values are null.
    """
    s = col_of(c)
    shaped = s.rlike(TIMESTAMP_TEXT)
    return F.when(shaped, F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz"))


def is_malformed_timestamp(c: Column | str) -> Column:
    """True for non-null text that is not a valid export timestamp."""
    s = col_of(c)
    return s.isNotNull() & parse_timestamp_lenient(s).isNull()


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``end`` (both timestamp_ntz)."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def round_mean_half_up(total: Column, count: Column, scale: int = 1, digits: int = 2) -> Column:
    """Mean ``total / (count * scale)`` rounded to ``digits`` places, ties away from zero.

    Works on exact integers, so ties are decided without floating-point error:
    with ``D = count * scale`` and ``f = 10**digits`` the result is
    ``sign(S) * ((2f|S| + D) div 2D) / f``. ``total`` is widened to
    decimal(38,0) so that sums of microsecond delays cannot overflow. Null when
    ``count`` is 0 or null.
    """
    f = 10 ** digits
    s = total.cast("decimal(38,0)")
    d = (count.cast("decimal(38,0)") * F.lit(scale)).cast("decimal(38,0)")
    num = F.abs(s) * F.lit(2 * f) + d
    den = d * F.lit(2)
    # exact floor division: (num - num mod den) / den has no remainder
    scaled = ((num - num % den) / den).cast("decimal(38,0)")
    return F.when(count > 0, (F.signum(s) * scaled).cast("double") / F.lit(float(f)))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz value."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_of(c))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a decimal or integer to ``digits`` places, halves away from zero."""
    return F.round(col_of(c), digits)
