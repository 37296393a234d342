"""Column expressions that parse raw text fields strictly.

Raw on-time and baseball records arrive as text.  These helpers turn text
into typed values the way the validation rules define them, entirely with
built-in Spark SQL expressions so that they stay inside whole-stage codegen.
Every helper returns NULL instead of failing, which keeps ANSI mode quiet and
lets the rules count rejected rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns are anchored with \z (the very end of the text): in Java's regex
# dialect $ would also accept a trailing line break.
# Text that counts as an integer: optional sign, then digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Text that counts as a plain decimal number: optional sign, digits with an
# optional fraction, or a bare fraction.  No exponent, no spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A calendar date written as yyyy-mm-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer(c) -> Column:
    """True when the text is a strict integer literal (NULL text gives NULL)."""
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal(c) -> Column:
    """True when the text is a plain decimal number (NULL text gives NULL)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def strict_int(c) -> Column:
    """Integer value of a strict integer literal, else NULL (also on overflow)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_double(c) -> Column:
    """Double value of a plain decimal literal, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def iso_date(c) -> Column:
    """Date of a yyyy-mm-dd text that names a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def non_empty(c) -> Column:
    """True when the text is present and has at least one character."""
    c = _col(c)
    return F.coalesce(F.length(c) > 0, F.lit(False))


def padded_clock(c) -> Column:
    """A clock text normalised to four characters: a three-character time gets
    one leading zero, a four-character time is kept, anything else is NULL."""
    c = _col(c)
    return F.when(F.length(c) == 3, F.concat(F.lit("0"), c)).when(F.length(c) == 4, c)


def clock_diff(later, earlier) -> Column:
    """Minutes from the ``earlier`` clock text to the ``later`` one.

    Both texts are padded with :func:`padded_clock`; their hour and minute
    halves must be integers.  The difference is
    ``(hh(later) - hh(earlier)) * 60 + mm(later) - mm(earlier)``, plus a full
    day (1440) unless ``later`` is strictly greater as an integer, so equal
    times are a day apart.  NULL when either text fails to parse.
    """
    a, b = padded_clock(later), padded_clock(earlier)
    ha, ma = strict_int(F.substring(a, 1, 2)), strict_int(F.substring(a, 3, 2))
    hb, mb = strict_int(F.substring(b, 1, 2)), strict_int(F.substring(b, 3, 2))
    ia, ib = strict_int(a), strict_int(b)
    raw = (ha - hb) * 60 + ma - mb
    return F.when(ia > ib, raw).otherwise(raw + 1440)


def clock_minutes(c) -> Column:
    """Minutes after midnight of an ``hhmm`` clock text read as an integer."""
    t = strict_int(c)
    return F.floor(t / 100).cast("int") * 60 + F.pmod(t, F.lit(100))


def java_string_hash(c, wrap: bool = True) -> Column:
    """Java's ``String.hashCode`` of a text: the sum of ``code(c_i) * 31^(n-1-i)``
    over its characters, wrapped to a signed 32-bit integer.

    Computed with built-in higher-order functions over the code points, so it
    runs inside the JVM.  ``wrap=False`` skips the wrap (exact for short keys).
    """
    c = _col(c)
    codes = F.transform(F.split(c, ""), lambda ch: F.ascii(ch).cast("long"))
    codes = F.when(F.length(c) == 0, F.array().cast("array<bigint>")).otherwise(codes)
    total = F.aggregate(
        codes,
        F.lit(0).cast("long"),
        lambda acc, x: F.pmod(acc * 31 + x, F.lit(4294967296)) if wrap else acc * 31 + x,
    )
    if not wrap:
        return total.cast("int")
    return F.when(total >= 2147483648, total - 4294967296).otherwise(total).cast("int")
