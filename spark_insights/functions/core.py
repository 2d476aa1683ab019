"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays in the JVM and inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts by hour of day (inclusive hour ranges and their labels).
DAY_PART_EDGES = [
    (0, 4, "Late Night"),
    (5, 8, "Early Morning"),
    (9, 12, "Morning"),
    (13, 16, "Noon"),
    (17, 20, "Evening"),
    (21, 23, "Night"),
]

# Category codes that keep their number when recoded; 'S' (special offer) becomes -1
# and everything else becomes 13.
CATEGORY_NUMBERS = [str(i) for i in range(1, 13)]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_category(c) -> Column:
    """'S' -> -1, exactly '1'..'12' -> that number, anything else (also null) -> 13."""
    c = _col(c)
    return (F.when(c == "S", F.lit(-1))
            .when(c.isin(*CATEGORY_NUMBERS), c.cast("int"))
            .otherwise(F.lit(13))).cast("int")


def day_part(hour) -> Column:
    """Label of the part of the day an hour (0-23) falls in; null for a null hour."""
    hour = _col(hour)
    expr = None
    for lo, hi, label in DAY_PART_EDGES:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def weekday_name(ts) -> Column:
    """English weekday name, capitalised ('Monday')."""
    return F.date_format(_col(ts), "EEEE")


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(1e6)


def round_half_even(c, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, on the binary value.

    ``bround`` rounds the shortest decimal text of the double, which differs from
    NumPy and most SQL engines on ties such as 1.015; scaling and ``rint`` matches them.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def uniform_hash(seed: int | str, *keys) -> Column:
    """A repeatable pseudo-random draw in [0, 2^52) per key, from ``md5('<seed>:<key>')``.

    The first 13 hex digits of the digest give a 52-bit integer, so the same seed and key
    always give the same value on any engine, and the draw needs no shuffle.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    digest = F.md5(text)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
