"""Numeric column expressions: tolerant number parsing and the address feature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_double(c: str | Column) -> Column:
    """Text that is ASCII digits once spaces at its ends are trimmed, as a double; else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.cast("double"))


def to_long(c: str | Column) -> Column:
    """An optional minus sign and digits (spaces at the ends ignored) as bigint; else null.

    Values outside the 64-bit range are null, not an error.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))


IPV4_PREFIX = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+(?:\.|\z)"


def ip_number(host: str | Column) -> Column:
    """``1000a + 100b + 10c + d`` over the first four dot-separated parts of a host.

    All four parts must exist and be ASCII digits; later parts are ignored,
    so ``1.2.3.4.example.com`` gives 1234. Anything else, null included,
    gives 0. The value is a double and deliberately not unique per address.
    """
    h = _col(host)
    parts = F.split(h, r"\.", 5)
    weighted = (
        F.get(parts, 0).cast("double") * 1000
        + F.get(parts, 1).cast("double") * 100
        + F.get(parts, 2).cast("double") * 10
        + F.get(parts, 3).cast("double")
    )
    return F.when(h.rlike(IPV4_PREFIX), weighted).otherwise(F.lit(0.0))


def ratio(a: str | Column, b: str | Column) -> Column:
    """True division of two counts; null when the divisor is 0."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
