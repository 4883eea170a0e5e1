"""Column expressions: node ids, unordered pairs, damping and UTC days."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def node_id(key: Column | str) -> Column:
    """Stable 64-bit id of a node key (xxHash64, seed 42); equal keys give equal ids in every run."""
    return F.xxhash64(key)


def pair_low(a: Column | str, b: Column | str) -> Column:
    """The smaller end of an unordered pair, in code-point order."""
    return F.least(a, b)


def pair_high(a: Column | str, b: Column | str) -> Column:
    """The larger end of an unordered pair, in code-point order."""
    return F.greatest(a, b)


def damped(degree: Column | str, w: float) -> Column:
    """``degree ** -w``, the damping factor one path end contributes for one hop."""
    col = F.col(degree) if isinstance(degree, str) else degree
    return F.pow(col.cast("double"), F.lit(-float(w)))


def degree_product(degrees: Column | str, w: float) -> Column:
    """Path-degree product: the product of ``d ** -w`` over an array of degrees."""
    col = F.col(degrees) if isinstance(degrees, str) else degrees
    return F.aggregate(col, F.lit(1.0), lambda acc, d: acc * F.pow(d.cast("double"), F.lit(-float(w))))


def require_degree(degree: Column, what: str) -> Column:
    """Pass a degree through, failing the job when it is missing or not positive."""
    return F.when(
        degree.isNull() | (degree <= 0),
        F.raise_error(F.lit(f"missing or zero degree for {what}")),
    ).otherwise(degree)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def log_gamma(x: Column) -> Column:
    """The logarithm of the gamma function for ``x`` from 1 on; ``log_gamma(n + 1)`` is that of n factorial.

    Stirling's series, taken eight steps further up, where it is exact to about 15 digits.
    """
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5)) - 1 / (1680 * F.pow(y, 7))
    steps = F.log(x)
    for i in range(1, 8):
        steps = steps + F.log(x + i)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - steps
