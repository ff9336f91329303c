"""Column expressions with exactly specified semantics.

Money is carried as ``DECIMAL`` so sums are exact and independent of the order
in which partitions are combined; ratios and means become ``DOUBLE`` only at the
last step.  Rounding of doubles scales, rounds to an integer half away from
zero and scales back, so a value such as 1.005 (stored as 1.00499...) rounds
the same way on every engine.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Cast to ``DECIMAL(precision, scale)``, rounding half up; an overflow fails the job.

    ANSI mode already raises on overflow; the explicit check keeps that
    behaviour in sessions that run with ANSI mode off, where the cast would
    silently return NULL.
    """
    c = _col(c)
    cast = c.try_cast(DecimalType(precision, scale))
    overflow = F.raise_error(F.lit(f"value does not fit DECIMAL({precision},{scale})"))
    return F.when(c.isNotNull() & cast.isNull(), overflow).otherwise(cast)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero, on the scaled value."""
    factor = float(10**places)
    return F.round(_col(c).cast("double") * F.lit(factor), 0) / F.lit(factor)


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double, NULL when count is zero or either side is NULL."""
    return F.when(count != 0, total.cast("double") / count.cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is zero or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def half_even_quotient(total: Column, count: Column) -> Column:
    """Exact ``total / count`` rounded to cents, ties to even, as a double.

    Works on integer cents with an exact integral quotient and remainder, so
    the tie test is exact however large the total; NULL when ``count`` is zero
    or NULL.
    """
    dec0 = DecimalType(38, 0)
    cents = (total.cast(DecimalType(38, 2)) * F.lit(100)).cast(dec0)
    magnitude = F.abs(cents)
    n = count.cast(dec0)
    q = _floor_div(magnitude, n)
    r = magnitude - q * n
    rounded = F.when(r * 2 > n, q + 1).when((r * 2 == n) & (q % 2 == 1), q + 1).otherwise(q)
    signed = F.when(cents < 0, -rounded).otherwise(rounded)
    return F.when(count > 0, signed.cast("double") / F.lit(100.0))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for non-negative integral decimals and ``b > 0``.

    Decimal division rounds its result to a fixed scale, so its floor can be one
    too high or low; one correction step against the exact product fixes that.
    """
    dec0 = DecimalType(38, 0)
    q0 = F.floor(a / b).cast(dec0)
    return F.when(q0 * b > a, q0 - 1).when((q0 + 1) * b <= a, q0 + 1).otherwise(q0).cast(dec0)


def arg_min_struct(value: Column, keys: list[Column], candidate: Column | None = None) -> Column:
    """Aggregate: ``value`` of the row whose ``keys`` tuple is smallest.

    Rows where ``candidate`` is false or NULL are skipped; with no candidate the
    result is NULL.  Because the whole key tuple orders the rows, ties are
    broken deterministically, unlike ``max_by`` whose choice among equal keys
    depends on the order rows arrive in.  It is an ordinary aggregate, so it
    runs as a partial aggregate before the shuffle.
    """
    fields = [k.alias(f"k{i}") for i, k in enumerate(keys)] + [value.alias("v")]
    s = F.struct(*fields)
    if candidate is not None:
        s = F.when(candidate, s)
    return F.min(s).getField("v")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end``, time of day dropped; may be negative."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("long")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a wall-clock timestamp, as a DATE (no zone conversion)."""
    return F.trunc(_col(ts).cast("date"), "month")


def day_of_week_sunday_zero(d: Column | str) -> Column:
    """Day of week with Sunday as 0 through Saturday as 6."""
    return (F.dayofweek(_col(d)) - 1).cast("long")


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), so that accents stored as separate marks compare equal."""
    return text.str.normalize("NFC")
