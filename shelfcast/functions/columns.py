"""Scalar column expressions shared by the operators.

Every function returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them runs Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def clip_unit(x: str | Column) -> Column:
    """Clip to [-1, 1] while keeping NULL as NULL.

    ``greatest``/``least`` would skip a NULL argument and turn a missing
    discount into a false 100% discount, so the clip uses ``when``.
    """
    x = col(x)
    return F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x)


def raw_discount(price: str | Column, base_price: str | Column) -> Column:
    """(base - price) / base when base > 0, else 0.0; not clipped."""
    price, base = col(price), col(base_price)
    return F.when(base > 0, (base - price) / base).otherwise(F.lit(0.0))


def discount_pct(price: str | Column = "price", base_price: str | Column = "base_price") -> Column:
    """Observed discount from the regular price, clipped to [-1, 1].

    A NULL or non-positive base price gives 0.0; a NULL price with a positive
    base price gives NULL.
    """
    return clip_unit(raw_discount(price, base_price))


def any_promo(*flags: str | Column) -> Column:
    """1 when any flag equals 1, else 0, as tinyint."""
    cond = None
    for f in flags:
        c = col(f) == 1
        cond = c if cond is None else (cond | c)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den when den > 0, else 0.0; NULL or zero divisors and a NULL numerator give 0.0."""
    num, den = col(num), col(den)
    return F.when(den > 0, F.coalesce(num / den, F.lit(0.0))).otherwise(F.lit(0.0))


def calendar_year(d: str | Column) -> Column:
    return F.year(col(d)).cast("smallint")


def calendar_month(d: str | Column) -> Column:
    return F.month(col(d)).cast("tinyint")


def iso_week(d: str | Column) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(col(d)).cast("smallint")


def day_number(d: str | Column) -> Column:
    """Days since 1970-01-01 of a date, as an integer."""
    return F.unix_date(col(d))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def log_target(units: str | Column = "units") -> Column:
    """Training label log1p(units)."""
    return F.log1p(col(units).cast("double"))


def to_units(prediction: str | Column) -> Column:
    """Invert the log label: expm1, floored at 0, not rounded."""
    x = F.expm1(col(prediction))
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def discount_bucket(discount: str | Column) -> Column:
    """Discount rounded to 2 places, halves to even, as shortest decimal text.

    ``rint(x * 100) / 100`` rounds the scaled binary value (so 0.545 gives 0.55,
    0.575 gives 0.57); adding 0.0 folds -0.0 into 0.0.
    """
    x = col(discount)
    return ((F.rint(x * 100.0) / 100.0) + F.lit(0.0)).cast("string")


def abs_error(actual: str | Column, pred: str | Column) -> Column:
    return F.abs(col(pred) - col(actual))


def smape_term(actual: str | Column, pred: str | Column, eps: float = 1e-6) -> Column:
    """2|pred - actual| / (|actual| + |pred| + eps); a 0-versus-0 row gives 0."""
    a, p = col(actual), col(pred)
    return F.lit(2.0) * F.abs(p - a) / (F.abs(a) + F.abs(p) + F.lit(eps))


def share(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    num, den = col(num), col(den)
    return F.when(den > 0, num.cast("double") / den)
