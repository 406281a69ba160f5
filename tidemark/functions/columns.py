"""Column-level building blocks.

Prices are whole cents held as ``decimal(12,2)``. Medians are taken over
integer cents so that the mean of the two middle values is exact, and
percent changes stay in decimal arithmetic so rounding is half away from
zero on the exact quotient rather than on a binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import MONEY

# Release-age buckets of the decay analyses, in display order.
AGE_BUCKETS = ["0-29", "30-89", "90-179", "180-364"]
AGE_BUCKETS_WITH_TAIL = AGE_BUCKETS + ["365+"]

# Sentinel for a null key part, so that null and the empty string differ.
NULL_KEY_PART = "_tidemark_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``.

    Null parts are replaced by a sentinel; ``concat_ws`` alone would skip them.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def to_money(c: str | Column) -> Column:
    """A raw double price rounded to whole cents, half away from zero.

    The cast rounds the double's shortest decimal form half up (away from
    zero), the same as rounding first; one conversion per value.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def cents(c: str | Column) -> Column:
    """A ``decimal(12,2)`` amount as a whole number of cents (a long).

    Goes through a double: an amount with two decimals is within a rounding
    error of a whole number of cents, so adding a half and flooring the
    magnitude is exact, and cheaper than decimal arithmetic.
    """
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return (F.signum(d) * F.floor(F.abs(d) * 100 + 0.5)).cast("long")


def median_of_cents(c: str | Column) -> Column:
    """Exact median of a money column, as a double.

    The middle value, or the mean of the two middle values for an even count.
    The aggregation buffer holds one counter per distinct cent value, so it is
    bounded by the price range, not by the number of rows.
    """
    return F.median(cents(c)) / F.lit(100.0)


def approx_median_of_cents(c: str | Column, accuracy: int = 10_000) -> Column:
    """A market price whose rank lies within ``1/accuracy`` of the median's rank."""
    return F.percentile_approx(cents(c), 0.5, accuracy) / F.lit(100.0)


def pct_change_cents(a: str | Column, b: str | Column) -> Column:
    """``100 * (a - b) / b`` for amounts in whole cents, rounded half away from zero to 4 places.

    Exact long-integer arithmetic: with ``n = a - b`` the result is ``k / 10^4``
    where ``k = (2*10^6*|n| + |b|) div (2|b|)`` rounds ``10^6 * |n| / |b|``
    half up; the sign is reapplied afterwards (adding 0.0 turns -0.0 into 0.0).
    Null when ``b`` is null or zero.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    n = a - b
    abs_b = F.abs(b)
    k = F.call_function("div", F.abs(n) * 2_000_000 + abs_b, abs_b * 2)
    return F.when(b != 0, F.signum(n) * F.signum(b) * k / F.lit(10000.0) + F.lit(0.0))


def pct_change(a: str | Column, b: str | Column) -> Column:
    """``100 * (a - b) / b`` of two money amounts, rounded half away from zero to 4 places.

    Null when ``b`` is null or zero.
    """
    return pct_change_cents(cents(a), cents(b))


def age_bucket(days: str | Column, with_tail: bool = False) -> Column:
    """Release-age bucket of a day count; null before release (and past 364 unless ``with_tail``)."""
    d = F.col(days) if isinstance(days, str) else days
    expr = (
        F.when(d < 0, None)
        .when(d <= 29, "0-29")
        .when(d <= 89, "30-89")
        .when(d <= 179, "90-179")
        .when(d <= 364, "180-364")
    )
    if with_tail:
        expr = expr.when(d >= 365, "365+")
    return expr


def price_band(price: str | Column) -> Column:
    """Prior-price band; each band includes its lower edge."""
    p = F.col(price) if isinstance(price, str) else price
    return (
        F.when(p < 0.5, "under_0.50")
        .when(p < 1, "0.50_to_1")
        .when(p < 5, "1_to_5")
        .when(p >= 5, "5_and_above")
    )


def approx_distinct(c: str | Column, lg_config_k: int = 16) -> Column:
    """Approximate distinct count from a mergeable HLL sketch.

    Small cardinalities stay in the sketch's coupon list (effectively exact);
    large ones use 2^lg_config_k registers (relative error about 0.4% at 16),
    so the buffer per group is bounded whatever the number of rows.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))
