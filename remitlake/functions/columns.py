"""Reusable column expressions: the alert rule, exact half-up rounding, safe ratios, time buckets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitlake.config import ALERT_THRESHOLD


def is_alert(score: Column | str = "fraud_score", inclusive: bool = False,
             threshold: float = ALERT_THRESHOLD) -> Column:
    """True when a score is an alert. NULL and NaN are never alerts (Spark orders NaN above all numbers)."""
    s = F.col(score) if isinstance(score, str) else score
    above = s >= F.lit(threshold) if inclusive else s > F.lit(threshold)
    return F.coalesce(s.isNotNull() & ~F.isnan(s) & above, F.lit(False))


def count_alerts(score: Column | str = "fraud_score", inclusive: bool = False) -> Column:
    return F.count_if(is_alert(score, inclusive))


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """round_half_up(scale * num / den, places) for non-negative integer counts, computed exactly.

    Integer arithmetic avoids the binary rounding of doubles: floor((2*s*n*10^p + d) / (2*d)) / 10^p.
    NULL when the denominator is zero or NULL.
    """
    p = 10 ** places
    n = num.cast("long") * F.lit(scale * p * 2)
    d = den.cast("long")
    q = F.floor((n + d) / (d * F.lit(2)))
    return F.when(d > 0, q.cast("double") / F.lit(float(p)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(c: Column, places: int) -> Column:
    """Half-up rounding of a double at its shortest decimal text (Spark's `round`)."""
    return F.round(c, places)


def mean_half_up(c: Column | str, places: int) -> Column:
    """Aggregate: mean of the non-null values rounded half up to `places`, computed exactly.

    Finite values are summed as decimals (a double's shortest decimal text), so a mean that sits exactly
    on a rounding tie, such as 0.1665, rounds up whatever order the partial sums arrive in. NaN or
    infinite inputs make the result follow double arithmetic (NaN if any value is NaN).
    """
    x = F.col(c) if isinstance(c, str) else c
    finite = ~F.isnan(x) & (F.abs(x) < F.lit(1e18))
    exact = F.avg(F.when(finite, x).try_cast("decimal(38,18)"))
    special = F.count_if(x.isNotNull() & ~finite) > 0
    return F.when(special, F.round(F.avg(x), places)).otherwise(F.round(exact, places).cast("double"))


def ts_lit(ts: datetime) -> Column:
    return F.lit(ts).cast("timestamp")


def in_day(ts_col: str, start: datetime, end: datetime) -> Column:
    """Half-open timestamp range; written as plain comparisons so Parquet row groups are skipped."""
    return (F.col(ts_col) >= ts_lit(start)) & (F.col(ts_col) < ts_lit(end))


def yyyymmdd(ts: Column) -> Column:
    """The integer yyyyMMdd of a timestamp's UTC date."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("long")


def hour_bucket(ts: Column) -> Column:
    """Whole hours since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")


def day_bucket(ts: Column) -> Column:
    """Whole days since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("long")
