"""Built-in column expressions: NaN handling, rounding, trimming, canonical labels.

Everything here stays inside the JVM (no Python UDFs), so it fuses into
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fund classes and their default materiality thresholds (fractions of NAV).
FUND_TYPES = ["Equity", "Bond", "Mixed", "MMF"]
CLASS_THRESHOLDS = {"Equity": 0.01, "Bond": 0.005, "Mixed": 0.005, "MMF": 0.002}

# Labelled pricing-fault types; all but stale_price are price shocks.
FAULT_TYPES = ["fat_finger", "stale_price", "fx_shock", "liquidity_event", "corporate_action"]
SHOCK_TYPES = ["fat_finger", "fx_shock", "liquidity_event", "corporate_action"]

# Java regex with Unicode classes so that non-breaking and other Unicode
# spaces are stripped as well as ASCII ones.
_OUTER_WS = r"(?U)^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """True for NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def round_half_even(c: str | Column, places: int) -> Column:
    """Round half to even on the scaled binary value, as NumPy does."""
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps newlines)."""
    return F.regexp_replace(col(c), _OUTER_WS, "")


def canonical_fault_type(c: str | Column) -> Column:
    """Trimmed, lower-cased fault type, or NULL when it is not a known type."""
    t = F.lower(strip(c))
    return F.when(t.isin(FAULT_TYPES), t)


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])


def canonical_fund_type(c: str | Column) -> Column:
    """Fund class in its canonical spelling, matched ignoring case and outer space."""
    spelling = _literal_map({name.lower(): name for name in FUND_TYPES})
    return F.try_element_at(spelling, F.lower(strip(c)))


def class_threshold(fund_type: str | Column) -> Column:
    """Default threshold of a canonical fund class."""
    return F.try_element_at(_literal_map(CLASS_THRESHOLDS), col(fund_type))


def clean_regime(c: str | Column) -> Column:
    """Regime label trimmed and lower-cased."""
    return F.lower(strip(c))


def nav_key(fund_id: str | Column = "fund_id", price_date: str | Column = "price_date") -> Column:
    """Stable surrogate key of a fund-day.

    ``fund_id * 1_000_000 + days since 1900-01-01``: the same for a fund-day on
    every run and independent of other rows, unlike ``monotonically_increasing_id``
    or a global ``row_number``.  Dates up to year 4637 fit the low six digits.
    Funds whose ids leave no room for them get a negative hash instead.
    """
    fund, date = col(fund_id), col(price_date)
    days = F.datediff(date, F.lit("1900-01-01").cast("date")).cast("long")
    numbered = F.try_add(F.try_multiply(fund, F.lit(1_000_000)), days)
    hashed = F.xxhash64(fund, date).bitwiseOR(F.lit(-2 ** 63))
    return F.when(fund >= 0, F.coalesce(numbered, hashed)).otherwise(F.when(fund < 0, hashed))


# 1900-01-01 was a Monday; weekdays are counted from it.
_WEEKDAY_EPOCH = "1900-01-01"


def weekdays_before(d: str | Column) -> Column:
    """Number of Monday-to-Friday dates from 1900-01-01 up to, not including, ``d``.

    The difference of two values counts the weekdays between two dates with
    plain arithmetic, so calendars need no window over all dates.  A Saturday
    or Sunday counts the same as the following Monday.
    """
    k = F.datediff(col(d), F.lit(_WEEKDAY_EPOCH).cast("date"))
    return (F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)), F.lit(5))).cast("long")


def weekday_date(n: str | Column) -> Column:
    """The date of weekday number ``n`` (inverse of ``weekdays_before`` on weekdays)."""
    n = col(n)
    days = F.floor(n / 5) * 7 + F.pmod(n, F.lit(5))
    return F.date_add(F.lit(_WEEKDAY_EPOCH).cast("date"), days.cast("int"))
