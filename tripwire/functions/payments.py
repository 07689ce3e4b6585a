"""Column expressions for cleaning payment export lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed euro rates of the five export currencies (amounts stay in minor units).
EURO_RATES = {"SEK": 0.09703, "MXN": 0.04358, "AUD": 0.63161, "NZD": 0.58377, "GBP": 1.13355}


def euro_rate(currency: Column, rates: dict[str, float] | None = None) -> Column:
    """Rate of a currency code, NULL for a code outside ``rates``."""
    rates = rates or EURO_RATES
    pairs = [x for code, rate in sorted(rates.items()) for x in (F.lit(code), F.lit(rate))]
    return F.try_element_at(F.create_map(*pairs), currency)


def unknown_marker(text: Column) -> Column:
    """True when an id text carries the unknown marker: 'na' in any letter case."""
    return F.lower(text).contains("na")


def number_after_prefix(text: Column, prefix: str) -> Column:
    """Drop a leading ``prefix`` ('email', 'ip', 'card'), read the rest as a number
    and truncate it to a whole number; NULL when the rest is not a number."""
    rest = F.regexp_replace(text, "^" + prefix, "")
    return rest.try_cast("double").cast("long")


def issuer_bin(text: Column) -> Column:
    """Issuer number text ('530056.0') rounded half to even to a whole number."""
    return F.bround(text.try_cast("double"), 0).cast("long")


def clamp_cvc(code: Column) -> Column:
    """Card-code responses 3 to 6 all mean 'not checked'; codes above 2 become 3."""
    return F.when(code > 2, F.lit(3)).otherwise(code).cast("int")


def day_key(ts: Column) -> Column:
    """Calendar day as year-month-day without zero padding, e.g. '2015-7-1'."""
    return F.date_format(ts, "yyyy-M-d")
