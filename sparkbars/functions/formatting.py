"""Rounding and string formatting for trade lines, alerts and reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format strings for amounts, trade lines and alerts.
AMOUNT_FORMAT = "₹%s"
BUY_LINE_FORMAT = "%s BUY  %d @ ₹%s"
SELL_LINE_FORMAT = "%s SELL %d @ ₹%s → P&L: ₹%s"
BUY_ALERT_FORMAT = "📈 BUY signal for %s at ₹%s"
RUN_SUMMARY_FORMAT = "📊 Strategy run complete. Net P&L: ₹%s"

# At or above this magnitude, Spark's `format_number` may zero-pad a double's shortest decimal representation.
_LARGE_VALUE_THRESHOLD = 1e12

# Integers wider than 64 bits are stored as base-10^18 limbs, least significant first. 18 limbs fit any double.
_LIMB_DIGITS = 18
_LIMBS = 18


def format_fixed_point(value: Column, places: int) -> Column:
    """Format a double with `places` decimals, without thousands separators or an exponent.

    Rounds half-even on the exact binary value, so 2.675 becomes 2.67. Spark's `bround` and `format_string` round the
    shortest decimal representation instead and give 2.68. Large values are printed with all their exact digits.
    """
    magnitude = F.abs(value)
    exact_text = F.concat(
        F.when(value < 0, "-").otherwise(""), _format_large_value(magnitude, places)
    )
    # Work around the one tie Java rounds incorrectly: the value that prints as half a unit in the last decimal place.
    half_unit = float(f"5e-{places + 1}")
    adjusted = F.when(
        magnitude == half_unit, F.signum(value) * round(half_unit, places)
    ).otherwise(value)
    return F.when(
        (magnitude >= _LARGE_VALUE_THRESHOLD) & (magnitude < math.inf), exact_text
    ).otherwise(_format_small_value(adjusted, places))


def round_half_even(value: Column, places: int) -> Column:
    """Round half-even to `places` decimals, returning the double that `format_fixed_point` displays."""
    return _format_small_value(value, places).cast("double") + 0.0


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the exact ratio of two counts rounded half-even, or 0 when `denominator` is 0."""
    scale = 10**places
    return F.coalesce(
        F.rint(F.try_divide(numerator * scale, denominator)) / scale, F.lit(0.0)
    )


def format_metric(value: Column, places: int) -> Column:
    """Format like `format_fixed_point`, but render missing values as 'nan'."""
    return F.coalesce(F.lower(format_fixed_point(value, places)), F.lit("nan"))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage with two decimals."""
    return F.concat(format_metric(fraction * 100.0, 2), F.lit("%"))


def format_whole_amount(value: Column) -> Column:
    """Format a currency amount with thousands separators and no decimals."""
    return F.format_string(AMOUNT_FORMAT, F.format_number(value, 0))


def format_trade_line() -> Column:
    """Format a ledger row as a human-readable line."""
    fields = (
        F.col("bar_date").cast("string"),
        F.col("shares"),
        format_fixed_point(F.col("price"), 2),
    )
    sell_line = F.format_string(
        SELL_LINE_FORMAT, *fields, format_fixed_point(F.col("pnl"), 2)
    )
    return F.when(
        F.col("action") == "BUY", F.format_string(BUY_LINE_FORMAT, *fields)
    ).otherwise(sell_line)


def format_buy_alert(symbol: Column, price: Column) -> Column:
    """Format the alert message for a buy signal."""
    return F.format_string(BUY_ALERT_FORMAT, symbol, format_fixed_point(price, 2))


def format_run_summary(net_pnl: Column) -> Column:
    """Format the summary message for a daily run."""
    return F.format_string(RUN_SUMMARY_FORMAT, format_fixed_point(net_pnl, 2))


def _format_small_value(value: Column, places: int) -> Column:
    formatted = F.call_function("format_number", value, F.lit("0." + "0" * places))
    return (
        F.when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
        .otherwise(formatted)
    )


def _format_large_value(magnitude: Column, places: int) -> Column:
    """Format a large, finite, positive double exactly: halve it to fit one limb, then double it back in decimal."""
    base = 10**_LIMB_DIGITS

    def double_limbs(limbs: Column, _: Column) -> Column:
        carries = F.transform(limbs, lambda limb: (limb * 2 >= base).cast("long"))
        return F.zip_with(
            limbs,
            F.slice(F.array_prepend(carries, 0), 1, _LIMBS),
            lambda limb, carry: limb * 2 % base + carry,
        )

    fraction = F.call_function(
        "format_number", magnitude % 1, F.lit("0." + "0" * places)
    )
    num_halvings = F.greatest(F.floor(F.log2(magnitude)) - 57, F.lit(0)).cast("int")
    scaled_integer = F.floor(magnitude / F.pow(2, num_halvings)) + fraction.startswith(
        "1"
    ).cast("long")
    limbs = F.array_prepend(
        F.array_repeat(F.lit(0).cast("long"), _LIMBS - 1), scaled_integer
    )
    limbs = F.reverse(
        F.aggregate(F.array_repeat(F.lit(0), num_halvings), limbs, double_limbs)
    )
    digits = F.array_join(
        F.transform(limbs, lambda limb: F.lpad(limb.cast("string"), _LIMB_DIGITS, "0")),
        "",
    )
    return F.concat(F.ltrim(digits, F.lit("0")), F.substring(fraction, 2, places + 1))
