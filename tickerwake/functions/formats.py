"""Text forms of result values, as written to the published report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of a delta in the report.
DELTA_DECIMALS = 10


def delta_text(value: Column | str) -> Column:
    """A delta rounded half away from zero to ten decimals, written without exponent.

    NaN prints ``NaN`` and infinities ``Infinity`` / ``-Infinity``; null stays null.
    """
    value = F.col(value) if isinstance(value, str) else value
    rounded = value.try_cast(f"decimal(38,{DELTA_DECIMALS})")
    # As text, decimals this small have an exponent in some sessions; their digits are written out instead.
    digits = F.lpad(F.abs(rounded * 10**DELTA_DECIMALS).cast("long").cast("string"), DELTA_DECIMALS, "0")
    small = F.concat(F.when(rounded < 0, F.lit("-0.")).otherwise(F.lit("0.")), digits)
    fixed = F.when(F.abs(rounded) < 1e-5, small).otherwise(rounded.cast("string"))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(value), F.lit("NaN"))
        .when(value == float("inf"), F.lit("Infinity"))
        .when(value == float("-inf"), F.lit("-Infinity"))
        .otherwise(F.coalesce(fixed, F.format_string(f"%.{DELTA_DECIMALS}f", value)))
    )


def date_text(value: Column | str) -> Column:
    """A date as ``yyyy-MM-dd``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.date_format(value, "yyyy-MM-dd")


def timestamp_text(value: Column | str) -> Column:
    """A UTC instant as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, six fraction digits always."""
    value = F.col(value) if isinstance(value, str) else value
    utc = F.to_utc_timestamp(value, F.current_timezone())
    return F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")
