"""Arithmetic expressions for amounts and TIMESTAMP_NTZ values.

Spark's ``timestampdiff`` and ``date_trunc`` convert TIMESTAMP_NTZ values through the session time zone, which shifts
timestamps that fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hour, log, make_dt_interval, to_date, when

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18, 6)") * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def start_of_hour(timestamp: Column) -> Column:
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def null_if_not_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def log_amount(amount: Column) -> Column:
    """Return the natural logarithm of a finite, positive amount, or null otherwise."""
    return when(null_if_not_finite(amount) > 0, log(amount))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return (
        when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
