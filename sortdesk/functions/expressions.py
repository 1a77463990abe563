"""Small general-purpose column helpers."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_DAY = 86_400_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it.

    Without this, a chain of rules that each reference their input twice would double the
    expression size and evaluation cost with every rule.
    """
    return F.get(F.transform(F.array(value), body), 0)


def if_else(condition: Column, if_true: Column, if_false: Column) -> Column:
    """Return ``if_true`` where the condition holds and ``if_false`` otherwise, like SQL's ``if``."""
    return F.when(condition, if_true).otherwise(if_false)


def nested_literal(value: list, spark_type: str) -> Column:
    """Embed a nested list in the query plan as a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(MICROSECONDS_PER_DAY)
    return F.date_from_unix_date(
        F.call_function(
            "div", micros - F.pmod(micros, micros_per_day), micros_per_day
        ).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")
