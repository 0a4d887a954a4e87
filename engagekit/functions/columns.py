"""Scalar rules used by the engagement, conversion, retention and LTV jobs.

All of them are built-in expressions, so they stay inside whole-stage codegen
and constant-fold; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Country codes the conversion model keeps as their own group.
TOP_COUNTRIES = ("GB", "US", "IN", "UNKNOWN")

# Country codes grouped as EUROPE by the conversion model (Greece is EL).
EUROPE_COUNTRIES = (
    "AT", "BE", "BG", "CH", "CY", "CZ", "DE", "DK", "EE", "EL", "ES", "EU", "FI", "FR", "HR", "HU",
    "IE", "IS", "IT", "LI", "LT", "LU", "LV", "MT", "NL", "NO", "PL", "PT", "RO", "SE", "SI", "SK",
)

# Completion fraction thresholds (strictly above) and the points they earn.
COMPLETION_TIERS = ((0.9, 10), (0.5, 4), (0.25, 2))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; a zero divisor gives NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def completion_points(fraction: Column | str) -> Column:
    """Points for the watched fraction of a course: >0.9 → 10, >0.5 → 4, >0.25 → 2, else 0."""
    fraction = _col(fraction)
    expr = None
    for bound, points in COMPLETION_TIERS:
        expr = (F.when(fraction > bound, F.lit(points)) if expr is None
                else expr.when(fraction > bound, F.lit(points)))
    return expr.otherwise(F.lit(0)).cast("int")


def to_rating(fraction: Column | str) -> Column:
    """A watched fraction as a 0-100 rating; NULL stays NULL, no clipping."""
    return _col(fraction).cast("double") * F.lit(100.0)


def label_above(c: Column | str, threshold: float = 0) -> Column:
    """1 when ``c > threshold``, else 0 (NULL gives 0)."""
    return F.when(_col(c) > threshold, F.lit(1)).otherwise(F.lit(0))


def label_at_least(c: Column | str, threshold: float = 1) -> Column:
    """1 when ``c >= threshold``, else 0 (NULL gives 0)."""
    return F.when(_col(c) >= threshold, F.lit(1)).otherwise(F.lit(0))


def null_to_zero(c: Column | str) -> Column:
    """NULL becomes 0; NaN is left alone (unlike ``fillna``)."""
    return F.coalesce(_col(c), F.lit(0))


def group_country(country: Column | str, top: Sequence[str] = TOP_COUNTRIES,
                  europe: Sequence[str] = EUROPE_COUNTRIES) -> Column:
    """Country bucket: the top codes as themselves, European codes as EUROPE,
    everything else (NULL, '', lower case, padded codes) as OTHER. Exact match."""
    country = _col(country)
    return (F.when(country.isin(*top), country)
            .when(country.isin(*europe), F.lit("EUROPE"))
            .otherwise(F.lit("OTHER")))


def parse_period_code(code: Column | str, letter: str) -> Column:
    """Day/week/month codes such as D3, W05, M7 as a float.

    Every upper-case ``letter`` is deleted and the rest is read as a number,
    surrounding spaces ignored; anything but a plain decimal number gives NULL.
    """
    number = F.trim(F.regexp_replace(_col(code), F.lit(letter), F.lit("")))
    return F.when(number.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), number.try_cast("float"))


def concat_series(cols: Sequence[Column | str]) -> Column:
    """The numbers' text forms joined with no separator; NULL if any value is NULL. Zero has no sign."""
    return F.concat(*[(_col(c) + F.lit(0.0)).cast("string") for c in cols])


def mask_by_day(prefix: str, day: Column | str, days: int = 7) -> dict[str, Column]:
    """For k in 0..days-1, ``{prefix}{k}`` keeps its value only if ``day >= k + 1``.

    Returns a column map for ``withColumns``; a NULL day clears all of them.
    """
    day = _col(day)
    return {f"{prefix}{k}": F.when(day >= k + 1, F.col(f"{prefix}{k}")) for k in range(days)}


def register_function(spark: SparkSession, name: str, params: str, return_type: str,
                      body_sql: str) -> None:
    """Register a typed SQL function, callable by name in SQL or via ``F.call_function``.

    The body is a SQL expression, so the function runs JVM-side like a built-in.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
              f"RETURNS {return_type} RETURN {body_sql}")
