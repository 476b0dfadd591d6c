"""Flags, values and sums with explicit null handling. Money stays decimal, so sums are exact."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_set(flag_col: str) -> Column:
    """Check whether a 0/1 column equals 1. A null flag evaluates to false."""
    return F.col(flag_col).eqNullSafe(1)


def in_catalog() -> Column:
    """Check whether a bid or listing is flagged as a catalog listing."""
    return is_set("ite_catalog_listing")


def catalog_ready() -> Column:
    """Check whether a bid's listing is in the catalog, eligible for it or already opted in."""
    return (
        in_catalog()
        | is_set("ite_var_opt_elegible")
        | is_set("ite_var_opt_already_opted_in")
    )


def line_value(price_col: str) -> Column:
    """Multiply a bid's quantity by the unit price in `price_col`."""
    return F.col("bid_quantity_ok") * F.col(price_col)


def join_multiplicity(match_count_col: str) -> Column:
    """Return a row's fan-out in an outer join: its match count, or 1 if it is unmatched."""
    return F.coalesce(match_count_col, F.lit(1))


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`. Return 0 where SUM would return null."""
    value = F.col(value) if isinstance(value, str) else value
    return or_zero(F.sum(value if where is None else F.when(where, value)))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name. The sum is null for empty or all-null input."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator` as doubles. Return null if `denominator` is 0."""
    numerator, denominator = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
