"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def double(number: float) -> str:
    """Format a number as a double literal; Spark would parse a bare `0.1` as a decimal."""
    return f"{float(number)!r}D" if number >= 0 else f"({float(number)!r}D)"


def double_array(numbers: Iterable[float]) -> str:
    return f"CAST(array({', '.join(map(double, numbers))}) AS array<double>)"


def quoted(name: str) -> str:
    """Quote a column name that comes from the data and may contain any character."""
    return f"`{name.replace('`', '``')}`"


def text(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def derive_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add new columns in order. An expression may reference earlier ones, which are evaluated only once."""
    return df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in exprs.items()))


def aggregate(df: DataFrame, key: Iterable[str], /, **exprs: str) -> DataFrame:
    """Group by the `key` columns or expressions and compute one column per aggregate expression."""
    agg_columns = (F.expr(f"{expr} AS {name}") for name, expr in exprs.items())
    return df.groupBy(*map(F.expr, key)).agg(*agg_columns)


def filter_without_pushdown(
    df: DataFrame, condition: str, *columns: str, beside: Iterable[str] = ()
) -> DataFrame:
    """Filter on derived columns without predicate pushdown, and select the given columns.

    Catalyst would push a plain filter below the expressions it depends on, duplicating them at every
    reference. A generator stays in place and starts a new method that is small enough for the JVM to compile.
    Columns in `beside` bypass the generator so that Spark preserves any partitioning on them.
    """
    return df.selectExpr(
        *beside,
        f"inline(CASE WHEN {condition} THEN array(struct({', '.join(columns)})) END)",
    )


def indexes(count: str) -> str:
    """Return the array 0, 1, ..., count - 1, or an empty array if `count` is not positive."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def array_sum(numbers: str) -> str:
    return f"aggregate({numbers}, 0D, (total, term) -> total + term)"


def cells_around(value: str, margin: float, cell_size: float) -> str:
    """Return the indices of the grid cells within `margin` of a value along one axis."""
    low, high = (
        f"floor(({value} {sign} {double(margin)}) / {double(cell_size)})"
        for sign in "-+"
    )
    return f"sequence({low}, {high})"


def z_order(x: str, y: str, cell_size: float) -> str:
    """Return a Z-order (Morton) sort key that tends to keep nearby points together. Wraps after 65,536 cells per axis."""
    # Parsing binary digits as base 4 spreads the bits out for interleaving.
    x_bits, y_bits = (
        f"bigint(conv(bin(floor(({coord}) / {double(cell_size)}) & 65535), 4, 10))"
        for coord in (x, y)
    )
    return f"({x_bits} + 2 * {y_bits})"


def clamp(value: str, low: str | int, high: str | int) -> str:
    return f"least(greatest({value}, {low}), {high})"


def lerp(start: str, end: str, fraction: str) -> str:
    """Interpolate linearly, returning the exact endpoints at fractions 0 and 1."""
    return f"if({fraction} >= 1, {end}, {start} + ({end} - {start}) * {fraction})"
