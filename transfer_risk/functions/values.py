"""SQL expressions for amounts, labels and literals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

IS_LABELLED = "is_fraud IN (0, 1)"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` arguments to aliased columns for ``agg``, ``groupBy`` or ``select``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def double(value: float) -> str:
    """Return an exact SQL double literal; a bare number would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return an exact SQL string literal, hex-encoded so that no character needs escaping."""
    return f"string(X'{value.encode().hex()}')"


def is_finite(value: str) -> str:
    """Return a SQL predicate that is false for infinities and for NaN, which Spark sorts above all other numbers."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinities with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def with_finite_amount(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null so that they do not propagate through sums."""
    return df.withColumn("amount", expr(finite_or_null("amount")))
