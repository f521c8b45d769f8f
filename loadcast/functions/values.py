"""Expressions for missing-value handling, numeric parsing and SQL literals."""

from __future__ import annotations

import math
from collections.abc import Iterable

# Sentinel passed to models in place of a missing metric.
MISSING_VALUE = -1.0

# Spark's casts also accept `NaN`, `1f` and hexadecimal, so validate strings against these first.
DECIMAL_CHARACTERS = "0123456789.+-eE "
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"

# Inclusive lower bounds for medium and heavy container CPU load, in percent of one core.
LOAD_CLASS_BOUNDS = (25, 100)


def double_literal(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def text_literal(value: str) -> str:
    """Format a SQL string literal, escaping `${name}` to prevent Spark's variable substitution."""
    escapes = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})
    return f"'{value.translate(escapes)}'"


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the expressions."""
    return f"array({', '.join(expressions)})"


def filled(metric: str, fill_value: float = MISSING_VALUE) -> str:
    """Replace nulls in the metric with `fill_value`."""
    return f"coalesce({metric}, {double_literal(fill_value)})"


def fill_metric_columns(
    metrics: Iterable[str], fill_value: float = MISSING_VALUE
) -> list[str]:
    """Build select expressions that fill nulls in each metric and preserve its column name."""
    return [f"{filled(metric, fill_value)} AS {metric}" for metric in metrics]


def is_measured(metric: str) -> str:
    """Build a predicate that is true when the metric is neither null nor `MISSING_VALUE`."""
    return f"({metric} != {double_literal(MISSING_VALUE)})"


def null_if_missing(metric: str) -> str:
    """Replace `MISSING_VALUE` with null so that aggregates ignore it."""
    return f"if({is_measured(metric)}, {metric}, NULL)"


def truncate_to_integer(value: str) -> str:
    """Cast the value to BIGINT, truncating toward zero."""
    return f"try_cast({value} AS BIGINT)"


def parse_number(text: str) -> str:
    """Parse a decimal string as a finite double, or null if invalid. Allows surrounding spaces."""
    # Failed casts throw expensive JVM exceptions, so null out empty and non-numeric strings first.
    looks_numeric = (
        f"{text} != '' AND trim(LEADING '{DECIMAL_CHARACTERS}' FROM {text}) = ''"
    )
    number = f"try_cast(if({looks_numeric}, {text}, NULL) AS DOUBLE)"
    # If the value overflowed to infinity, multiplying by zero gives NaN, which `nanvl` makes null.
    return f"nanvl({number} + 0 * {number}, NULL)"


def parse_integer(text: str) -> str:
    """Parse a string as a 64-bit integer, or null if invalid."""
    return f"try_cast(regexp_extract({text}, r'{INTEGER_PATTERN}', 0) AS BIGINT)"


def load_class(cpu_pct: str) -> str:
    """Bucket CPU usage into 0 (light), 1 (medium) or 2 (heavy)."""
    return (
        "("
        + " + ".join(f"int({cpu_pct} >= {bound})" for bound in LOAD_CLASS_BOUNDS)
        + ")"
    )
