"""Quoting for Spark SQL expression text.

Operators that generate many similar expressions (one per checked column) build
them as SQL text and hand them to Spark in one call, which keeps planning time
independent of the number of Python-side expression objects.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """A SQL literal for a Python value (NULL, booleans, numbers, strings)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L" if abs(value) > 2**31 - 1 else str(value)
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def typed(value: object, sql_type: str) -> str:
    return f"CAST({literal(value)} AS {sql_type})"
