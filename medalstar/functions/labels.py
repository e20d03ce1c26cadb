"""Label rules: codes to names and inclusive id ranges to names, first match wins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from medalstar.functions._util import as_column

Band = tuple[int | float, int | float, str]


def map_codes(col: Column | str, labels: Mapping[object, str] | Iterable[tuple[object, str]], default: str) -> Column:
    """Code to label; unknown codes and NULL give ``default``."""
    c = as_column(col)
    pairs = list(labels.items()) if isinstance(labels, Mapping) else list(labels)
    if not pairs:
        return F.lit(default)
    expr = F.when(c == F.lit(pairs[0][0]), F.lit(pairs[0][1]))
    for code, label in pairs[1:]:
        expr = expr.when(c == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))


def band_ranges(col: Column | str, bands: Sequence[Band], default: str) -> Column:
    """Inclusive ranges ``(low, high, label)`` to labels; the first match wins."""
    return band_with_overrides(col, (), bands, default)


def band_with_overrides(
    col: Column | str,
    overrides: Sequence[tuple[Sequence[object], str]],
    bands: Sequence[Band],
    default: str,
) -> Column:
    """Like ``band_ranges``, with ``(ids, label)`` lists checked before the ranges."""
    c = as_column(col)
    rules: list[tuple[Column, str]] = [(c.isin(list(ids)), label) for ids, label in overrides]
    rules += [(c.between(low, high), label) for low, high, label in bands]
    if not rules:
        return F.lit(default)
    expr = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, label in rules[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
