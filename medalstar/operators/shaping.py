"""Projections, renames, constants, column alignment and row filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The stored name of ``name`` in ``df``, compared without case, or None."""
    wanted = name.lower()
    for stored in df.columns:
        if stored.lower() == wanted:
            return stored
    return None


def constant(value: object, kind: DataType) -> Column:
    """A value read from a column of type ``kind`` as a constant of that type.

    Times without a zone go by their text, so the machine's time zone plays no part.
    """
    text = isinstance(kind, TimestampNTZType) and value is not None
    return F.lit(value.isoformat() if text else value).cast(kind)


def project_alias(df: DataFrame, mapping: Mapping[str, Column | str] | Iterable[tuple[str, Column | str]]) -> DataFrame:
    """Select, order and alias columns: ``{output name: source column or expression}``."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in pairs])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns ``{old: new}``; a missing old name raises."""
    missing = [old for old in mapping if resolve_column(df, old) is None]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed({resolve_column(df, old): new for old, new in mapping.items()})


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set columns to constant values; an existing column of the same name is replaced."""
    replaced = {}
    for name, value in values.items():
        stored = resolve_column(df, name) or name
        replaced[stored] = value if isinstance(value, Column) else F.lit(value)
    return df.withColumns(replaced)


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Take another table's column list and order: extras are dropped, a missing column raises."""
    missing = [c for c in columns if resolve_column(df, c) is None]
    if missing:
        raise ValueError(f"cannot align, columns missing: {missing}")
    return df.select(*[F.col(resolve_column(df, c)).alias(c) for c in columns])


def filter_since(df: DataFrame, col: str, start: datetime | str) -> DataFrame:
    """Rows at or after ``start``; no upper bound; NULL times drop out.

    The bound is typed like the column, so Parquet statistics can skip row groups.
    """
    field = df.schema[resolve_column(df, col) or col]
    bound = F.lit(start).cast(field.dataType)
    return df.where(F.col(field.name) >= bound)


def all_present(cols: Sequence[Column | str]) -> Column:
    """True when every listed column is non-null (NaN counts as present)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) if isinstance(c, str) else c).isNotNull()
    return cond


def filter_complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose listed columns are all non-null.  Unlike ``dropna``, NaN is kept."""
    return df.where(all_present(cols))
