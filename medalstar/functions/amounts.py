"""Money stored as text with a decimal comma, as spreadsheets export it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from medalstar.functions._util import as_column

# A number: an optional sign, digits with an optional fraction (one digit at least), and
# an optional exponent.
NUMBER = r"\A[+-]?(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
MOST_DIGITS = 38


def parse_amount(col: Column | str, scale: int = 0, precision: int = 38) -> Column:
    """Read money text as ``decimal(precision, scale)``.

    Every ``,`` becomes ``.``, then the text is cast straight to the target scale, so
    halves round away from zero (``2,5`` -> 3 at scale 0, ``12,500000000000002`` ->
    12.50 at scale 2).  Text that is still not a number (``1.234,50``, empty text)
    raises instead of turning into NULL, whatever the session's ANSI setting.
    NULL stays NULL.
    """
    text = F.replace(as_column(col).cast("string"), F.lit(","), F.lit("."))
    value = text.try_cast(DecimalType(precision, scale))
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit("unreadable amount text: '"), text, F.lit("'"))),
    ).otherwise(value)


def is_readable_amount(col: Column | str) -> Column:
    """True when the text reads as a number after ``,`` -> ``.`` and trimming.

    A number with more than 38 digits before its decimal point, written out without
    exponent, is too large for an amount.
    """
    text = F.btrim(F.replace(as_column(col).cast("string"), F.lit(","), F.lit(".")), F.lit(" \t\n\r\f\v"))
    whole, fraction, exponent = (F.regexp_extract(text, NUMBER, i) for i in (1, 2, 3))
    digits = F.concat(whole, fraction)
    leading_zeros = F.length(digits) - F.length(F.ltrim(digits, F.lit("0")))
    shift = F.when(exponent == "", F.lit(0.0)).otherwise(exponent.try_cast("double"))
    fits = (leading_zeros == F.length(digits)) | (F.length(whole) - leading_zeros + shift <= MOST_DIGITS)
    return text.rlike(NUMBER) & fits


def sum_components(cols: Sequence[Column | str], scale: int = 0, precision: int = 38) -> Column:
    """Row-wise sum of amounts, NULL when any part is NULL, in the amount type."""
    parts = [as_column(c) for c in cols]
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return total.cast(DecimalType(precision, scale))


def to_decimal_comma(col: Column | str) -> Column:
    """Render a number as text with ``,`` as the decimal mark and no grouping.

    Spark prints the shortest digits that read back to the same double (scientific
    notation for very small or large values), so replacing ``,`` by ``.`` and reading
    the text gives the original value exactly.
    """
    return F.replace(as_column(col).cast("string"), F.lit("."), F.lit(","))
