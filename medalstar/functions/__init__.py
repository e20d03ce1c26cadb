"""Column expressions: money text, calendar days, label rules, row sums."""

from medalstar.functions.amounts import is_readable_amount, parse_amount, sum_components, to_decimal_comma
from medalstar.functions.dates import date_parts, to_day, weekday_name
from medalstar.functions.labels import band_ranges, band_with_overrides, map_codes

__all__ = [
    "band_ranges",
    "band_with_overrides",
    "date_parts",
    "is_readable_amount",
    "map_codes",
    "parse_amount",
    "sum_components",
    "to_day",
    "to_decimal_comma",
    "weekday_name",
]
