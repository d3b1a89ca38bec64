"""Column expressions shared by the batch and streaming jobs (all JVM-side)."""

from tillhouse.functions.prices import parse_price, price_core
from tillhouse.functions.text import is_blank, too_long
from tillhouse.functions.times import (
    calendar_attributes, half_of_year, parse_any_sale_time, parse_sale_time, season, weekend_flag,
)

__all__ = [
    "parse_price", "price_core", "is_blank", "too_long", "calendar_attributes",
    "half_of_year", "parse_any_sale_time", "parse_sale_time", "season", "weekend_flag",
]
