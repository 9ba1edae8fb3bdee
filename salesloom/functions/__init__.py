"""Column expressions shared by every job; all are built-in Spark functions,
so they stay inside whole-stage code generation."""

from salesloom.functions.dates import (
    MONTH_NAMES,
    calendar_parts,
    month_name,
    month_name_of_number,
    month_number,
    month_start,
    parse_date,
    parse_order_date,
    unpadded_text,
)
from salesloom.functions.measures import (
    fill_zero,
    is_loss,
    nan_to_null,
    profit_label,
    ratio_margin,
    row_margin,
)
from salesloom.functions.text import (
    city_label,
    count_text,
    id_number,
    input_json,
    money_text,
    padded_id,
    percent_text,
    pretty_size,
)

__all__ = [
    "MONTH_NAMES", "calendar_parts", "month_name", "month_name_of_number",
    "month_number", "month_start", "parse_date", "parse_order_date",
    "unpadded_text", "fill_zero", "is_loss", "nan_to_null", "profit_label",
    "ratio_margin", "row_margin", "city_label", "count_text", "id_number",
    "input_json", "money_text", "padded_id", "percent_text", "pretty_size",
]
