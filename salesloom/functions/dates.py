"""Date expressions: tolerant parsing of order-date text and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June", "July",
    "August", "September", "October", "November", "December",
]

_MONTH_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(text: str | Column) -> Column:
    """Date from text written ``M/d/yyyy`` (one- or two-digit month and day)
    or ``yyyy-MM-dd``; anything else, including surrounding spaces or a day
    the calendar lacks (``2019-02-30``), gives null instead of failing."""
    t = _col(text)
    return (
        F.when(t.rlike(_MONTH_FIRST), F.try_to_date(t, "M/d/yyyy"))
        .when(t.rlike(_ISO), F.try_to_date(t, "yyyy-MM-dd"))
    )


def parse_date(text: str | Column, fmt: str = "M/d/yyyy") -> Column:
    """Date from text in one explicit pattern; unparseable text gives null."""
    return F.try_to_date(_col(text), fmt)


def month_name(date: str | Column) -> Column:
    """Full English month name of a date, e.g. ``September``."""
    return F.date_format(_col(date), "MMMM")


def month_name_of_number(month: str | Column) -> Column:
    """Full English month name of a month number 1..12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, _col(month).cast("int"))


def month_number(name: str | Column) -> Column:
    """Month number 1..12 of a full English month name; null when unknown."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    pos = F.array_position(names, _col(name)).cast("int")
    return F.when(pos > 0, pos)


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of a month."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def calendar_parts(date: str | Column, prefix: str = "") -> list[Column]:
    """day, month, month_name, quarter and year of a date, as named columns."""
    d = _col(date)
    return [
        F.dayofmonth(d).alias(f"{prefix}day"),
        F.month(d).alias(f"{prefix}month"),
        month_name(d).alias(f"{prefix}month_name"),
        F.quarter(d).alias(f"{prefix}quarter"),
        F.year(d).alias(f"{prefix}year"),
    ]


def unpadded_text(c: str | Column) -> Column:
    """An integer calendar part as text without padding (``7``, not ``07``)."""
    return _col(c).cast("string")
