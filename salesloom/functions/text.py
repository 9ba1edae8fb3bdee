"""Text expressions: generated ids, labels and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded_id(prefix: str, number: str | Column, width: int = 5) -> Column:
    """``prefix`` plus ``number`` zero-padded to at least ``width`` digits and
    never cut: width 5 gives ``ROW_00007`` and ``ROW_123456``."""
    return F.format_string(f"{prefix}%0{width}d", _col(number).cast("long"))


def id_number(text: str | Column, prefix: str = "ROW_") -> Column:
    """The number inside a generated id such as ``ROW_00042``."""
    return F.substring(_col(text), len(prefix) + 1, 1 << 20).try_cast("long")


def city_label(city: str | Column = "city", state: str | Column = "state") -> Column:
    """``city, state``; null when either part is null."""
    return F.concat(_col(city), F.lit(", "), _col(state))


def money_text(c: str | Column) -> Column:
    """``$`` plus the value rounded half-to-even to a whole number with comma
    thousands separators, e.g. ``$1,235`` and ``$-1,235``."""
    x = F.bround(_col(c), 0)
    return F.when(x.isNotNull(), F.concat(F.lit("$"), F.format_number(x, 0)))


def count_text(c: str | Column) -> Column:
    """A count with comma thousands separators."""
    return F.format_number(_col(c), 0)


def percent_text(c: str | Column, places: int = 2) -> Column:
    """A percentage with a fixed number of decimals and a ``%`` sign."""
    x = _col(c)
    return F.when(x.isNotNull(), F.concat(F.format_number(x, places), F.lit("%")))


def pretty_size(num_bytes: str | Column) -> Column:
    """Bytes as a 1024-based unit string: ``512 bytes``, ``136 kB``, ``2 MB``."""
    b = _col(num_bytes).cast("double")
    unit = 1024.0
    return (
        F.when(b < unit, F.format_string("%d bytes", b.cast("long")))
        .when(b < unit ** 2, F.format_string("%d kB", F.round(b / unit).cast("long")))
        .when(b < unit ** 3, F.format_string("%d MB", F.round(b / unit ** 2).cast("long")))
        .when(b < unit ** 4, F.format_string("%d GB", F.round(b / unit ** 3).cast("long")))
        .otherwise(F.format_string("%d TB", F.round(b / unit ** 4).cast("long")))
    )


def input_json(*columns: str) -> Column:
    """The named columns as one JSON object, nulls written as ``null``."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}
    )
