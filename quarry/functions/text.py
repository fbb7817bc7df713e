"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_edges(value: Column, edge: int = 3) -> Column:
    """Hide ``edge`` characters at each end behind ``*``; the middle stays visible.

    '1234567890' becomes '***4567***'. Values of ``2 * edge`` characters or fewer become all
    stars; NULL stays NULL.
    """
    stars = F.lit("*" * edge)
    middle_len = F.greatest(F.char_length(value) - F.lit(2 * edge), F.lit(0))
    middle = F.substr(value, F.lit(edge + 1), middle_len)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.concat(stars, middle, stars))


def mask_where(condition: Column, value: Column) -> Column:
    """NULL where ``condition`` holds, else ``value`` (a NULL condition keeps the value)."""
    return F.when(condition, F.lit(None)).otherwise(value)


def is_integer_text(value: Column) -> Column:
    """True when the text is an optional sign followed by digits only."""
    return value.rlike(r"^[+-]?[0-9]+\z")


def integer_from_text(value: Column) -> Column:
    """The integer a text denotes, NULL when it is not an optional sign followed by digits."""
    return F.when(is_integer_text(value), value.try_cast("decimal(38,0)"))


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8; NULL for invalid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))
