"""Ad report JSON: validity and typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_FIELDS = ("impressions", "clicks", "conversions")
TEXT_FIELDS = ("region_id", "country")

# Field order of the parsed report record.
REPORT_FIELDS = ("region_id", "impressions", "clicks", "conversions", "country")
REPORT_TYPE = (
    "struct<region_id:string,impressions:bigint,clicks:bigint,conversions:bigint,country:string>"
)

_STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"}
_PLAIN = {"allowSingleQuotes": "false"}
_TYPED = ", ".join(
    f"{name} {'bigint' if name in COUNT_FIELDS else 'string'}" for name in REPORT_FIELDS
)
_AS_TEXT = ", ".join(f"{name} string" for name in COUNT_FIELDS)


def report_is_valid(text: Column) -> Column:
    """True when the text is one JSON object and nothing else (strict JSON: double quotes, complete)."""
    strict = F.from_json(text, "_corrupt string", _STRICT)
    # The parser stops after the first value; inside an array, anything that follows is an error.
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_none:string>>", {**_PLAIN, "mode": "PERMISSIVE"})) == 1
    return (
        text.isNotNull()
        & F.json_object_keys(text).isNotNull()
        & strict.isNotNull()
        & strict["_corrupt"].isNull()
        & F.coalesce(alone, F.lit(False))
    ).alias("valid")


def parse_report(text: Column) -> Column:
    """The report record; counts come from JSON integers or from strings of digits only."""
    typed = F.from_json(text, _TYPED, _PLAIN)
    as_text = F.from_json(text, _AS_TEXT, _PLAIN)
    fields = []
    for name in REPORT_FIELDS:
        if name in COUNT_FIELDS:
            digits = as_text[name]
            from_string = F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))
            fields.append(F.coalesce(typed[name], from_string).alias(name))
        else:
            fields.append(typed[name].alias(name))
    return F.struct(*fields).alias("ad_performance")
