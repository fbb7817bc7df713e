"""Column functions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from quarry.functions.numeric import pearson, ratio
from quarry.functions.reports import parse_report, report_is_valid
from quarry.functions.text import integer_from_text, mask_edges
from quarry.functions.time import (
    day_of_week, iso_utc_text, minutes_between, parse_clock_time, parse_iso_utc, parse_us_date,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_mask_edges_keeps_the_middle_and_hides_short_ids(spark):
    rows = one_column(spark, ["1234567890", "1234567", "123456", "12345", "", None])
    got = [r[0] for r in rows.select(mask_edges(F.col("v"))).collect()]
    assert got == ["***4567***", "***4***", "******", "******", "******", None]


def test_clock_times_are_padded_and_midnight_is_zero(spark):
    rows = one_column(spark, ["3:07", "03:07", "13:07:09", "24:00", "24:00:00", "25:00", "7:5", "noon", None])
    got = [r[0] for r in rows.select(parse_clock_time(F.col("v"))).collect()]
    assert got == ["03:07:00", "03:07:00", "13:07:09", "00:00:00", "00:00:00", None, None, None, None]


def test_us_dates_accept_optional_padding_only(spark):
    rows = one_column(spark, ["3/7/2020", "03/07/2020", "13/7/2020", "2020-03-07", "3/7/20", None])
    got = [r[0] for r in rows.select(parse_us_date(F.col("v"))).collect()]
    assert got == [dt.date(2020, 3, 7), dt.date(2020, 3, 7), None, None, None, None]


def test_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 50), dt.datetime(2024, 1, 1, 0, 1, 10)),
         (dt.datetime(2024, 1, 1, 0, 5, 10), dt.datetime(2024, 1, 1, 0, 1, 50)),
         (dt.datetime(2024, 1, 1, 0, 0, 0), None)],
        "a timestamp, b timestamp",
    )
    got = [r[0] for r in df.select(minutes_between(F.col("a"), F.col("b"))).collect()]
    assert got == [0, -3, None]


def test_sunday_is_day_one(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 9, 1, 12),), (dt.datetime(2024, 9, 7, 12),)], "t timestamp")
    assert [r[0] for r in df.select(day_of_week(F.col("t"))).collect()] == [1, 7]


def test_iso_text_round_trips(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 9, 1, 10, 0, 0, 5),)], "t timestamp")
    row = df.select(iso_utc_text(F.col("t")).alias("s")).select("s", parse_iso_utc(F.col("s")).alias("back")).first()
    assert row["s"] == "2024-09-01T10:00:00.000005Z"
    assert row["back"] == dt.datetime(2024, 9, 1, 10, 0, 0, 5)


def test_reports_parse_strictly(spark):
    texts = [
        '{"region_id": "R1", "impressions": 10, "clicks": "5", "conversions": 1.5, "country": " X "}',
        '{"region_id": "R2", "impr',
        "{'region_id': 'R3'}",
        "",
        "[1, 2]",
        "{}",
        '{"impressions": "-5", "clicks": -3, "notes": "long text", "country": null}',
    ]
    df = one_column(spark, texts).select(report_is_valid(F.col("v")), parse_report(F.col("v")))
    rows = df.collect()
    assert [r["valid"] for r in rows] == [True, False, False, False, False, True, True]
    first = rows[0]["ad_performance"]
    assert (first.region_id, first.impressions, first.clicks, first.conversions, first.country) == (
        "R1", 10, 5, None, " X ")
    last = rows[6]["ad_performance"]
    assert (last.impressions, last.clicks, last.country) == (None, -3, None)


def test_ratio_is_null_for_zero_or_missing_divisor(spark):
    df = spark.createDataFrame([(5, 2), (5, 0), (5, None), (None, 3)], "a long, b long")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [2.5, None, None, None]


def test_pearson_is_null_for_constant_or_single_row(spark):
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert constant.agg(pearson(F.col("x"), F.col("y"))).first()[0] is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert single.agg(pearson(F.col("x"), F.col("y"))).first()[0] is None
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 8.0)], "x double, y double")
    assert abs(line.agg(pearson(F.col("x"), F.col("y"))).first()[0] - 1.0) < 1e-12


def test_integer_text_needs_sign_and_digits_only(spark):
    rows = one_column(spark, ["12", "+12", "-3", "007", "", "n/a", "12a4", " 12", None])
    got = [r[0] for r in rows.select(integer_from_text(F.col("v"))).collect()]
    assert [None if g is None else int(g) for g in got] == [12, 12, -3, 7, None, None, None, None, None]
