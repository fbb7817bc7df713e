"""Hand-checked rows for the analyses over weeks, countries and deliveries; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from quarry.plans import  sessions, users


def day(n):
    """Day ``n`` after Sunday, 6 October 2024."""
    return dt.date(2024, 10, 6) + dt.timedelta(days=n)


def seconds(n, hour=12):
    return int(dt.datetime(2024, 10, 6, hour, tzinfo=dt.timezone.utc).timestamp()) + n * 86400


def visits(spark, rows):
    """(visitor, visit id, day, country, page views, transactions)"""
    return spark.createDataFrame(
        [(v, i, seconds(d), (c,), (p, t)) for v, i, d, c, p, t in rows],
        "fullVisitorId string, visitId long, visitStartTime long, geoNetwork struct<country:string>, totals struct<pageviews:long,transactions:long>")


def events(spark, rows):
    """(log id, ad, country, action, day); one hour before midnight UTC"""
    times = [(i, a, c, x, dt.datetime.fromtimestamp(seconds(d, 23), dt.timezone.utc)) for i, a, c, x, d in rows]
    return spark.createDataFrame(times, "log_id string, ad_id string, country string, user_action string, event_time timestamp")


def test_login_paths(spark):
    at = lambda hour: dt.datetime(2024, 10, 6, hour)
    rows = [("ada", "view", 1), ("ada", "purchase", 2), ("ada", "login", 3), ("ada", "view", 3), ("ada", "view", 4), ("ada", "view", 4),
            ("ada", "purchase", 5), ("ada", "view", 6), ("ada", "purchase", 6), ("ada", "login", 7), ("ada", "purchase", 7),
            ("Ada", "login", 1), ("Ada", "Purchase", 2), ("bo", "purchase", 1), ("bo", "view", 2)]
    actions = spark.createDataFrame([(u, a, at(h)) for u, a, h in rows], "user_name string, activity_type string, at timestamp")
    found = {(r["user_name"], r["purchase_time"].hour): (r["last_login"] and r["last_login"].hour, r["views"]) for r in users.login_paths(actions).collect()}
    assert found == {("ada", 2): (None, 1), ("ada", 5): (3, 2), ("ada", 6): (3, 3), ("ada", 7): (7, 0), ("bo", 1): (None, 0)}


def test_weekly_retention(spark):
    rows = visits(spark, [("v1", 1, 0, None, 1, 0), ("v1", 2, 6, None, 1, 0), ("v1", 3, 20, None, 1, 0), ("v2", 1, 3, None, 1, 0), ("v3", 1, 7, None, 1, 0),
                          ("v3", 1, 7, None, 1, 0), ("v3", 2, 14, None, 1, 0)])
    assert {tuple(r) for r in sessions.weekly_retention(rows).collect()} == {
        (day(0), 0, 2, 2, 1.0), (day(0), 2, 2, 1, 0.5), (day(7), 0, 1, 1, 1.0), (day(7), 1, 1, 1, 1.0)}


def trends(spark):
    rows = [("tea", "XA", "Aland", 0, 10, 1), ("tea", "XA", "Aland", 0, 10, 2), ("jam", "XA", "Aland", 0, None, 1), ("tea", "XC", "Celand", 7, None, 1), ("tea", "XD", None, 7, 5, 1)]
    return spark.createDataFrame([(t, c, n, day(w), s, 1, 1, day(r)) for t, c, n, w, s, r in rows],
                                 "term string, country_code string, country_name string, week date, score long, rank long, percent_gain long, refresh_date date")


def deliveries(spark):
    text = '{{"region_id": "{}", "impressions": {}, "clicks": "{}", "country": "A \\"land\\",\\n"}}'
    rows = [("A", 0, text.format("", 10, 1)), ("A", 0, text.format("", 10, 1)), ("A", 20, text.format("R2", 5, 4)), ("A", 10, text.format("R1", 30, "n")),
            ("A", 30, "{'broken'"), ("B", 5, "{}"), ("C", 5, "")]
    return spark.createDataFrame([(a, day(d), t) for a, d, t in rows], "ad_id string, report_date date, ad_performance string")


def test_renamed_users(spark):
    rows = [("u1", "user_info", "user_info", 1, "ada"), ("u1", "user_info", "user_info", 3, "ADA"), ("u1", "user_info", "Row_Key", 4, "u1"),
            ("u2", "user_info", "user_info", 1, "bo"), ("u3", "user_info", "user_info", 1, "cy"), ("u3", "user_info", "user_info", 2, "cy")]
    cells = spark.createDataFrame([(k, f, q, dt.datetime(2024, 10, v), bytearray(t.encode())) for k, f, q, v, t in rows],
                                  "row_key string, family string, qualifier string, version timestamp, value binary")
    assert [tuple(r) for r in users.renamed_users(cells).collect()] == [("u1", "ADA", "ada")]
