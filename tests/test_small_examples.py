"""Small worked examples whose results can be checked by hand."""

from __future__ import annotations

import datetime as dt

from quarry.functions.reports import parse_report, report_is_valid
from quarry.functions.text import is_integer_text
from quarry.plans import flights
from quarry.plans.users import login_join, login_leaderboard, user_activity_summary
from pyspark.sql import functions as F


def at(hour, day=7):
    return dt.datetime(2024, 10, day, hour)


def stored_users(spark):
    """Made up for the test: a renamed user, one without activity, one whose time is no full ISO time."""
    rows = [
        ("u#a", "user_info", "user_info", at(1), "mira"), ("u#a", "user_info", "user_info", at(2), "mira k"),
        ("u#a", "activity_log", "activity", at(3), "view"), ("u#a", "activity_log", "activity", at(4), "login"),
        ("u#a", "activity_log", "activity_log", at(4), "2024-10-07T04:00:00Z"),
        ("u#b", "user_info", "user_info", at(1), "tomasz"),
        ("u#c", "user_info", "user_info", at(1), "ode"), ("u#c", "activity_log", "activity", at(5), "login"),
        ("u#c", "activity_log", "activity_log", at(5), "10:00"),
        ("u#d", "user_info", "user_info", at(1), "Ode"), ("u#d", "activity_log", "activity", at(6), "LOGIN"),
        ("u#d", "activity_log", "activity_log", at(6), "2024-10-07T06:00:00"),
    ]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version timestamp, value string")
    return cells.withColumn("value", F.col("value").cast("binary"))


def logged(spark):
    """Made up for the test: one login known from the store, a tie, a case variant and nulls."""
    return spark.createDataFrame(
        [("mira k", "login", at(4), "north", "kiosk"), ("mira k", "login", at(9), None, "kiosk"),
         ("mira", "login", at(8), "north", None), ("tomasz", "login", at(7), "south", "kiosk"),
         ("tomasz", "login", at(7), "east", "kiosk"), ("tomasz", "Login", at(8), "east", "kiosk"), (None, "login", at(9), "east", "kiosk")],
        "user_name string, activity_type string, activity_time timestamp, location string, device_type string")


def test_logins_join_on_the_newest_name(spark):
    found = [(r["cell_row_key"], r["activity_time"].hour) for r in login_join(stored_users(spark), logged(spark)).collect()]
    assert found[0] == ("u#a", 9) and sorted(found) == [("u#a", 4), ("u#a", 9), ("u#b", 7), ("u#b", 7)]


def test_leaderboard_counts_times_once_and_ignores_a_bare_clock_time(spark):
    ranked = [tuple(r) for r in login_leaderboard(stored_users(spark), logged(spark), k=10).collect()]
    assert ranked == [("mira k", 2, 1), ("mira", 1, 2), ("tomasz", 1, 2)]


def test_summary_counts_an_action_in_both_sources_once(spark):
    summary = user_activity_summary(stored_users(spark), logged(spark)).collect()
    got = {(r["user_name"], r["activity_type"]): r["actions"] for r in summary}
    assert got[("tomasz", "login")] == 1 and got[("tomasz", "Login")] == 1 and got[("ode", "login")] == 1
    assert got[("mira k", "login")] == 2


def test_delay_is_passed_on_only_from_a_known_previous_leg(spark):
    def leg(number, origin, destination, hour, late):
        return ("QX", number, dt.date(2024, 10, 7), "T1", origin, destination, f"{hour:02d}:00:00", late, None)

    def landing(number, origin, destination, late):
        return ("QX", number, dt.date(2024, 10, 7), "T1", origin, destination, late, "00:00:00")

    departures = spark.createDataFrame(
        [leg("1", "AAA", "BBB", 6, 50), leg("2", "BBB", "CCC", 8, 30), leg("3", "CCC", "DDD", 10, 20),
         leg("4", "DDD", "EEE", 12, None), leg("5", "EEE", "FFF", 14, 15), leg("6", "GGG", "AAA", 16, 40)],
        "Carrier_code string, Flight_no string, Date date, Tail_no string, airport string, Destination string,"
        " Scheduled_depature string, Delay_mins long, Delay_Late_Aircraft_Arrival long")
    arrivals = spark.createDataFrame(
        [landing("1", "AAA", "BBB", 45), landing("2", "BBB", "CCC", -5), landing("3", "CCC", "DDD", 10), landing("5", "EEE", "FFF", 25)],
        "Carrier_code string, Flight_no string, Date date, Tail_no string, Origin string, airport string,"
        " Delay_mins long, Actual_arrival string")
    legs = flights.tail_rotations(departures, arrivals).orderBy("leg").collect()
    # First leg; late arrival; early arrival; cancelled; previous leg never landed; other airport.
    assert [(r["inbound_delay"], r["propagated_delay"]) for r in legs] == [
        (None, None), (45, 30), (0, 0), (10, None), (None, None), (None, None)]


def test_report_and_integer_texts_are_strict(spark):
    texts = ['{"clicks": 5}', ' {"clicks": 5} ', '{"clicks": 5} trailing', '{"clicks": 5}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}',
             '[{"a":1}]', "{'a':1}", '{"clicks"', "", '{}', '{"clicks": "12\\n"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    valid = {r["i"] for r in df.where(report_is_valid(F.col("t"))).collect()}
    assert valid == {0, 1, 10, 11}
    assert df.where("i = 11").select(parse_report(F.col("t")).alias("r")).first()["r"]["clicks"] is None
    numbers = spark.createDataFrame([("12",), ("+3",), ("12\n",), ("",), ("1a",)], "t string")
    assert [r["t"] for r in numbers.where(is_integer_text(F.col("t"))).collect()] == ["12", "+3"]
