"""Both ends of flights from raw CSV folders; all flights are made up for the test."""

from __future__ import annotations

import csv
import datetime

import pytest

from quarry.plans import flights


def write_file(root, kind, airport, rows, header=None):
    """``rows`` hold carrier, date, flight, tail, other airport, actual time and delay."""
    folder = root / kind / airport
    folder.mkdir(parents=True, exist_ok=True)
    with open(folder / f"{kind}_1.csv", "w", newline="") as file:
        out = csv.writer(file, lineterminator="\n")
        out.writerow(header or flights.RAW_COLUMNS[kind])
        for carrier, date, flight, tail, other, actual, delay in rows:
            out.writerow([carrier, date, flight, tail, other, "9:00", actual, 60, "", delay, *[""] * 7])


def test_ends_meet_on_the_same_day_or_overnight(spark, tmp_path, store_root):
    write_file(tmp_path, "departures", "AAA", [
        ("XX", "1/1/2024", "1", "T1", "BBB", "9:05", 5), ("XX", "1/1/2024", "1", "T1", "BBB", "9:05", 5),
        ("XX", "1/2/2024", "1", "T1", "BBB", "23:50", 9), ("XX", "1/5/2024", "1", "", "BBB", "", "")])
    write_file(tmp_path, "departures", "BBB", [("YY", "1/1/2024", "7", "two\nlines", "AAA", "8:00", 0)])
    write_file(tmp_path, "arrivals", "BBB", [
        ("XX", "1/1/2024", "1", "T1", "AAA", "10:00", 1), ("XX", "1/3/2024", "1", "T9", "AAA", "0:40", 2),
        ("XX", "1/4/2024", "1", "T4", "AAA", "10:00", 3)])
    roots = [str(tmp_path / kind) for kind in ("departures", "arrivals")]
    found = flights.flight_legs_from_csv(spark, *roots, store_root=store_root)
    day = [None, *(datetime.date(2024, 1, d) for d in range(1, 6))]
    legs = {tuple(r) for r in found.select(
        "status", "Date", "Flight_no", "Tail_no", "Origin", "Delay_mins_departure", "Delay_mins_arrival").collect()}
    assert found.count() == 5 and legs == {
        ("landed", day[1], "1", "T1", "AAA", 5, 1), ("landed", day[2], "1", "T1", "AAA", 9, 2),
        ("arrival_only", day[4], "1", "T4", "AAA", None, 3), ("cancelled", day[5], "1", None, "AAA", None, None),
        ("no_arrival", day[1], "7", "two\nlines", "BBB", 0, None)}
    counts = {(r["kind"], r["source_file"]): r["rows"] for r in spark.table("flights.flight_legs_file_counts").collect()}
    assert counts[("departures", "AAA/departures_1.csv")] == 4 and counts[("departures", None)] == 5

    header = list(flights.RAW_COLUMNS["arrivals"])
    write_file(tmp_path, "arrivals", "CCC", [("XX", "1/1/2024", "1", "T1", "AAA", "10:00", 1)], [header[1], header[0], *header[2:]])
    with pytest.raises(Exception, match="CSV header"):
        flights.flight_legs_from_csv(spark, *roots, store_root=store_root)
