"""File sources and sinks: round trips and layout checks on files written by the test."""

from __future__ import annotations

import pytest

from quarry.plans import flights


def write_flight_file(folder, name, header, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(",".join(header) + "\n" + "\n".join(lines) + "\n")


def test_flight_folders_read_normalise_and_reject_other_layouts(spark, tmp_path):
    header = list(flights.RAW_COLUMNS["departures"])
    line = "DL,3/7/2024,0795,N1,LAX,5:07,24:00,100,101,1,05:20,13,,,,,"
    write_flight_file(tmp_path / "ATL", "departures_2024_03.csv", header, [line, line])
    write_flight_file(tmp_path / "JFK", "departures_2024_03.csv", header, ["AA,12/31/2024,1,N2,SFO,23:59,,90,,,,,,,,,"])
    raw = flights.read_flight_folders(spark, str(tmp_path), "departures")
    clean = flights.normalise(raw, "departures").orderBy("airport").collect()
    assert [r["airport"] for r in clean] == ["ATL", "ATL", "JFK"]
    assert clean[0]["Flight_no"] == "0795" and clean[0]["Scheduled_depature"] == "05:07:00"
    assert clean[0]["Actual_depature"] == "00:00:00" and str(clean[0]["Date"]) == "2024-03-07"
    assert clean[2]["Actual_depature"] is None
    assert {r["source_file"] for r in raw.collect()} == {"ATL/departures_2024_03.csv", "JFK/departures_2024_03.csv"}
    swapped = [header[1], header[0]] + header[2:]
    write_flight_file(tmp_path / "SEA", "departures_2024_03.csv", swapped, [line])
    with pytest.raises(Exception):
        flights.read_flight_folders(spark, str(tmp_path), "departures").collect()


def test_layout_check_on_tables(spark):
    df = spark.createDataFrame([("x",)], "carrier_code string")
    with pytest.raises(ValueError):
        flights.normalise(df, "departures")
