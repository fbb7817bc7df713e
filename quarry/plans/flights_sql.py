"""Reference SQL (DuckDB) for the flight jobs, over the raw tables registered as views by name."""


def _clock(column: str) -> str:
    """Canonical HH:MM:SS text of a clock value, midnight for 24:00, NULL for anything else."""
    return (f"CASE WHEN {column} IN ('24:00', '24:00:00') THEN '00:00:00' "
            f"WHEN regexp_full_match({column}, '[0-9]{{1,2}}:[0-9]{{2}}') "
            f"THEN strftime(try_strptime({column}, '%H:%M'), '%H:%M:%S') "
            f"WHEN regexp_full_match({column}, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN strftime(try_strptime({column}, '%H:%M:%S'), '%H:%M:%S') END")


def _date(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({column}, '%m/%d/%Y') AS DATE) END")


def _normalised(table: str, place: str, place_out: str, sched: str, actual: str) -> str:
    return f"""
SELECT carrier_code AS Carrier_code, {_date('flight_date')} AS Date, flight_no AS Flight_no, tail_no AS Tail_no,
       {place} AS {place_out}, {_clock('scheduled_time')} AS {sched}, {_clock('actual_time')} AS {actual},
       scheduled_elapsed_mins AS Scheduled_elasped, actual_elapsed_mins AS Actual_elasped, delay_mins AS Delay_mins,
       {_clock('wheels_time')} AS Wheels_on_Time, taxi_mins AS Taxi_in_mins, delay_carrier_mins AS Delay_Carrier_mins,
       delay_weather_mins AS Delay_Weather_mins, delay_nas_mins AS Delay_National_Aviation_mins,
       delay_security_mins AS Delay_Security, delay_late_aircraft_mins AS Delay_Late_Aircraft_Arrival, airport
FROM {table}"""


INGEST_DEPARTURES_SQL = _normalised("departures", "destination", "Destination", "Scheduled_depature", "Actual_depature")

INGEST_ARRIVALS_SQL = _normalised("arrivals", "origin", "Origin", "Scheduled_arrival", "Actual_arrival")


def _route_sql(match_carrier: bool) -> str:
    carrier = " AND d.Carrier_code = a.Carrier_code" if match_carrier else ""
    return f"""
WITH d AS ({INGEST_DEPARTURES_SQL}), a AS ({INGEST_ARRIVALS_SQL})
SELECT d.Carrier_code, d.Date, a.Origin, d.Destination, d.Flight_no, d.Delay_mins AS Delay_mins_departure,
       d.Taxi_in_mins, d.Delay_Carrier_mins, d.Delay_Weather_mins, d.Delay_National_Aviation_mins, d.Delay_Security,
       d.Delay_Late_Aircraft_Arrival, a.Delay_mins AS Delay_mins_arrival
FROM (SELECT * FROM d WHERE airport = 'ATL' AND Destination = 'LAX') d
LEFT JOIN (SELECT * FROM a WHERE airport = 'LAX' AND Origin = 'ATL') a
  ON d.Flight_no = a.Flight_no AND d.Date = a.Date{carrier}"""


ROUTE_DELAYS_SQL = _route_sql(False)

ROUTE_DELAYS_CARRIER_MATCHED_SQL = _route_sql(True)

FLIGHT_INGEST_RESUME_SQL = INGEST_DEPARTURES_SQL

FLIGHT_FILE_ROW_COUNTS_SQL = """
SELECT 'departures' AS kind, source_file, count(*) AS rows FROM departures GROUP BY source_file
UNION ALL SELECT 'departures', NULL, count(*) FROM departures
UNION ALL SELECT 'arrivals', source_file, count(*) FROM arrivals GROUP BY source_file
UNION ALL SELECT 'arrivals', NULL, count(*) FROM arrivals"""

FLIGHTS_DEDUP_SQL = "SELECT DISTINCT * FROM departures"

ROUTE_DELAY_SUMMARY_SQL = """
SELECT airport AS origin, destination, count(*) AS flights, count(*) FILTER (WHERE actual_time IS NULL) AS cancelled,
       avg(delay_mins) AS avg_delay_mins,
       CASE WHEN count(delay_mins) > 0 THEN (count(*) FILTER (WHERE delay_mins >= 15))::DOUBLE / count(delay_mins) END AS delayed_share
FROM (SELECT DISTINCT * FROM departures) GROUP BY airport, destination"""

AIRPORT_DELAY_CAUSES_SQL = f"""
SELECT airport, CAST(date_trunc('month', d) AS DATE) AS month,
       coalesce(sum(delay_carrier_mins), 0)::BIGINT AS carrier_mins, coalesce(sum(delay_weather_mins), 0)::BIGINT AS weather_mins,
       coalesce(sum(delay_nas_mins), 0)::BIGINT AS nas_mins, coalesce(sum(delay_security_mins), 0)::BIGINT AS security_mins,
       coalesce(sum(delay_late_aircraft_mins), 0)::BIGINT AS late_aircraft_mins,
       count(*) FILTER (WHERE delay_mins >= 15) AS delayed_flights
FROM (SELECT *, {_date('flight_date')} AS d FROM (SELECT DISTINCT * FROM departures))
WHERE d IS NOT NULL GROUP BY airport, date_trunc('month', d)"""

CARRIER_ON_TIME_RATE_SQL = """
SELECT carrier_code, count(delay_mins) AS arrivals,
       CASE WHEN count(delay_mins) > 0 THEN (count(*) FILTER (WHERE delay_mins < 15))::DOUBLE / count(delay_mins) END AS on_time_share
FROM (SELECT DISTINCT * FROM arrivals) GROUP BY carrier_code"""


ROUTE_ON_TIME_BY_HOUR_SQL = f"""
SELECT airport AS origin, destination, CAST(substring(c, 1, 2) AS BIGINT) AS scheduled_hour, count(*) AS flights,
       count(*) FILTER (WHERE actual_time IS NULL) AS cancelled,
       CASE WHEN count(delay_mins) > 0 THEN (count(*) FILTER (WHERE delay_mins < 15))::DOUBLE / count(delay_mins) END AS on_time_share
FROM (SELECT *, {_clock('scheduled_time')} AS c FROM (SELECT DISTINCT * FROM departures))
GROUP BY airport, destination, CAST(substring(c, 1, 2) AS BIGINT)"""

CARRIER_DELAY_ATTRIBUTION_SQL = f"""
WITH sums AS (
    SELECT carrier_code, CAST(date_trunc('month', d) AS DATE) AS month,
           coalesce(sum(delay_carrier_mins), 0)::BIGINT AS carrier_mins, coalesce(sum(delay_weather_mins), 0)::BIGINT AS weather_mins,
           coalesce(sum(delay_nas_mins), 0)::BIGINT AS nas_mins, coalesce(sum(delay_security_mins), 0)::BIGINT AS security_mins,
           coalesce(sum(delay_late_aircraft_mins), 0)::BIGINT AS late_aircraft_mins
    FROM (SELECT *, {_date('flight_date')} AS d FROM (SELECT DISTINCT * FROM departures))
    WHERE d IS NOT NULL GROUP BY carrier_code, date_trunc('month', d)
), totals AS (
    SELECT *, carrier_mins + weather_mins + nas_mins + security_mins + late_aircraft_mins AS t FROM sums
)
SELECT carrier_code, month, carrier_mins, weather_mins, nas_mins, security_mins, late_aircraft_mins,
       CASE WHEN t > 0 THEN carrier_mins::DOUBLE / t END AS carrier_share,
       CASE WHEN t > 0 THEN weather_mins::DOUBLE / t END AS weather_share,
       CASE WHEN t > 0 THEN nas_mins::DOUBLE / t END AS nas_share,
       CASE WHEN t > 0 THEN security_mins::DOUBLE / t END AS security_share,
       CASE WHEN t > 0 THEN late_aircraft_mins::DOUBLE / t END AS late_aircraft_share
FROM totals"""
