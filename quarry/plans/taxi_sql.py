"""Reference SQL (DuckDB) for the taxi jobs, over the raw tables registered as views by name."""

TRIP_NULL_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE trip_distance IS NULL OR pickup_datetime IS NULL OR dropoff_datetime IS NULL
                          OR passenger_count IS NULL OR tolls_amount IS NULL OR fare_amount IS NULL) AS any_na,
       count(*) AS total_rows
FROM taxi_trips"""

# Features without the row number: total fare, whole minutes truncated toward zero, UTC hour
# and weekday (1 = Sunday).
TRIP_FEATURES_CTE = """
features AS (
    SELECT pickup_datetime, tolls_amount + fare_amount AS total_fare,
           CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) AS BIGINT) AS trip_duration,
           hour(pickup_datetime AT TIME ZONE 'UTC')::BIGINT AS pickup_hour,
           (dayofweek(pickup_datetime AT TIME ZONE 'UTC') + 1)::BIGINT AS pickup_day_of_week
    FROM taxi_trips
)"""

FARE_BY_HOUR_DOW_SQL = "WITH" + TRIP_FEATURES_CTE + """
SELECT pickup_hour, pickup_day_of_week, count(*) AS trips, avg(total_fare) AS avg_total_fare,
       avg(trip_duration) AS avg_duration
FROM features WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""

TRIPS_PER_ZONE_DAILY_SQL = """
SELECT pickup_location_id, CAST(pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_date, count(*) AS trips,
       sum(fare_amount) AS fare_total, avg(trip_distance) AS avg_distance
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""

TRIPS_STREAM_ZONE_HOURLY_SQL = """
SELECT date_trunc('hour', pickup_datetime AT TIME ZONE 'UTC') AS window_start, pickup_location_id, count(*) AS trips
FROM taxi_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""


ZONE_PAIR_FARES_SQL = """
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) AS BIGINT)) AS avg_duration,
       avg(trip_distance) AS avg_distance
FROM taxi_trips GROUP BY pickup_location_id, dropoff_location_id"""
