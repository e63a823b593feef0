"""DuckDB SQL stating what the taxi jobs return."""

_RAW = """
WITH raw AS (SELECT id, pickup_datetime, fare_amount, trip_distance, passenger_count,
                    pickup_longitude, pickup_latitude
             FROM taxi_trips WHERE trip_distance > 0),
flagged AS (
  SELECT *, CAST(date_trunc('week', pickup_datetime) AS TIMESTAMP) AS week,
         CASE WHEN fare_amount > 6 * trip_distance THEN 'High Fare'
              WHEN passenger_count = 0 THEN 'Invalid Passenger Count' END AS flag_reason
  FROM raw),
weekly AS (
  SELECT CAST(date_trunc('week', pickup_datetime) AS TIMESTAMP) AS week,
         round(avg(fare_amount), 2) AS avg_fare, round(avg(trip_distance), 2) AS avg_distance,
         CAST(sum(passenger_count) AS BIGINT) AS passengers, count(*) AS total_rides
  FROM raw GROUP BY 1)
"""

RAW_RECORDS = _RAW + "SELECT * FROM raw"

FLAGGED_RIDES = _RAW + "SELECT * FROM flagged WHERE flag_reason IS NOT NULL"

WEEKLY_STATS = _RAW + "SELECT * FROM weekly"

TOP_FLAGGED_RIDES = _RAW + """
SELECT f.id, f.week, f.fare_amount, f.trip_distance, f.passenger_count, f.pickup_longitude,
       f.pickup_latitude, w.avg_fare, w.avg_distance, w.passengers, w.total_rides
FROM flagged f LEFT JOIN weekly w ON f.week = w.week
WHERE f.flag_reason IS NOT NULL
ORDER BY f.fare_amount DESC NULLS LAST, f.id, f.pickup_datetime LIMIT 3
"""

NULL_CHECK = _RAW + """
SELECT count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup,
       count(*) FILTER (WHERE fare_amount IS NULL) AS null_fare,
       count(*) FILTER (WHERE trip_distance IS NULL) AS null_distance,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers
FROM raw
"""

OUT_OF_BOUNDS = _RAW + """
SELECT * FROM raw
WHERE pickup_latitude NOT BETWEEN 40 AND 42 OR pickup_longitude NOT BETWEEN -75 AND -72
"""

THRESHOLD_SCREENS = _RAW + """
SELECT 'long_distance' AS screen, * FROM raw WHERE trip_distance > 9
UNION ALL
SELECT 'high_fare' AS screen, * FROM raw WHERE fare_amount > 30
"""

LAYER_COUNTS = _RAW + """
SELECT (SELECT count(*) FROM raw) AS raw,
       (SELECT count(*) FROM flagged WHERE flag_reason IS NOT NULL) AS flagged,
       (SELECT count(*) FROM weekly) AS weeks,
       (SELECT least(count(*), 3) FROM flagged WHERE flag_reason IS NOT NULL) AS gold_output
"""
