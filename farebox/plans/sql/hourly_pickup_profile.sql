-- Trips per service, weekday (1 = Sunday) and pickup hour over the four trip tables.
SELECT service, CAST(dayofweek(t) + 1 AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips
FROM (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS t FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'fhv', pickup_datetime FROM fhv_trips
  UNION ALL SELECT 'fhvhv', pickup_datetime FROM fhvhv_trips
)
GROUP BY ALL
