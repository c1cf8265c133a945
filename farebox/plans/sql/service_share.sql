-- Trips and share per service among yellow and green facts of 2019-2020.
WITH known AS (SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown'),
facts AS (
  SELECT 'yellow' AS service FROM yellow_trips
  WHERE year(tpep_pickup_datetime) IN (2019, 2020)
    AND PULocationID IN (SELECT LocationID FROM known) AND DOLocationID IN (SELECT LocationID FROM known)
  UNION ALL
  SELECT 'green' FROM green_trips
  WHERE year(lpep_pickup_datetime) IN (2019, 2020)
    AND PULocationID IN (SELECT LocationID FROM known) AND DOLocationID IN (SELECT LocationID FROM known)
)
SELECT service, CAST(count(*) AS BIGINT) AS trips, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM facts GROUP BY service
