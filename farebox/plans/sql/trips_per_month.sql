-- Fact rows per service and pickup month.
WITH known AS (SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown'),
facts AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS t FROM yellow_trips
  WHERE year(tpep_pickup_datetime) IN (2019, 2020)
    AND PULocationID IN (SELECT LocationID FROM known) AND DOLocationID IN (SELECT LocationID FROM known)
  UNION ALL
  SELECT 'green', lpep_pickup_datetime FROM green_trips
  WHERE year(lpep_pickup_datetime) IN (2019, 2020)
    AND PULocationID IN (SELECT LocationID FROM known) AND DOLocationID IN (SELECT LocationID FROM known)
  UNION ALL
  SELECT 'fhv', pickup_datetime FROM fhv_trips
  WHERE year(pickup_datetime) = 2019
    AND PUlocationID IN (SELECT LocationID FROM known) AND DOlocationID IN (SELECT LocationID FROM known)
)
SELECT service, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS trips
FROM facts GROUP BY ALL
ORDER BY trips DESC, service, year, month
