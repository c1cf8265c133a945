-- Trips and share per payment type, service and pickup month of 2019-2020 yellow and green trips.
WITH staged AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS t, payment_type FROM yellow_trips WHERE year(tpep_pickup_datetime) IN (2019, 2020)
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, payment_type FROM green_trips WHERE year(lpep_pickup_datetime) IN (2019, 2020)
), per_type AS (
  SELECT service, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, payment_type, CAST(count(*) AS BIGINT) AS trips
  FROM staged GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY service, year, month) AS share FROM per_type
