-- Raw trips per service and pickup month over the four trip tables.
SELECT service, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS trips
FROM (
  SELECT 'yellow' AS service, year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month FROM yellow_trips
  UNION ALL SELECT 'green', year(lpep_pickup_datetime), month(lpep_pickup_datetime) FROM green_trips
  UNION ALL SELECT 'fhv', year(pickup_datetime), month(pickup_datetime) FROM fhv_trips
  UNION ALL SELECT 'fhvhv', year(pickup_datetime), month(pickup_datetime) FROM fhvhv_trips
)
GROUP BY ALL
