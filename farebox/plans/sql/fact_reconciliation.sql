-- Staged rows split into unknown pickups, unknown drop-offs and facts, per service.
WITH known AS (SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown'),
staged AS (
  SELECT 'yellow' AS service, PULocationID AS pu, DOLocationID AS dl FROM yellow_trips WHERE year(tpep_pickup_datetime) IN (2019, 2020)
  UNION ALL SELECT 'green', PULocationID, DOLocationID FROM green_trips WHERE year(lpep_pickup_datetime) IN (2019, 2020)
  UNION ALL SELECT 'fhv', PUlocationID, DOlocationID FROM fhv_trips WHERE year(pickup_datetime) = 2019
), flagged AS (
  SELECT service, coalesce(pu IN (SELECT LocationID FROM known), false) AS pk,
         coalesce(dl IN (SELECT LocationID FROM known), false) AS dk
  FROM staged
)
SELECT service, CAST(count(*) AS BIGINT) AS staged,
       CAST(count(*) FILTER (WHERE NOT pk) AS BIGINT) AS pickup_unknown,
       CAST(count(*) FILTER (WHERE pk AND NOT dk) AS BIGINT) AS dropoff_unknown,
       CAST(count(*) FILTER (WHERE pk AND dk) AS BIGINT) AS fact_rows
FROM flagged GROUP BY service
