-- Trips and amounts per service, pickup day and pickup zone of the 2019-2020 yellow and green facts.
WITH staged AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS t, PULocationID AS pu, DOLocationID AS dl, fare_amount, tip_amount, total_amount
  FROM yellow_trips WHERE year(tpep_pickup_datetime) IN (2019, 2020)
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, PULocationID, DOLocationID, fare_amount, tip_amount, total_amount
  FROM green_trips WHERE year(lpep_pickup_datetime) IN (2019, 2020)
), known AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT s.service, CAST(s.t AS DATE) AS pickup_date, s.pu AS pickup_location_id, p.Borough AS pickup_borough,
       p."Zone" AS pickup_zone, CAST(count(*) AS BIGINT) AS trips, sum(fare_amount) AS fare_amount,
       sum(tip_amount) AS tip_amount, sum(total_amount) AS total_amount
FROM staged s JOIN known p ON s.pu = p.LocationID JOIN known d ON s.dl = d.LocationID
GROUP BY ALL
