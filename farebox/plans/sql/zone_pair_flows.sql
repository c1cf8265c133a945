-- Trips and exact median duration (minutes) and distance per zone pair of the 2019-2020 yellow and green facts.
WITH staged AS (
  SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS pu, DOLocationID AS dl, trip_distance
  FROM yellow_trips WHERE year(tpep_pickup_datetime) IN (2019, 2020)
  UNION ALL
  SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance
  FROM green_trips WHERE year(lpep_pickup_datetime) IN (2019, 2020)
), known AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT s.pu AS pickup_location_id, s.dl AS dropoff_location_id, a."Zone" AS pickup_zone, b."Zone" AS dropoff_zone,
       CAST(count(*) AS BIGINT) AS trips,
       median((epoch_us(d) - epoch_us(p)) / 60000000.0) AS median_minutes,
       median(trip_distance) AS median_distance
FROM staged s JOIN known a ON s.pu = a.LocationID JOIN known b ON s.dl = b.LocationID
GROUP BY ALL
