-- Staged yellow and green trips of 2019-2020 whose two ends are known zones.
WITH staged AS (
  SELECT 'yellow' AS service, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
         DOLocationID AS dropoff_location_id, passenger_count, trip_distance, fare_amount, tip_amount,
         total_amount, payment_type, CAST(NULL AS VARCHAR) AS dispatching_base_num, source_file
  FROM yellow_trips WHERE year(tpep_pickup_datetime) IN (2019, 2020)
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
         passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type,
         CAST(NULL AS VARCHAR), source_file
  FROM green_trips WHERE year(lpep_pickup_datetime) IN (2019, 2020)
), known AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT s.*, pu.Borough AS pickup_borough, pu."Zone" AS pickup_zone,
       dz.Borough AS dropoff_borough, dz."Zone" AS dropoff_zone
FROM staged s
JOIN known pu ON s.pickup_location_id = pu.LocationID
JOIN known dz ON s.dropoff_location_id = dz.LocationID
