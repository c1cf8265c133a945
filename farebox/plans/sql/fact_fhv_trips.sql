-- Staged 2019 FHV trips whose two ends are known zones.
WITH staged AS (
  SELECT 'fhv' AS service, CAST(NULL AS BIGINT) AS vendor_id, pickup_datetime, dropoff_datetime,
         PUlocationID AS pickup_location_id, DOlocationID AS dropoff_location_id,
         CAST(NULL AS BIGINT) AS passenger_count, CAST(NULL AS DOUBLE) AS trip_distance,
         CAST(NULL AS DOUBLE) AS fare_amount, CAST(NULL AS DOUBLE) AS tip_amount,
         CAST(NULL AS DOUBLE) AS total_amount, CAST(NULL AS BIGINT) AS payment_type,
         dispatching_base_num, source_file
  FROM fhv_trips WHERE year(pickup_datetime) = 2019
), known AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT s.*, pu.Borough AS pickup_borough, pu."Zone" AS pickup_zone,
       dz.Borough AS dropoff_borough, dz."Zone" AS dropoff_zone
FROM staged s
JOIN known pu ON s.pickup_location_id = pu.LocationID
JOIN known dz ON s.dropoff_location_id = dz.LocationID
