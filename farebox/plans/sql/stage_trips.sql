-- Yellow trips picked up in 2019 or 2020 under the common staged columns.
SELECT 'yellow' AS service, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, passenger_count, trip_distance, fare_amount, tip_amount,
       total_amount, payment_type, CAST(NULL AS VARCHAR) AS dispatching_base_num, source_file
FROM yellow_trips
WHERE year(tpep_pickup_datetime) IN (2019, 2020)
