-- Yellow and green trips stacked with a service tag, repeats kept.
SELECT 'yellow' AS service, VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS BIGINT) AS trip_type, source_file
FROM yellow_trips
UNION ALL
SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, ehail_fee, trip_type, source_file
FROM green_trips
