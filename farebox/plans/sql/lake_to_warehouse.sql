-- The January 2019 yellow file with NULL passenger counts set to 0.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, coalesce(passenger_count, 0) AS passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, source_file
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2019-01.csv.gz'
