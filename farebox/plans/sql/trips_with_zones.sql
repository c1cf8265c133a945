-- Green trips with the pickup zone required and the drop-off zone optional.
SELECT t.VendorID, t.lpep_pickup_datetime, t.lpep_dropoff_datetime, t.store_and_fwd_flag, t.RatecodeID,
       t.PULocationID, t.DOLocationID, t.passenger_count, t.trip_distance, t.fare_amount, t.extra,
       t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
       t.payment_type, t.trip_type, t.congestion_surcharge, t.source_file,
       pu."Zone" AS pickup_zone, pu.Borough AS pickup_borough,
       dz."Zone" AS dropoff_zone, dz.Borough AS dropoff_borough
FROM green_trips t
JOIN taxi_zones pu ON t.PULocationID = pu.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
