-- Every high-volume FHV trip with its absolute duration in whole hours.
SELECT pickup_datetime, dropoff_datetime,
       CAST(floor(abs(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 3600000000.0) AS DOUBLE) AS duration,
       PULocationID, DOLocationID
FROM fhvhv_trips
ORDER BY duration NULLS LAST
