-- Every yellow trip with its pickup date.
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips
