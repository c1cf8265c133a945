-- Every yellow trip with its pickup date (the clustered layout holds the same rows).
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips
