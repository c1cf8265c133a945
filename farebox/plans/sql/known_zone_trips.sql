-- All yellow trips whose two ends are known zones, with zone names.
WITH known AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown')
SELECT t.*, pu.Borough AS pickup_borough, pu."Zone" AS pickup_zone,
       dz.Borough AS dropoff_borough, dz."Zone" AS dropoff_zone
FROM yellow_trips t
JOIN known pu ON t.PULocationID = pu.LocationID
JOIN known dz ON t.DOLocationID = dz.LocationID
