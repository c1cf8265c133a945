-- Green trips from the zone named 'Pinecrest Commons' with destination and tip.
SELECT pu."Zone" AS puzone, dz."Zone" AS dozone, t.tip_amount AS tip, t.PULocationID, t.DOLocationID
FROM green_trips t
JOIN taxi_zones pu ON t.PULocationID = pu.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE pu."Zone" = 'Pinecrest Commons'
ORDER BY tip DESC NULLS FIRST
