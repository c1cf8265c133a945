-- High-volume FHV pickups per zone name, most first.
SELECT z."Zone" AS "Zone", CAST(count(*) AS BIGINT) AS nb_pickup
FROM fhvhv_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z."Zone"
ORDER BY nb_pickup DESC, "Zone"
