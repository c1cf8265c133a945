-- The ten zone names with most high-volume FHV pickups, ties by name.
SELECT CAST(row_number() OVER (ORDER BY nb_pickup DESC, "Zone") AS INTEGER) AS rank, "Zone", nb_pickup
FROM (
  SELECT z."Zone" AS "Zone", CAST(count(*) AS BIGINT) AS nb_pickup
  FROM fhvhv_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE z."Zone" IS NOT NULL
  GROUP BY z."Zone"
)
ORDER BY nb_pickup DESC, "Zone"
LIMIT 10
