-- The zone lookup, values unchanged.
SELECT CAST(LocationID AS BIGINT) AS LocationID, Borough, "Zone", service_zone FROM taxi_zones
