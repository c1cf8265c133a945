-- FHV trips with neither pickup nor drop-off location.
SELECT CAST(count(*) AS BIGINT) AS trips
FROM fhv_trips
WHERE PUlocationID IS NULL AND DOlocationID IS NULL
