-- High-volume FHV pickups on 2021-06-15.
SELECT CAST(count(*) AS BIGINT) AS trips
FROM fhvhv_trips
WHERE CAST(pickup_datetime AS DATE) = DATE '2021-06-15'
