-- Longest green trip distance per pickup day.
SELECT CAST(CAST(lpep_pickup_datetime AS DATE) AS TIMESTAMP) AS pickup_day,
       max(trip_distance) AS max_distance
FROM green_trips
GROUP BY 1
ORDER BY max_distance DESC NULLS FIRST, pickup_day
