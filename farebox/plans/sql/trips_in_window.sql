-- Green pickups in the closed window 2019-01-15 00:00 .. 2019-01-16 00:00.
SELECT CAST(count(*) AS BIGINT) AS trips
FROM green_trips
WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2019-01-15 00:00:00' AND TIMESTAMP '2019-01-16 00:00:00'
