-- Green trips with two or three passengers picked up on 2019-01-01 (closed window).
SELECT passenger_count, CAST(count(*) AS BIGINT) AS trips
FROM green_trips
WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2019-01-02 00:00:00'
  AND passenger_count IN (2, 3)
GROUP BY passenger_count
