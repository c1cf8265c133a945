WITH trips AS (
  SELECT DISTINCT * FROM fhv_trips WHERE dropoff_datetime > pickup_datetime
), changes AS (
  SELECT dispatching_base_num, pickup_datetime AS moment, 1 AS change, 1 AS started FROM trips
  UNION ALL
  SELECT dispatching_base_num, dropoff_datetime, -1, 0 FROM trips
), under_way AS (
  SELECT *, sum(change) OVER (PARTITION BY dispatching_base_num ORDER BY moment) AS under_way FROM changes
)
SELECT dispatching_base_num, CAST(moment AS DATE) AS pickup_date, count(*) AS trips, CAST(max(under_way) AS BIGINT) AS peak_trips,
  arg_min(moment, (-under_way, moment)) AS peak_at
FROM under_way WHERE started = 1 GROUP BY ALL
