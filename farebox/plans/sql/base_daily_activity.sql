-- FHV trips per dispatching base and pickup day with the day's share of the base's month.
WITH per_day AS (
  SELECT dispatching_base_num, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips
  FROM fhv_trips GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY dispatching_base_num, date_trunc('month', pickup_date)) AS month_share
FROM per_day
