-- FHV trips of bases B94678 and B93601 with drop-off in [2019-03-01 00:00, 2019-03-31 00:00].
SELECT CAST(count(*) AS BIGINT) AS trips
FROM fhv_trips
WHERE dropoff_datetime BETWEEN TIMESTAMP '2019-03-01 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'
  AND dispatching_base_num IN ('B94678', 'B93601')
