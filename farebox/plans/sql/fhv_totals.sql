-- All FHV trips and their distinct dispatching bases.
SELECT CAST(count(*) AS BIGINT) AS trips, CAST(count(DISTINCT dispatching_base_num) AS BIGINT) AS bases
FROM fhv_trips
