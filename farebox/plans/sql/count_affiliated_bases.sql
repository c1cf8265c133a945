-- Exact count of distinct non-NULL affiliated bases.
SELECT CAST(count(DISTINCT affiliated_base_number) AS BIGINT) AS bases FROM fhv_trips
