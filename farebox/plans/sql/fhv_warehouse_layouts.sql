-- The same answers from every FHV layout: all rows and distinct affiliated bases (NULL counts) in March 2019.
WITH answer AS (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM fhv_trips) AS rows,
         CAST(count(DISTINCT affiliated_base_number) + coalesce(max(CASE WHEN affiliated_base_number IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS bases
  FROM fhv_trips
  WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
)
SELECT l.layout, a.rows, a.bases
FROM answer a, (VALUES ('external'), ('plain'), ('clustered')) l(layout)
