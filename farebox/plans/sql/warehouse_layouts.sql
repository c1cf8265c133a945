-- The same answers from every layout: all rows, distinct vendors (NULL counts) and vendor 1 trips in June 2019.
WITH answer AS (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM yellow_trips) AS rows,
         CAST(count(DISTINCT VendorID) + max(CASE WHEN VendorID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS vendors,
         CAST(count(*) FILTER (WHERE VendorID = 1) AS BIGINT) AS vendor_trips
  FROM yellow_trips
  WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
)
SELECT l.layout, a.rows, a.vendors, a.vendor_trips
FROM answer a, (VALUES ('external'), ('plain'), ('partitioned'), ('clustered')) l(layout)
