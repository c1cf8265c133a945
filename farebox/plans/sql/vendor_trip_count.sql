-- Vendor 1 trips with pickup dated 2019-06-01 .. 2020-12-31.
SELECT CAST(count(*) AS BIGINT) AS trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
  AND VendorID = 1
