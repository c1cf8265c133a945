WITH rows AS (
  SELECT CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 1) AS INTEGER) AS year,
    CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 2) AS INTEGER) AS month,
    CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, fare_amount, tolls_amount, tip_amount,
    CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID, CAST(payment_type AS DOUBLE) AS payment_type
  FROM yellow_trips
), cells AS (
  FROM rows UNPIVOT INCLUDE NULLS (value FOR "column" IN (
    passenger_count, trip_distance, fare_amount, tolls_amount, tip_amount, PULocationID, DOLocationID, payment_type))
), months AS (
  SELECT year, month, lag(year * 100 + month) OVER (ORDER BY year, month) AS earlier FROM (SELECT DISTINCT year, month FROM cells)
), sizes AS (
  SELECT year, month, "column", count(*) AS n, count(value) AS known FROM cells GROUP BY ALL
), counts AS (
  SELECT year * 100 + month AS stamp, "column", value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT m.year, m.month, s."column", v.value,
    coalesce(a.n, 0) / s.known AS new, coalesce(b.n, 0) / nullif(e.known, 0) AS old
  FROM months m JOIN sizes s USING (year, month)
  JOIN sizes e ON e.year * 100 + e.month = m.earlier AND e."column" = s."column"
  JOIN (SELECT DISTINCT "column", value FROM counts) v ON v."column" = s."column"
  LEFT JOIN counts a ON a.stamp = m.year * 100 + m.month AND a."column" = s."column" AND a.value = v.value
  LEFT JOIN counts b ON b.stamp = m.earlier AND b."column" = s."column" AND b.value = v.value
), moved AS (
  SELECT *, abs(sum(new - old) OVER (PARTITION BY year, month, "column" ORDER BY value)) AS distance FROM shares
), drifts AS (
  SELECT year, month, "column",
    round(CASE WHEN "column" IN ('PULocationID', 'DOLocationID', 'payment_type') THEN sum(abs(new - old)) / 2 ELSE max(distance) END, 9) AS drift
  FROM moved GROUP BY year, month, "column"
)
SELECT year, month, "column", (n - known) / n AS null_share, drift
FROM sizes JOIN months USING (year, month) LEFT JOIN drifts USING (year, month, "column") WHERE earlier IS NOT NULL
