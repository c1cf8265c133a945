-- Per monthly yellow file: repeats, late rows and implausible values.
WITH d AS (
  SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS secs,
         strptime(regexp_extract(source_file, '(\d{4}-\d{2})', 1), '%Y-%m') AS file_month
  FROM yellow_trips
)
SELECT source_file,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips y WHERE y.source_file = d.source_file)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE date_trunc('month', tpep_pickup_datetime) IS DISTINCT FROM file_month) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE secs < 0) AS BIGINT) AS negative_durations,
       CAST(count(*) FILTER (WHERE secs = 0) AS BIGINT) AS zero_durations,
       CAST(count(*) FILTER (WHERE secs > 86400) AS BIGINT) AS over_day_durations,
       CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS zero_distance,
       CAST(count(*) FILTER (WHERE fare_amount IS NULL OR fare_amount <= 0) AS BIGINT) AS bad_fares,
       CAST(count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL
                              OR PULocationID IN (264, 265) OR DOLocationID IN (264, 265)) AS BIGINT) AS unknown_locations
FROM d GROUP BY source_file
