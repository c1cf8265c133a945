WITH trips AS (
  SELECT 'yellow' AS service, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, passenger_count, trip_distance, fare_amount, tip_amount,
    total_amount, payment_type, CAST(NULL AS VARCHAR) AS dispatching_base_num, source_file FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count, trip_distance,
    fare_amount, tip_amount, total_amount, payment_type, NULL, source_file FROM green_trips
  UNION ALL
  SELECT 'fhv', NULL, pickup_datetime, dropoff_datetime, PUlocationID, DOlocationID, NULL, NULL, NULL, NULL, NULL, NULL,
    dispatching_base_num, source_file FROM fhv_trips
), dated AS (
  SELECT *, strptime(regexp_extract(source_file, '\d{4}-\d{2}') || '-01', '%Y-%m-%d') AS file_month,
    date_trunc('month', pickup_datetime) AS pickup_month FROM trips
)
SELECT * EXCLUDE (file_month, pickup_month),
  CASE WHEN pickup_month = file_month - INTERVAL 1 MONTH THEN 'late' ELSE 'clock_error' END AS kind,
  CAST(year(CASE WHEN pickup_month = file_month - INTERVAL 1 MONTH THEN pickup_month ELSE file_month END) AS INTEGER) AS belongs_year,
  CAST(month(CASE WHEN pickup_month = file_month - INTERVAL 1 MONTH THEN pickup_month ELSE file_month END) AS INTEGER) AS belongs_month
FROM dated WHERE pickup_month <> file_month
