-- Per column of the January 2019 yellow file: Spark type, rows and NULLs.
WITH f AS (SELECT * FROM yellow_trips WHERE source_file = 'yellow_tripdata_2019-01.csv.gz')
SELECT column_name, data_type, row_count, null_count FROM (
  SELECT unnest([
    {'column_name': 'VendorID', 'data_type': 'bigint', 'null_count': count(*) FILTER (WHERE VendorID IS NULL)},
    {'column_name': 'tpep_pickup_datetime', 'data_type': 'timestamp_ntz', 'null_count': count(*) FILTER (WHERE tpep_pickup_datetime IS NULL)},
    {'column_name': 'tpep_dropoff_datetime', 'data_type': 'timestamp_ntz', 'null_count': count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL)},
    {'column_name': 'passenger_count', 'data_type': 'bigint', 'null_count': count(*) FILTER (WHERE passenger_count IS NULL)},
    {'column_name': 'trip_distance', 'data_type': 'double', 'null_count': count(*) FILTER (WHERE trip_distance IS NULL)},
    {'column_name': 'RatecodeID', 'data_type': 'bigint', 'null_count': count(*) FILTER (WHERE RatecodeID IS NULL)},
    {'column_name': 'store_and_fwd_flag', 'data_type': 'string', 'null_count': count(*) FILTER (WHERE store_and_fwd_flag IS NULL)},
    {'column_name': 'PULocationID', 'data_type': 'bigint', 'null_count': count(*) FILTER (WHERE PULocationID IS NULL)},
    {'column_name': 'DOLocationID', 'data_type': 'bigint', 'null_count': count(*) FILTER (WHERE DOLocationID IS NULL)},
    {'column_name': 'payment_type', 'data_type': 'bigint', 'null_count': count(*) FILTER (WHERE payment_type IS NULL)},
    {'column_name': 'fare_amount', 'data_type': 'double', 'null_count': count(*) FILTER (WHERE fare_amount IS NULL)},
    {'column_name': 'extra', 'data_type': 'double', 'null_count': count(*) FILTER (WHERE extra IS NULL)},
    {'column_name': 'mta_tax', 'data_type': 'double', 'null_count': count(*) FILTER (WHERE mta_tax IS NULL)},
    {'column_name': 'tip_amount', 'data_type': 'double', 'null_count': count(*) FILTER (WHERE tip_amount IS NULL)},
    {'column_name': 'tolls_amount', 'data_type': 'double', 'null_count': count(*) FILTER (WHERE tolls_amount IS NULL)},
    {'column_name': 'improvement_surcharge', 'data_type': 'double', 'null_count': count(*) FILTER (WHERE improvement_surcharge IS NULL)},
    {'column_name': 'total_amount', 'data_type': 'double', 'null_count': count(*) FILTER (WHERE total_amount IS NULL)},
    {'column_name': 'congestion_surcharge', 'data_type': 'double', 'null_count': count(*) FILTER (WHERE congestion_surcharge IS NULL)},
    {'column_name': 'source_file', 'data_type': 'string', 'null_count': count(*) FILTER (WHERE source_file IS NULL)}
  ], recursive := true), CAST(count(*) AS BIGINT) AS row_count
  FROM f
)
