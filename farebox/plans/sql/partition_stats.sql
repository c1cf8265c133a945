-- Rows per pickup-date partition of the yellow trips, largest first.
SELECT 'yellow_trips_partitioned' AS table_name,
       coalesce(strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d'), '__NULL__') AS partition_id,
       CAST(count(*) AS BIGINT) AS total_rows
FROM yellow_trips GROUP BY 2
ORDER BY total_rows DESC, partition_id
