-- Passenger-count cleaning audit of the January 2019 yellow file.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE passenger_count = 0) AS BIGINT) AS zero_passengers,
       CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS null_passengers,
       CAST(count(*) FILTER (WHERE passenger_count IS DISTINCT FROM 0) AS BIGINT) AS kept_after_drop,
       CAST(count(*) FILTER (WHERE coalesce(passenger_count, 0) = 0) AS BIGINT) AS zeros_after_fill
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2019-01.csv.gz'
