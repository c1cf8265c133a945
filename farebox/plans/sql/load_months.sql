-- Rows of the February and March 2019 yellow files.
SELECT CAST(count(*) AS BIGINT) AS rows FROM yellow_trips
WHERE source_file IN ('yellow_tripdata_2019-02.csv.gz', 'yellow_tripdata_2019-03.csv.gz')
