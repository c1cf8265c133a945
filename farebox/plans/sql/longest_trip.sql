-- Greatest signed duration in hours, from whole epoch seconds.
SELECT max((epoch(dropoff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT) / 3600.0)::DOUBLE AS hours
FROM fhvhv_trips
