-- Distinct affiliated bases of all FHV trips; NULL is a value.
SELECT DISTINCT affiliated_base_number FROM fhv_trips
