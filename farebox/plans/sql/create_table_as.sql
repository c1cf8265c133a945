-- Yellow trips whose fare is not 0 (NULL fares drop too).
SELECT * FROM yellow_trips WHERE fare_amount <> 0
