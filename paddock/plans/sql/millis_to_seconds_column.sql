-- Pit stop durations in seconds.
SELECT raceId, driverId, stop, milliseconds, CAST(milliseconds AS DOUBLE) / 1000 AS seconds FROM pit_stops
