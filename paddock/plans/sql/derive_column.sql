-- Silver lap times with seconds appended.
WITH s_lap_times AS (
SELECT raceId, driverId, lap, position, NULLIF(time, '\N') AS time, milliseconds FROM lap_times
)
SELECT *, CAST(milliseconds AS DOUBLE) / 1000 AS seconds FROM s_lap_times
