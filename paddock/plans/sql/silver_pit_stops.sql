-- Silver form of the pit_stops source: missing token as NULL, text read as numbers or dates by column.
SELECT raceId, driverId, stop, lap, NULLIF(time, '\N') AS time, NULLIF(duration, '\N') AS duration, milliseconds FROM pit_stops
