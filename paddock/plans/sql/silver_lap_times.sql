-- Silver form of the lap_times source: missing token as NULL, text read as numbers or dates by column.
SELECT raceId, driverId, lap, position, NULLIF(time, '\N') AS time, milliseconds FROM lap_times
